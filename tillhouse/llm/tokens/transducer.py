"""A SentencePiece model compiled into a weighted finite-state transducer.

Three transducers are composed. The normaliser rewrites characters and whitespace. The lexicon is a trie
that consumes a piece, emits its id and returns to its root. The fallback consumes an out-of-vocabulary
character and emits its bytes or the unknown id. Composing them with an input gives a lattice, whose
shortest path in the tropical semiring (the path with the minimum total weight) is the encoding.

In a unigram model, an arc's weight is the negated score of its piece. A BPE model has merge ranks instead,
and minimising their sum would not reproduce the BPE segmentation. However, a piece sequence is a valid BPE
encoding if and only if every adjacent pair is (Berglund, Martens and van der Merwe, 2024). For BPE, the
state therefore tracks the previous piece, and an arc that cannot follow that piece has infinite weight.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillhouse.llm.common.arrays import (
    assign_hash_buckets,
    lengths_to_offsets,
    find_run_boundaries,
)

Piece = ModelProto.SentencePiece

_NUM_CODE_POINTS = 0x110000
_FALLBACK = -1
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_BITS = 21
_ARC_COUNT_THRESHOLD = 16


class _Arcs(NamedTuple):
    """Lattice arcs, each of which consumes the characters in ``[start, end)`` and emits ``piece``."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class PieceTransducer:
    """Encodes normalised text using the lexicon and fallback of a unigram or BPE ``model``."""

    def __init__(self, model: ModelProto):
        if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("Only unigram and BPE models are supported")
        if any(
            piece.type in (Piece.USER_DEFINED, Piece.UNUSED) for piece in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        self._is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._texts = [piece.piece for piece in model.pieces]
        self._scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == Piece.NORMAL
        }
        fallback_weight = _UNKNOWN_PENALTY - min(self._scores.values())
        self._weights = np.array(
            [*(-piece.score for piece in model.pieces), fallback_weight]
        )

        piece_to_id = {text: piece_id for piece_id, text in enumerate(self._texts)}
        self._unknown_id = next(
            piece_to_id[piece.piece]
            for piece in model.pieces
            if piece.type == Piece.UNKNOWN
        )
        byte_ids = [
            piece_to_id[f"<0x{byte:02X}>"]
            for byte in range(256)
            if model.trainer_spec.byte_fallback
        ]
        self._byte_ids = np.array(byte_ids, np.int32)
        self._compile_trie(
            {
                text: piece_to_id[text]
                for text in self._scores
                if self._can_be_written(text)
            }
        )
        self._known_pairs = np.full(1 << _PAIR_CACHE_BITS, -1)

    def transduce(self, inputs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids on the shortest path of each input, and the per-input offsets."""
        text = "".join(inputs)
        offsets = lengths_to_offsets(np.fromiter(map(len, inputs), np.int64))
        if not text:
            return np.empty(0, np.int32), offsets
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        path = self._shortest_path(
            self._compose(code_points, offsets), len(code_points)
        )
        ids, lengths = self._output(path, code_points)
        return ids, lengths_to_offsets(lengths)[np.searchsorted(path.start, offsets)]

    def _can_be_written(self, piece: str) -> bool:
        return not self._is_bpe or self._merged(piece) == [piece]

    def _compile_trie(self, piece_to_id: dict[str, int]) -> None:
        """Build a trie with one state per piece prefix, numbered so transitions are sorted by state and character."""
        prefixes = {
            piece[:end] for piece in piece_to_id for end in range(len(piece) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        transition_keys = (
            states[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1]) if prefix else -1
            for prefix in states
        )
        self._transitions = np.array([*transition_keys, np.iinfo(np.int64).max])
        self._outputs = np.array(
            [piece_to_id.get(prefix, _FALLBACK) for prefix in states]
        )

    def _compose(self, code_points: np.ndarray, offsets: np.ndarray) -> _Arcs:
        """Build the lattice by traversing the trie from all positions at once. Every character gets its own arc."""
        input_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts = np.arange(len(code_points))
        states = np.zeros(len(code_points), np.int64)
        arcs = [_Arcs(starts, starts + 1, np.full(len(code_points), _FALLBACK))]
        length = 0
        while len(starts):
            transition_keys = states * _NUM_CODE_POINTS + code_points[starts + length]
            states = np.searchsorted(self._transitions, transition_keys)
            length = length + 1
            has_transition = self._transitions[states] == transition_keys
            starts = starts[has_transition]
            states = states[has_transition]
            pieces = self._outputs[states]
            if length == 1:
                arcs[0].piece[starts] = pieces
            else:
                match_starts = starts[pieces != _FALLBACK]
                arcs.append(
                    _Arcs(
                        match_starts, match_starts + length, pieces[pieces != _FALLBACK]
                    )
                )
            is_active = starts + length < input_ends[starts]
            starts = starts[is_active]
            states = states[is_active]
        return _Arcs(*map(np.concatenate, zip(*arcs, strict=True)))

    def _shortest_path(self, arcs: _Arcs, size: int) -> _Arcs:
        """Find the shortest path through the lattice using the Viterbi algorithm.

        Every path visits the cut points (positions no arc spans), so the segments between them are solved together.
        """
        span_deltas = np.bincount(arcs.start + 1, minlength=size + 1) - np.bincount(
            arcs.end, minlength=size + 1
        )
        is_cut_point = np.cumsum(span_deltas) == 0
        segment_starts = np.maximum.accumulate(
            np.where(is_cut_point, np.arange(size + 1), 0)
        )
        depths = arcs.end - segment_starts[arcs.start]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        # Each segment starts from the initial state at position 0.
        sources = np.where(is_cut_point[arcs.start], 0, arcs.start)[order]
        ends = arcs.end[order]
        pieces = arcs.piece[order]

        distances = np.r_[0.0, np.full(size, np.inf)]
        best_arcs = np.zeros(size + 1, np.int64)
        last_pieces = np.full(size + 1, _FALLBACK)
        get_weight = cache(
            lambda previous, piece: self._arc_weights(
                np.array([previous]), np.array([piece])
            )[0]
        )
        for run_start, run_end in pairwise(find_run_boundaries(depths[order]).tolist()):
            if run_end - run_start <= _ARC_COUNT_THRESHOLD:
                # Deep in a single long segment, such as a horizontal rule, vectorisation costs more than it saves.
                for arc in range(run_start, run_end):
                    cost = distances[sources[arc]] + get_weight(
                        last_pieces[sources[arc]], pieces[arc]
                    )
                    if cost <= distances[end := ends[arc]]:
                        distances[end], best_arcs[end], last_pieces[end] = (
                            cost,
                            arc,
                            pieces[arc],
                        )
                continue
            source, end, piece = (
                sources[run_start:run_end],
                ends[run_start:run_end],
                pieces[run_start:run_end],
            )
            costs = distances[source] + self._arc_weights(last_pieces[source], piece)
            np.minimum.at(distances, end, costs)
            # Arcs are ordered by length, so ties go to the path with the longest last piece.
            best_indices = np.flatnonzero(costs == distances[end])
            np.maximum.at(best_arcs, end[best_indices], run_start + best_indices)
            last_pieces[end[best_indices]] = pieces[best_arcs[end[best_indices]]]

        on_path = np.zeros(size + 1, bool)
        positions = np.flatnonzero(is_cut_point)
        while len(positions := positions[positions > 0]):
            on_path[positions] = True
            positions = sources[best_arcs[positions]]
        return _Arcs(*(column[order[best_arcs[on_path]]] for column in arcs))

    def _arc_weights(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        weights = self._weights[pieces]
        if self._is_bpe:
            pair_indices = np.flatnonzero(
                (previous != _FALLBACK) & (pieces != _FALLBACK)
            )
            weights[
                pair_indices[
                    ~self._may_follow(
                        previous[pair_indices] * len(self._texts) + pieces[pair_indices]
                    )
                ]
            ] = np.inf
        return weights

    def _may_follow(self, pairs: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is a valid BPE encoding.

        There are about a billion possible pairs, so results are computed lazily and stored in a fixed-size cache.
        """
        slots = assign_hash_buckets(pairs.view(np.uint64), _PAIR_CACHE_BITS)
        entries = self._known_pairs[slots]
        if (is_miss := entries >> 1 != pairs).any():
            new_pairs, inverse = np.unique(pairs[is_miss], return_inverse=True)
            text_pairs = (
                [self._texts[piece] for piece in divmod(pair, len(self._texts))]
                for pair in new_pairs.tolist()
            )
            entries[is_miss] = (
                new_pairs << 1
                | [
                    self._merged("".join(text_pair)) == text_pair
                    for text_pair in text_pairs
                ]
            )[inverse]
            self._known_pairs[slots[is_miss]] = entries[is_miss]
        return (entries & 1).astype(bool)

    def _merged(self, text: str) -> list[str]:
        """Apply BPE to the ``text`` of one or two pieces, merging the highest-scoring pair first (leftmost on ties)."""
        symbols = list(text)
        while scores := [
            self._scores.get(left + right, -np.inf) for left, right in pairwise(symbols)
        ]:
            if (best_score := max(scores)) == -np.inf:
                break
            index = scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def _output(
        self, path: _Arcs, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids that ``path`` emits and the number of ids per arc."""
        is_fallback = path.piece == _FALLBACK
        lengths = np.ones(len(path.piece), np.int64)
        if not len(self._byte_ids):
            return (
                np.where(is_fallback, self._unknown_id, path.piece).astype(np.int32),
                lengths,
            )
        fallback_chars = code_points[path.start[is_fallback]]
        lengths[is_fallback] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], fallback_chars, "right"
        )
        ids = np.repeat(path.piece, lengths).astype(np.int32)
        utf8_bytes = fallback_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == _FALLBACK] = self._byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, lengths
