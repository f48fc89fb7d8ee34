"""Vectorised byte-pair encoding for batches of short words, avoiding the tokenizer's per-call overhead."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

import numpy as np

from tillhouse.llm.common.arrays import assign_hash_buckets, lengths_to_offsets, ranges

_SLOT_BITS = 20


class MergeTable:
    """The ``vocab`` and ranked ``merges`` of a byte-level BPE model with an end-of-word suffix."""

    def __init__(self, model: Mapping):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner_ids, self._final_ids = (
            np.array(
                [vocabulary.get(symbol + end, 0) for symbol in _build_byte_alphabet()],
                np.int32,
            )
            for end in ("", suffix)
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._no_merge = len(merges)
        self._results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._pairs = np.array(
            [
                *(vocabulary[left] << 32 | vocabulary[right] for left, right in merges),
                -1,
            ]
        )
        self._ranks_by_slot = np.full(
            (1 << _SLOT_BITS) + len(merges), self._no_merge, np.int32
        )
        for rank, slot in enumerate(
            assign_hash_buckets(self._pairs[:-1].view(np.uint64), _SLOT_BITS).tolist()
        ):
            while self._ranks_by_slot[slot] != self._no_merge:
                slot += 1
            self._ranks_by_slot[slot] = rank

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets for the words at ``offsets`` in ``data``, which must be non-empty.

        Words with the same symbol count apply their lowest-ranked merge in one vectorised step, then
        join the batch of words that are one symbol shorter. Each word is a column of ``symbols``.
        """
        lengths = np.diff(offsets)
        ids = self._inner_ids[data]
        ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        initial_ranks = self._ranks(ids[:-1], ids[1:])
        max_length = lengths.max(initial=1)
        words = np.empty(0, np.int64)
        symbols = np.empty((max_length, 0), np.int32)
        ranks = symbols[1:]
        counts = np.empty_like(lengths)
        for num_symbols in range(max_length, 0, -1):
            new_words = np.flatnonzero(lengths == num_symbols)
            symbol_offsets = np.arange(num_symbols)[:, None]
            positions = offsets[new_words] + symbol_offsets
            words = np.concatenate([words, new_words])
            symbols = np.hstack([symbols, ids[positions]])
            ranks = np.hstack([ranks, initial_ranks[positions[:-1]]])
            min_ranks = ranks.min(0, initial=self._no_merge)
            finished = np.flatnonzero(min_ranks == self._no_merge)
            active = np.flatnonzero(min_ranks != self._no_merge)
            ids[offsets[words[finished]] + symbol_offsets], counts[words[finished]] = (
                symbols.take(finished, 1),
                num_symbols,
            )
            if num_symbols > 1:
                words = words[active]
                symbols, ranks = self._merged(
                    symbols.take(active, 1), ranks.take(active, 1), min_ranks[active]
                )
        return ids[ranges(offsets[:-1], counts)], lengths_to_offsets(counts)

    def _merged(
        self, symbols: np.ndarray, ranks: np.ndarray, min_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the first lowest-ranked pair in each column and return the updated symbols and ranks."""
        is_before_merge = ranks != min_ranks
        for row in range(1, len(ranks)):
            is_before_merge[row] &= is_before_merge[row - 1]
        symbols = symbols[1:] + (symbols[:-1] - symbols[1:]) * is_before_merge
        ranks = ranks[1:] + (ranks[:-1] - ranks[1:]) * is_before_merge[:-1]
        flat_symbols = symbols.reshape(-1)
        stride = len(min_ranks)
        merge_indices = is_before_merge.sum(0, np.int16).astype(
            np.int64
        ) * stride + np.arange(stride)
        flat_symbols[merge_indices] = self._results[min_ranks]
        for stale_indices in (
            merge_indices[merge_indices >= stride] - stride,
            merge_indices[merge_indices < ranks.size],
        ):
            ranks.put(
                stale_indices,
                self._ranks(
                    flat_symbols[stale_indices], flat_symbols[stale_indices + stride]
                ),
            )
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        slots = assign_hash_buckets(pairs.view(np.uint64), _SLOT_BITS)
        ranks = self._ranks_by_slot[slots]
        collisions = np.flatnonzero(
            (self._pairs.take(ranks) != pairs) & (ranks != self._no_merge)
        )
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed_ranks = self._ranks_by_slot[slots[collisions]]
            collisions = collisions[
                (self._pairs[probed_ranks] != pairs[collisions])
                & (probed_ranks != self._no_merge)
            ]
        return ranks


def _build_byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: printable non-space bytes map to themselves, the rest to code points from 256."""
    substitute_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(substitute_code_points)
        )
        for byte in range(256)
    ]
