"""A BM25 inverted index over the words of tokenised passages."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.common.arrays import (
    SpanHasher,
    assign_hash_buckets,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_run_boundaries,
)
from tillhouse.llm.common.batches import slices

TERM_BITS = 18
# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
_TOKEN_BATCH_SIZE = 1 << 17
_COMMON_TERM_FRACTION = 1 / 16


class Postings(NamedTuple):
    """Term frequencies per passage, sorted by passage and term."""

    passage: np.ndarray
    term: np.ndarray
    frequency: np.ndarray


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus-wide BM25 statistics, which keep scoring consistent across shards."""

    inverse_frequencies: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_passages: int, num_tokens: int
    ) -> CorpusStatistics:
        idf = np.log1p((num_passages - doc_freqs + 0.5) / (doc_freqs + 0.5))
        return cls(idf.astype(np.float32), num_tokens / max(num_passages, 1))


def extract_terms(
    ids: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed words of all passages and the per-passage offsets. Passages must be non-empty.

    A word is a run of token ids terminated by an id flagged in ``ends_word``.
    """
    terms, counts = [], []
    for batch_slice in slices(offsets, _TOKEN_BATCH_SIZE):
        batch_offsets = (
            offsets[batch_slice.start : batch_slice.stop + 1]
            - offsets[batch_slice.start]
        )
        batch_ids = ids[offsets[batch_slice.start] : offsets[batch_slice.stop]]
        is_boundary = np.r_[True, ends_word.take(batch_ids, mode="clip")]
        is_boundary[batch_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        terms.append(
            assign_hash_buckets(
                SpanHasher(batch_ids + np.uint32(1))(boundaries[:-1], boundaries[1:]),
                TERM_BITS,
            )
        )
        counts.append(np.diff(np.searchsorted(boundaries, batch_offsets)))
    return np.concatenate(terms), lengths_to_offsets(np.concatenate(counts))


def build_postings(
    ids: np.ndarray, offsets: np.ndarray, ends_word: np.ndarray
) -> Postings:
    """Count how often each term from :func:`extract_terms` occurs in each passage."""
    terms, term_offsets = extract_terms(ids, offsets, ends_word)
    keys = lengths_to_parent_indices(np.diff(term_offsets)) << TERM_BITS | terms
    keys = np.sort(
        keys.astype(np.uint32) if len(offsets) << TERM_BITS < 1 << 32 else keys
    )
    run_bounds = find_run_boundaries(keys)
    unique_keys = keys[run_bounds[:-1]].astype(np.int64)
    return Postings(
        unique_keys >> TERM_BITS,
        unique_keys & (1 << TERM_BITS) - 1,
        np.diff(run_bounds),
    )


class Bm25Index:
    """Scores the passages of one shard, using any one of them as the query.

    Posting lists of common terms are stored as dense rows, which are faster to sum.
    """

    def __init__(
        self, postings: Postings, lengths: np.ndarray, corpus_stats: CorpusStatistics
    ):
        doc_freqs = np.bincount(postings.term)
        is_shared = doc_freqs[postings.term] > 1
        passages, self._terms, term_freqs = (column[is_shared] for column in postings)
        saturation = (_K1 * (1 - _B + _B * lengths / corpus_stats.mean_length))[
            passages
        ]
        weights = (
            corpus_stats.inverse_frequencies[self._terms]
            * (_K1 + 1)
            * term_freqs
            / (term_freqs + saturation)
        )
        self._passage_starts = np.searchsorted(passages, np.arange(len(lengths) + 1))

        self._is_common = doc_freqs > max(1, len(lengths) * _COMMON_TERM_FRACTION)
        self._row_of, is_dense = (
            np.cumsum(self._is_common) - 1,
            self._is_common[self._terms],
        )
        self._rows = np.zeros(
            (np.count_nonzero(self._is_common), len(lengths)), np.float32
        )
        self._rows[self._row_of[self._terms[is_dense]], passages[is_dense]] = weights[
            is_dense
        ]

        sparse_indices = np.flatnonzero(~is_dense)
        term_order = (
            np.sort(self._terms[sparse_indices] << 32 | sparse_indices) & 0xFFFFFFFF
        )
        self._listed_passages = passages[term_order]
        self._listed_weights = weights[term_order]
        self._list_sizes = np.where((doc_freqs > 1) & ~self._is_common, doc_freqs, 0)
        self._list_starts = lengths_to_offsets(self._list_sizes)

    def scores(self, query_passage: int) -> np.ndarray:
        """Return every passage's BM25 score for the terms that ``query_passage`` shares with any other passage."""
        terms = self._terms[
            self._passage_starts[query_passage] : self._passage_starts[
                query_passage + 1
            ]
        ]
        dense_scores = self._rows[self._row_of[terms[self._is_common[terms]]]].sum(0)
        entries = ranges(self._list_starts[terms], self._list_sizes[terms])
        return dense_scores + np.bincount(
            self._listed_passages[entries],
            self._listed_weights[entries],
            len(dense_scores),
        )
