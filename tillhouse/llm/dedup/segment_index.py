"""Per-task segment index for the edit-distance similarity join on long lines.

Each task indexes the segments of the lines in its slice, probes the index with every substring of the probe-side
lines, and verifies the candidate pairs that pass the position and bigram count filters. These filters use only the
last byte of each character, which can cause false positives but never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.common.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_run_boundaries,
)
from tillhouse.llm.common.batches import slices, get_bytes_and_offsets
from tillhouse.llm.dedup.edit_distance import EditThreshold, pairs_within_edits
from tillhouse.operators.components import union_find

_HASHED_AT_ONCE = 1 << 16
_INITIAL_PROBE_BATCH_SIZE = 1 << 14
_MAX_PROBE_BATCH_SIZE = 1 << 22
_PAIRS_AT_ONCE = 1 << 18
_COMPARE_BATCH_SIZE = 1 << 20
_VERIFY_BATCH_SIZE = 1 << 22
_PENDING_PAIRS = 1 << 19
_SEGMENT_COUNT_THRESHOLD = 4
_LINE_COUNT_THRESHOLD = 32
_QUOTA_GROWTH = 8

# A key packs a 32-bit hash above these low bits, which encode the position of the hashed text.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_HASH_MULTIPLIERS = mix64(np.arange(1, 9)) | np.uint64(1)
_FILTER_MASKS = np.bitwise_or.reduce(
    1 << mix64(np.arange(4 << 10)).reshape(4, -1) % 32
).astype(np.uint32)


class _LineBatch(NamedTuple):
    """A batch of lines with consecutive ids starting at ``first``."""

    first: int
    texts: pa.Array
    lengths: np.ndarray
    bigrams: np.ndarray


class SegmentIndex:
    """Segment index over distinct ``rows`` of ``node`` and ``line`` that tracks their connected components.

    All segments have the same width. Each key packs a segment's hash, its index and its line id, so equal
    segments near a given position form a contiguous range of the sorted keys.
    """

    def __init__(self, rows: pa.RecordBatch, threshold: EditThreshold):
        self._roots = np.arange(len(rows))
        lengths = _lengths(rows["line"])
        self._edits = threshold.edits(lengths)
        self._width, self._longest = int((lengths // (self._edits + 1)).min()), int(
            (lengths + self._edits).max()
        )
        self._last_segment = int(self._edits.max())
        self._line_bits = len(rows).bit_length()
        self._bigram_bits = max(6, (self._longest // 4).bit_length())
        # Count overflow only underestimates differences, but long, repetitive lines would overflow int8 too often.
        self._count_type = np.int8 if self._longest < 768 else np.int16

        segment_offsets = lengths_to_offsets(self._edits + 1)
        self._keys = np.empty(segment_offsets[-1], np.int64)
        for chunk, codes, offsets in _iter_line_chunks(rows["line"], lengths):
            line = lengths_to_parent_indices(self._edits[chunk] + 1)
            segment = ranges(0, self._edits[chunk] + 1)
            hashes = _hash_segments(
                codes, self._width, offsets[line] + segment * self._width
            )
            keys = (
                hashes << _POSITION_BITS
                | segment << self._line_bits
                | line + chunk.start
            )
            self._keys[segment_offsets[chunk.start] : segment_offsets[chunk.stop]] = (
                keys
            )
        self._keys.sort()
        rows = self._typical_first(rows)
        self._nodes, self._own = rows["node"], self._sketched(rows["line"], 0)

        # Most substrings match no segment; this Bloom filter rejects them with a single word lookup.
        self._filter_shift = 32 - (len(self._keys) // 3).bit_length()
        self._filter = np.zeros(1 << 32 - self._filter_shift, np.uint32)
        for start in range(0, len(self._keys), _HASHED_AT_ONCE):
            words, masks = self._filter_bits(
                self._keys[start : start + _HASHED_AT_ONCE] >> _POSITION_BITS
            )
            runs = find_run_boundaries(words)[:-1]
            self._filter[words[runs]] |= np.bitwise_or.reduceat(masks, runs)

    def join_own_lines(self) -> None:
        """Self-join the indexed lines and merge the components of those that match.

        Probe batches start small and grow, so most lines probe a cluster that is already connected.
        """
        offsets, start, batch_size = (
            lengths_to_offsets(self._own.lengths),
            0,
            _INITIAL_PROBE_BATCH_SIZE,
        )
        while start < len(self._roots):
            end = start + next(slices(offsets[start:], batch_size)).stop
            self._roots = self._joined(
                self._roots,
                _LineBatch(start, *(field[start:end] for field in self._own[1:])),
            )
            start, batch_size = end, min(
                batch_size * _QUOTA_GROWTH, _MAX_PROBE_BATCH_SIZE
            )

    def links_of(self, probe_rows: pa.RecordBatch) -> pa.RecordBatch:
        """Return an edge ``a``, ``b`` from each matched probe row to the root of its component.

        A probe row only matches indexed lines no longer than itself, and merges the components it matches.
        """
        probe_rows = probe_rows.filter(_lengths(probe_rows["line"]) <= self._longest)
        num_indexed = len(self._roots)
        roots = np.r_[self._roots, num_indexed + np.arange(len(probe_rows))]
        if len(probe_rows):
            roots = self._joined(roots, self._sketched(probe_rows["line"], num_indexed))
        self._roots, roots = roots[:num_indexed], roots[num_indexed:]
        linked = np.flatnonzero(roots < num_indexed)
        return pa.record_batch(
            {"a": probe_rows["node"].take(linked), "b": self._nodes.take(roots[linked])}
        )

    def own_links(self) -> pa.RecordBatch:
        """Return edges ``a``, ``b`` that span each connected component of indexed lines."""
        linked = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return pa.record_batch(
            {"a": self._nodes.take(linked), "b": self._nodes.take(self._roots[linked])}
        )

    def _typical_first(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """If keys are skewed, renumber lines by descending segment frequency and return ``rows`` in that order.

        Near-duplicates that do not match each other often match their original. Lines are scanned in id order,
        so without reordering they could all be compared pairwise before the original is reached.
        """
        samples = self._keys[::_LINE_COUNT_THRESHOLD] >> self._line_bits
        hot_keys = np.unique(samples[1:][samples[1:] == samples[:-1]])
        starts, ends = np.searchsorted(
            self._keys, [hot_keys << self._line_bits, hot_keys + 1 << self._line_bits]
        )
        sizes = ends - starts
        if sizes @ sizes <= max(len(self._keys), _PAIRS_AT_ONCE):
            return rows
        scores = np.bincount(
            self._line_of(self._keys[ranges(starts, sizes)]),
            np.repeat(sizes, sizes),
            len(rows),
        )
        order = np.argsort(-scores, kind="stable")
        id_deltas, self._edits = (
            np.argsort(order) - np.arange(len(rows)),
            self._edits[order],
        )
        for start in range(0, len(self._keys), _HASHED_AT_ONCE):
            keys = self._keys[start : start + _HASHED_AT_ONCE]
            keys += id_deltas[self._line_of(keys)]
        self._keys.sort()
        return rows.take(order)

    def _joined(self, roots: np.ndarray, probe: _LineBatch) -> np.ndarray:
        """Merge the ``probe`` lines with the indexed lines they match and return the updated ``roots``.

        Each hit scans a growing quota of its segments per round. A large cluster of near-duplicates is therefore
        connected early, and afterwards scans only the segments of lines outside its component.
        """
        hits = self._hits(probe)
        quota = _QUOTA_GROWTH
        pending = np.empty((3, 0), np.int32)
        while hits.size:
            for hit_ids, entries in self._next_entries(
                roots, roots[probe.first + hits[0]], *hits[3:], quota
            ):
                pairs = self._candidates(roots, probe, hits, hit_ids, entries)
                pending = np.concatenate(
                    [pending, self._close_pairs(probe, *pairs)], axis=1
                )
                if pending.shape[1] > _PENDING_PAIRS:
                    roots, pending = self._verified(
                        roots, probe, pending, _PENDING_PAIRS // 2
                    )
            hits = hits.compress(hits[3] < hits[4], axis=1)
            quota = quota * _QUOTA_GROWTH
            roots, pending = self._verified(
                roots, probe, pending, _PENDING_PAIRS if hits.size else 0
            )
        return roots

    def _next_entries(
        self,
        roots: np.ndarray,
        components: np.ndarray,
        cursors: np.ndarray,
        ends: np.ndarray,
        quota: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each hit with up to ``quota`` more key indices from its range, advancing ``cursors`` in place."""
        is_hot = np.bincount(components, ends - cursors) > max(
            len(self._keys), _PAIRS_AT_ONCE
        )
        counts = np.where(is_hot[components], 0, np.minimum(ends - cursors, quota))
        yield from _iter_candidate_pairs(cursors, counts)
        cursors += counts
        for component in np.flatnonzero(is_hot):
            component_hits = np.flatnonzero(components == component)
            external_entries = np.flatnonzero(
                np.append((roots != component)[self._line_of(self._keys)], True)
            )
            start, stop = np.searchsorted(
                external_entries, [cursors[component_hits], ends[component_hits]]
            )
            counts = np.minimum(stop - start, quota)
            for hit_ids, entries in _iter_candidate_pairs(start, counts):
                yield component_hits[hit_ids], external_entries[entries]
            cursors[component_hits] = external_entries[start + counts]

    def _hits(self, probe: _LineBatch) -> np.ndarray:
        """Return one column per probe substring that matches segments at nearby positions, ordered by line.

        A column holds the line, the substring's first and last position, and the key range. All occurrences of a
        substring in a line form one hit, so even a repetitive line never scans a segment twice.
        """
        probe_keys = []
        line_offsets = lengths_to_offsets(probe.lengths)
        for chunk, codes, _ in _iter_line_chunks(probe.texts, probe.lengths):
            hashes = _hash_segments(
                codes, self._width, slice(len(codes) - self._width + 1)
            )
            words, masks = self._filter_bits(hashes)
            starts = np.flatnonzero(self._filter.take(words) & masks == masks)
            probe_keys.append(
                hashes[starts] << _POSITION_BITS | starts + line_offsets[chunk.start]
            )
        # Near-duplicates produce a probe key at almost every position, so look up a few chunks at a time.
        batches = slices(
            lengths_to_offsets(np.fromiter(map(len, probe_keys), np.int64)),
            _PAIRS_AT_ONCE,
        )
        line_ids = np.repeat(
            np.arange(len(probe.lengths), dtype=np.int32), probe.lengths
        )
        hits = (
            self._looked_up(
                np.concatenate(probe_keys[batch]), probe.first, line_ids, line_offsets
            )
            for batch in batches
        )
        return np.concatenate(list(hits), axis=1)

    def _looked_up(
        self,
        probe_keys: np.ndarray,
        first_line: int,
        line_ids: np.ndarray,
        line_offsets: np.ndarray,
    ) -> np.ndarray:
        probe_keys.sort()
        hashes = probe_keys & ~_POSITION_MASK
        starts = probe_keys & _POSITION_MASK
        line = line_ids[starts]
        runs = find_run_boundaries(hashes | line)
        hashes, line = hashes[runs[:-1]], line[runs[:-1]]
        min_pos = starts[runs[:-1]] - line_offsets[line]
        max_pos = starts[runs[1:] - 1] - line_offsets[line]

        # Segment n can be shifted by up to n characters.
        min_segment = (min_pos + self._width) // (self._width + 1)
        max_segment = (
            np.minimum(max_pos // (self._width - 1), self._last_segment)
            if self._width > 1
            else self._last_segment
        )
        upper_bound = hashes | max_segment + 1 << self._line_bits
        first = np.searchsorted(
            self._keys, np.minimum(hashes | min_segment << self._line_bits, upper_bound)
        )
        key, next_key = (self._keys.take(first + step, mode="clip") for step in (0, 1))
        end = first + 1
        multi_matches = np.flatnonzero(next_key < upper_bound)
        end[multi_matches] = np.searchsorted(self._keys, upper_bound[multi_matches])
        is_self_match = (end == first + 1) & (self._line_of(key) == first_line + line)
        matches = np.flatnonzero((key < upper_bound) & (first < end) & ~is_self_match)
        matches = matches[np.argsort(line[matches])]
        return np.stack(
            [field[matches] for field in (line, min_pos, max_pos, first, end)]
        )

    def _candidates(
        self,
        roots: np.ndarray,
        probe: _LineBatch,
        hits: np.ndarray,
        hit_ids: np.ndarray,
        entries: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (indexed line, probe line) candidate pairs, filtered by length and segment position."""
        keys, right = self._keys[entries], hits[0][hit_ids]
        left = self._line_of(keys)
        if dense_pairs := self._crowded_pairs(left, right):
            # Skip the position filter: these pairs share so many segments that they would almost always pass.
            eligible, _ = self._fitting(roots, probe, *dense_pairs)
            return dense_pairs[0][eligible], dense_pairs[1][eligible]
        eligible, length_diff = self._fitting(roots, probe, left, right)
        keys, hit_ids, left, right = (
            array[eligible] for array in (keys, hit_ids, left, right)
        )
        # Edits in earlier segments account for the shift, and those in later ones for the remaining length difference.
        segment = (keys & _POSITION_MASK) >> self._line_bits
        position = segment * self._width
        segments_after = self._edits[left] - segment
        min_shift = np.maximum(
            np.maximum(hits[1][hit_ids] - position, -segment),
            length_diff - segments_after,
        )
        max_shift = np.minimum(
            np.minimum(hits[2][hit_ids] - position, segment),
            length_diff + segments_after,
        )
        pairs = np.sort((right << self._line_bits | left)[min_shift <= max_shift])
        pairs = pairs[find_run_boundaries(pairs)[:-1]]
        return self._line_of(pairs), pairs >> self._line_bits

    def _crowded_pairs(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Deduplicate the pairs if they span few probe lines and are heavily duplicated; otherwise return None."""
        if not len(right) or (int(np.ptp(right)) + 1) << self._line_bits > 16 * len(
            right
        ):
            return None
        first_line = int(right.min())
        seen = np.zeros(int(right.max()) - first_line + 1 << self._line_bits, bool)
        seen[right - first_line << self._line_bits | left] = True
        pairs = np.flatnonzero(seen)
        if len(pairs) * _SEGMENT_COUNT_THRESHOLD > len(right):
            return None
        return self._line_of(pairs), first_line + (pairs >> self._line_bits)

    def _fitting(
        self, roots: np.ndarray, probe: _LineBatch, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and length differences of the unconnected pairs that pass the length filter."""
        length_diff = probe.lengths[right] - self._own.lengths[left]
        probe_id = probe.first + right
        # For two lines of equal length, only the one with the higher id acts as the probe.
        mask = (
            (length_diff >= (left > probe_id))
            & (length_diff <= self._edits[left])
            & (roots[left] != roots[probe_id])
        )
        eligible = np.flatnonzero(mask)
        return eligible, length_diff[eligible]

    def _close_pairs(
        self, probe: _LineBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return one column (indexed line, probe line, count distance) per pair that passes the bigram filter."""
        indexed = self._own
        distances = probe.lengths[right] - self._own.lengths[left]
        for chunk in slices(
            lengths_to_offsets(probe.lengths[right]), _COMPARE_BATCH_SIZE
        ):
            differences = np.abs(
                indexed.bigrams[left[chunk]] - probe.bigrams[right[chunk]]
            )
            distances[chunk] += differences.view(f"u{differences.itemsize}").sum(
                1, dtype=np.uint32
            )
        # An edit changes at most four bigram counts, or three and the length, each by one.
        return np.stack([left, right, distances], dtype=np.int32)[
            :, distances <= 4 * self._edits[left]
        ]

    def _verified(
        self, roots: np.ndarray, probe: _LineBatch, pairs: np.ndarray, leaving: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify and merge ``pairs``, returning the updated ``roots`` and at most ``leaving`` unverified pairs.

        The closest pairs of each component are verified first; pairs that become connected meanwhile are skipped.
        """
        pairs = pairs.take(np.argsort(pairs[2]), axis=1)
        quota = 1
        while pairs.shape[1] > (0 if quota == 1 else leaving):
            in_quota = _is_in_first_n_occurrences(
                roots[pairs[0]], quota
            ) | _is_in_first_n_occurrences(roots[probe.first + pairs[1]], quota)
            pair_keys = np.sort(
                pairs[1][in_quota].astype(np.int64) << self._line_bits
                | pairs[0][in_quota]
            )
            pair_keys = pair_keys[find_run_boundaries(pair_keys)[:-1]]
            left = self._line_of(pair_keys)
            right = pair_keys >> self._line_bits
            for chunk in slices(
                lengths_to_offsets(probe.lengths[right]), _VERIFY_BATCH_SIZE
            ):
                unconnected = roots[left[chunk]] != roots[probe.first + right[chunk]]
                a = left[chunk][unconnected]
                b = right[chunk][unconnected]
                matched = pairs_within_edits(
                    _strings(probe.texts, b),
                    _strings(self._own.texts, a),
                    self._edits[a],
                )
                if matched.any():
                    roots = union_find(roots, a[matched], probe.first + b[matched])
            pairs = pairs.compress(
                ~in_quota & (roots[pairs[0]] != roots[probe.first + pairs[1]]), axis=1
            )
            quota *= _QUOTA_GROWTH
        return roots, pairs

    def _sketched(self, texts: pa.Array, first_line: int) -> _LineBatch:
        lengths = _lengths(texts)
        bigrams = np.empty((len(texts), 1 << self._bigram_bits), self._count_type)
        for chunk, codes, offsets in _iter_line_chunks(texts, lengths):
            bigrams[chunk] = _count_bigrams(codes, offsets, self._bigram_bits)
        return _LineBatch(first_line, texts, lengths, bigrams)

    def _filter_bits(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> self._filter_shift, _FILTER_MASKS.take(
            hashes & len(_FILTER_MASKS) - 1
        )

    def _line_of(self, keys: np.ndarray) -> np.ndarray:
        return keys & (1 << self._line_bits) - 1


def _iter_candidate_pairs(
    starts: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches that pair each index ``i`` with the ``counts[i]`` entries starting at ``starts[i]``."""
    for chunk in slices(lengths_to_offsets(counts), _PAIRS_AT_ONCE):
        yield chunk.start + lengths_to_parent_indices(counts[chunk]), ranges(
            starts[chunk], counts[chunk]
        )


def _is_in_first_n_occurrences(values: np.ndarray, count: int) -> np.ndarray:
    """Return a mask that selects the first ``count`` occurrences of each value."""
    keys = np.sort(values << _POSITION_BITS | np.arange(len(values)))
    mask = np.empty(len(values), bool)
    mask[keys & _POSITION_MASK] = (
        ranges(0, np.diff(find_run_boundaries(keys >> _POSITION_BITS))) < count
    )
    return mask


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.utf8_length(texts).to_numpy().astype(np.int64)


def _strings(texts: pa.Array, indices: np.ndarray) -> list[str]:
    distinct, inverse = np.unique(indices, return_inverse=True)
    return texts.take(distinct).to_numpy(zero_copy_only=False)[inverse].tolist()


def _iter_line_chunks(
    texts: pa.Array, lengths: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk of lines as its slice, the last byte of every character, and the line offsets."""
    for chunk in slices(lengths_to_offsets(lengths), _HASHED_AT_ONCE):
        data = get_bytes_and_offsets(pa.concat_arrays([texts[chunk]]))[0]
        yield chunk, data[np.append(data[1:] & 0xC0 != 0x80, True)], lengths_to_offsets(
            lengths[chunk]
        )


def _hash_segments(
    codes: np.ndarray, width: int, starts: np.ndarray | slice
) -> np.ndarray:
    """Return a 32-bit hash of the ``width`` bytes at each of ``starts``, using at most the first 64 bytes."""
    words = np.ndarray(
        len(codes), "<u8", np.append(codes, np.zeros(7, np.uint8)), strides=1
    )
    if width < 8:
        words = words & np.uint64((1 << 8 * width) - 1)
    hashes = words[starts] * _HASH_MULTIPLIERS[0]
    for offset, multiplier in zip(
        range(8, width, 8), _HASH_MULTIPLIERS[1:], strict=False
    ):
        hashes += words[min(offset, width - 8) :][starts] * multiplier
    return (hashes >> np.uint64(32)).view(np.int64)


def _count_bigrams(codes: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """Count each line's character bigrams by hash bucket."""
    buckets = (codes[:-1] * np.uint32(0x10DCD) + codes[1:]) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(32 - bits)
    size = len(offsets) - 1 << bits
    flat_indices = (
        np.repeat(np.arange(0, size, 1 << bits), np.diff(offsets))[:-1] + buckets
    )
    flat_indices[offsets[1:-1] - 1] = size
    return np.bincount(flat_indices, minlength=size)[:size].reshape(-1, 1 << bits)
