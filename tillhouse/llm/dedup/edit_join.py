"""Edit distance self-join of lines using segment partitioning (Pass-Join; Li et al., 2011).

A line that allows t edits is indexed by t + 1 evenly sized segments. The edits cannot affect every segment,
so a matching line contains one of them unchanged, at one of the few positions that the two lengths
allow. Each line probes exactly those substrings, and the resulting candidate pairs are verified.

Most lines have no candidates. Index entries and probes are therefore shuffled as 12-byte records, and text
is joined in only for candidate lines. Lines that allow many edits generate too many probes for this, and
are joined in :mod:`~tillhouse.llm.dedup.length_bands`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.arrays import (
    SpanHasher,
    mix64,
    lengths_to_offsets,
    find_run_boundaries,
)
from tillhouse.llm.common.batches import (
    CHUNK_BYTES,
    Batches,
    binary_array,
    split_batches,
    map_batches,
    slices,
    get_bytes_and_offsets,
)
from tillhouse.llm.dedup.edit_distance import (
    EditThreshold,
    to_code_points,
    within_edits,
)
from tillhouse.llm.dedup.length_bands import find_long_line_edges, with_line_sizes
from tillhouse.llm.dedup.linking import SLICE_WEIGHT, find_spanning_edges
from tillhouse.operators.frames import get_shuffle_partitions
from tillhouse.operators.screening import bloom_filtered_lookup
from tillhouse.sources.scratch import materialize

# The lowest bit of ``segment`` distinguishes index entries from probes. ``handle`` is a hash of the line.
_ENTRY_DTYPE = np.dtype([("segment", "<u4"), ("handle", "<i8")])
_ENTRIES_PER_SHARD = 1 << 19
_HOT_KEY_THRESHOLD = 8
# Sentinel for "multiple lines, at least one of them indexed". Real handles are odd, so it cannot collide.
_HOT_KEY_HANDLE = 0
# Shuffle probes up to this many edits, and whole lines above it. The cutoff does not affect the matches.
_MAX_PROBED_EDITS = 2


def summarize_lines(lines: DataFrame, threshold: EditThreshold) -> DataFrame:
    """Add size columns to ``lines`` and set ``line`` to null where it is too long for the short-line join."""
    # A pair is assigned to a join by its shorter line, so lines just above the cutoff take part in both joins.
    is_short = F.col("length") < _min_long_line_length(threshold) + _MAX_PROBED_EDITS
    return with_line_sizes(lines).withColumn("line", F.when(is_short, F.col("line")))


def find_similar_line_edges(
    lines: DataFrame,
    line_count: int,
    threshold: EditThreshold,
    slice_weight: int = SLICE_WEIGHT,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the ``line_id`` values of all distinct, matching lines.

    ``lines`` may contain duplicates and is scanned several times. ``line_count`` is its approximate row count,
    used to size the shards. Pass the materialized result of :func:`summarize_lines` as ``summary`` to save a scan.
    """
    if threshold.max_edits is not None and threshold.max_edits <= _MAX_PROBED_EDITS:
        return _find_short_line_edges(lines, line_count, threshold, slice_weight)
    if summary is None:
        summary = materialize(
            summarize_lines(lines.select("line_id", "line"), threshold), "outline"
        )
    short_lines = summary.filter(F.isnotnull("line")).select("line_id", "line")
    cutoff = _min_long_line_length(threshold)
    short_lines = materialize(short_lines, "short")
    edges = _find_short_line_edges(
        short_lines,
        line_count,
        replace(threshold, max_edits=_MAX_PROBED_EDITS),
        slice_weight,
    )
    # A character is at most four bytes, so checking the byte length first skips the character count for most lines.
    long_lines = lines.filter(
        (F.octet_length("line") >= 4 * cutoff)
        | (F.length(F.make_valid_utf8("line")) >= cutoff)
    )
    return edges.unionByName(
        find_long_line_edges(
            long_lines,
            threshold,
            slice_weight,
            summary.filter(F.col("length") >= cutoff),
        )
    )


def _min_long_line_length(threshold: EditThreshold) -> int:
    """Return the minimum length at which whole lines are shuffled instead of their probes."""
    return (_MAX_PROBED_EDITS + 1) * threshold.chars_per_edit


def _find_short_line_edges(
    lines: DataFrame, line_count: int, threshold: EditThreshold, slice_weight: int
) -> DataFrame:
    lines = lines.select(
        "line_id", "line", F.xxhash64("line").bitwiseOR(1).alias("handle")
    )
    collisions = materialize(
        _find_key_collisions(lines, line_count, threshold), "meetings"
    )
    candidate_handles = materialize(collisions.select("handle").distinct(), "wanted")
    candidates = materialize(
        bloom_filtered_lookup(lines, candidate_handles, ["handle"], "semi").distinct(),
        "lines",
    )
    entries = collisions.join(candidates, "handle").select(
        "key", F.col("line_id").alias("node"), "indexed", "line"
    )
    return find_spanning_edges(
        entries,
        partial(_make_verifier, threshold),
        1 + F.octet_length("line") / 2048,
        slice_weight,
    )


def compute_segment_keys(
    lines: list[str], threshold: EditThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and probe keys for ``lines``, and the position of the line that produced each key.

    A key is a hash of the substring, the indexed line's length and the segment number. Its lowest bit
    is set for a line's own segments (index entries), which also serve as probes.
    """
    codes, offsets = to_code_points(lines)
    span_hash = SpanHasher(codes)
    lengths = np.diff(offsets)
    keys, line_indices = [], []
    for length_diff, segment in product(
        range(threshold.edits(lengths).max(initial=0) + 1), repeat=2
    ):
        indexed_lengths = lengths - length_diff
        edits = threshold.edits(indexed_lengths)
        for shift in range(-segment, segment + 1):
            # Earlier segments account for ``shift`` characters of the length difference, and later ones for the rest.
            eligible = np.flatnonzero(
                (edits > 0) & (abs(length_diff - shift) <= edits - segment)
            )
            length = indexed_lengths[eligible]
            num_segments = edits[eligible] + 1
            origin = offsets[eligible] + shift
            substring_hash = span_hash(
                origin + segment * length // num_segments,
                origin + (segment + 1) * length // num_segments,
            )
            key = mix64(substring_hash + mix64(length << 32 | segment))
            keys.append(key << np.uint64(1) | np.uint64(length_diff == shift == 0))
            line_indices.append(eligible)
    return np.concatenate(keys), np.concatenate(line_indices)


def _find_key_collisions(
    lines: DataFrame, line_count: int, threshold: EditThreshold
) -> DataFrame:
    """Return the entries (``key``, ``indexed``, ``handle``) whose key is shared by an indexed line and another line."""
    worst_case_line = "x" * (threshold.max_edits + 1) * (threshold.chars_per_edit + 1)
    entry_count = line_count * len(
        compute_segment_keys([worst_case_line], threshold)[0]
    )
    num_shards = max(
        get_shuffle_partitions(lines.sparkSession), entry_count // _ENTRIES_PER_SHARD
    )

    def pack_entries(batches: Batches) -> Batches:
        for keys, handles in _iter_entries(batches, threshold):
            yield _pack_by_shard(keys, handles, num_shards)

    packed = map_batches(
        lines.select("handle", "line"),
        pack_entries,
        "shard long, salt long, entries binary",
    )
    collisions = packed.groupBy("shard", "salt").applyInArrow(
        _filter_colliding_entries, "key long, indexed boolean, handle long"
    )
    return collisions.distinct()


def _iter_entries(
    batches: Batches, threshold: EditThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield arrays of keys and handles in chunks of roughly ``_ENTRIES_PER_SHARD`` entries."""
    keys, handles = [], []
    for chunk in split_batches(batches, "line"):
        unique_handles, first_indices = np.unique(
            chunk["handle"].to_numpy(), return_index=True
        )
        chunk_keys, line_indices = compute_segment_keys(
            chunk["line"].take(first_indices).to_pylist(), threshold
        )
        keys.append(chunk_keys)
        handles.append(unique_handles[line_indices])
        if sum(map(len, keys)) >= _ENTRIES_PER_SHARD:
            yield np.concatenate(keys), np.concatenate(handles)
            keys, handles = [], []
    if any(map(len, keys)):
        yield np.concatenate(keys), np.concatenate(handles)


def _pack_by_shard(
    keys: np.ndarray, handles: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Pack entries by their key's shard, salting hot keys to limit skew.

    Lines that share a hot key within this batch are already known to collide. They go to a salted shard,
    and a single sentinel entry represents them in the key's unsalted shard.
    """
    keys = (keys >> np.uint64(32)) % np.uint64(num_shards) << np.uint64(
        32
    ) | keys & np.uint64(0xFFFFFFFF)
    order = np.argsort(keys)
    keys = keys[order].view(np.int64)
    handles = handles[order]
    is_new = np.r_[True, (keys[1:] != keys[:-1]) | (handles[1:] != handles[:-1])]
    keys, handles = keys[is_new], handles[is_new]

    bounds = find_run_boundaries(keys >> 1)
    sizes = np.diff(bounds)
    is_hot = np.repeat(sizes > _HOT_KEY_THRESHOLD, sizes)
    sentinel_keys = keys[bounds[:-1][sizes > _HOT_KEY_THRESHOLD]] | 1
    batches = []
    for mask, salt in ((~is_hot, 0), (is_hot, np.bitwise_xor.reduce(handles) | 1)):
        positions = np.searchsorted(keys[mask], sentinel_keys)
        output_keys = np.insert(keys[mask], positions, sentinel_keys)
        entries = np.empty(len(output_keys), _ENTRY_DTYPE)
        entries["segment"], entries["handle"] = output_keys & 0xFFFFFFFF, np.insert(
            handles[mask], positions, _HOT_KEY_HANDLE
        )
        shard_bounds = find_run_boundaries(output_keys >> 32)
        shard = output_keys[shard_bounds[:-1]] >> 32
        columns = {
            "shard": shard,
            "salt": np.full_like(shard, salt),
            "entries": binary_array(entries, shard_bounds),
        }
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _filter_colliding_entries(shard: pa.Table) -> pa.Table:
    entries = get_bytes_and_offsets(shard["entries"].combine_chunks())[0].view(
        _ENTRY_DTYPE
    )
    order = np.argsort(entries["segment"])
    segments = entries["segment"][order].astype(np.int64)
    handles = entries["handle"][order]
    is_indexed = (segments & 1).astype(bool)
    bounds = find_run_boundaries(segments >> 1)
    has_multiple_lines = np.minimum.reduceat(
        handles, bounds[:-1]
    ) != np.maximum.reduceat(handles, bounds[:-1])
    is_candidate = np.repeat(
        has_multiple_lines & np.logical_or.reduceat(is_indexed, bounds[:-1]),
        np.diff(bounds),
    )
    is_candidate &= handles != _HOT_KEY_HANDLE
    keys = shard["shard"][0].as_py() << 31 | segments[is_candidate] >> 1
    return pa.table(
        {
            "key": keys,
            "indexed": is_indexed[is_candidate],
            "handle": handles[is_candidate],
        }
    )


def _make_verifier(
    threshold: EditThreshold, entries: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    encoded = entries["line"].dictionary_encode()
    lines = encoded.dictionary.to_pylist()
    line_indices = encoded.indices.to_numpy()
    is_indexed = entries["indexed"].to_numpy(zero_copy_only=False)
    lengths = np.fromiter(map(len, lines), np.int64)
    sketches = np.concatenate(
        [
            _compute_bigram_parities(lines[chunk])
            for chunk in slices(lengths_to_offsets(lengths), CHUNK_BYTES)
        ]
    )

    @cache
    def is_within_edits(a: int, b: int, edits: int) -> bool:
        return within_edits(lines[a], lines[b], edits)

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        a, b = line_indices[left], line_indices[right]
        edits = threshold.edits(np.minimum(lengths[a], lengths[b]))
        is_match = (is_indexed[left] | is_indexed[right]) & (
            np.bitwise_count(sketches[a] ^ sketches[b]) <= 4 * edits
        )
        pairs = (
            np.minimum(a, b)[is_match].tolist(),
            np.maximum(a, b)[is_match].tolist(),
            edits[is_match].tolist(),
        )
        is_match[is_match] = list(map(is_within_edits, *pairs))
        is_within_edits.cache_clear()
        return is_match

    return verify_pairs


def _compute_bigram_parities(lines: list[str]) -> np.ndarray:
    """Compute a 64-bit parity sketch per line. Each bigram flips one bit, so one edit changes at most four bits."""
    codes, offsets = to_code_points(lines)
    bit_positions = (codes[:-1] * np.uint32(0x10DCD) + codes[1:]) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(26)
    bigram_masks = np.append(np.uint64(1) << bit_positions, np.uint64(0))
    bigram_masks[offsets[1:] - 1] = 0
    return np.bitwise_xor.reduceat(bigram_masks, offsets[:-1])
