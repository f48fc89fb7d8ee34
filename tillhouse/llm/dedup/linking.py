"""Self equi-join that verifies candidate pairs within each task and returns a spanning forest.

Near-duplicate detection only needs the connected components of the verified pairs, not the pairs themselves.
Entries that share a key are therefore compared within one task, and pairs that are already connected are
skipped. As a result, n entries yield fewer than n edges, no matter how many pairs match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.arrays import find_run_boundaries
from tillhouse.llm.common.batches import Batches, map_batches
from tillhouse.operators.components import union_find
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

SLICE_WEIGHT = 4096
_PAIRS_AT_ONCE = 1 << 14

# Takes a batch of entries and returns a vectorized predicate that checks which pairs of row indices match.
type Verifier = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def find_spanning_edges(
    entries: DataFrame, verifier: Verifier, weight: Column, slice_weight: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the ``node`` values of all matching entries that share a ``key``.

    A key whose total weight exceeds ``slice_weight`` is split across tasks without losing pairs.
    """
    node_type = entries.schema["node"].dataType.simpleString()
    partitioned = (
        split_skewed_keys(entries, weight, slice_weight)
        .repartition("key")
        .sortWithinPartitions("key")
    )

    def find_edges(batches: Batches) -> Batches:
        for batch in _rebatch_by_key(batches):
            yield _build_spanning_forest(batch, verifier)

    return map_batches(partitioned, find_edges, f"a {node_type}, b {node_type}")


def split_skewed_keys(
    entries: DataFrame, weight: Column, slice_weight: int
) -> DataFrame:
    """Hash the entries of each skewed key into slices, and replicate them under a new key for each pair of slices."""
    slice_counts = entries.groupBy("key").agg(
        F.ceil(F.sum(weight) / slice_weight).alias("slices")
    )
    skewed_keys = materialize(slice_counts.filter(F.col("slices") > 1), "crowded")
    if skewed_keys.isEmpty():
        return entries
    slice_id = F.col("own")
    num_slices = F.coalesce("slices", F.lit(1))
    return (
        lookup(entries, skewed_keys, ["key"])
        .withColumn("own", F.pmod(F.xxhash64("node"), num_slices))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .filter((slice_id != F.col("other")) | (num_slices == 1))
        .withColumn(
            "key",
            F.xxhash64(
                "key", F.least(slice_id, "other"), F.greatest(slice_id, "other")
            ),
        )
        .select(*entries.columns)
    )


def _rebatch_by_key(batches: Batches) -> Batches:
    """Rebatch key-sorted input so that no key spans two batches, dropping keys with a single entry."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        bounds = find_run_boundaries(batch["key"].to_numpy())[:-1]
        sizes = np.diff(bounds)
        remainder = batch[bounds[-1] :]
        if (sizes > 1).any():
            yield batch[: bounds[-1]].filter(pa.array(np.repeat(sizes > 1, sizes)))
    if remainder is not None and len(remainder) > 1:
        yield remainder


def _build_spanning_forest(batch: pa.RecordBatch, verifier: Verifier) -> pa.RecordBatch:
    encoded = batch["node"].dictionary_encode()
    nodes = encoded.dictionary
    node_indices = encoded.indices.to_numpy()
    verify_pairs = verifier(batch)
    roots = np.arange(len(nodes))
    for left, right in _pairs(batch["key"].to_numpy()):
        is_disconnected = roots[node_indices[left]] != roots[node_indices[right]]
        left = left[is_disconnected]
        right = right[is_disconnected]
        is_match = verify_pairs(left, right)
        roots = union_find(
            roots, node_indices[left[is_match]], node_indices[right[is_match]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"a": nodes.take(non_roots), "b": nodes.take(roots[non_roots])}
    )


def _pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs with equal keys in bounded chunks, starting with adjacent indices."""
    bounds = find_run_boundaries(keys)
    left = np.arange(len(keys))
    remaining_in_group = np.repeat(bounds[1:], np.diff(bounds)) - left - 1
    distance = 1
    while len(left := left[remaining_in_group[left] >= distance]):
        offsets = np.arange(
            distance, distance + min(distance, 1 + _PAIRS_AT_ONCE // len(left))
        )
        rows, columns = np.nonzero(offsets <= remaining_in_group[left, None])
        yield left[rows], left[rows] + offsets[columns]
        distance += len(offsets)
