"""Corpus-wide aggregation of hashed feature counts into a fixed-size array."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.common.batches import Batches, map_batches

BLOCK_CELLS = 1024
_BLOCK_SCHEMA = "block long, counts binary"

type Tallies = Iterator[tuple[np.ndarray, np.ndarray | int]]


def aggregate_counts(
    df: DataFrame, count_features: Callable[[Batches], Tallies], num_cells: int
) -> np.ndarray:
    """Sum the non-negative increments that ``count_features`` yields over ``df`` into an array of size ``num_cells``.

    Each task pre-aggregates its partition and emits the partial counts in blocks of adjacent cells, so the
    shuffle costs a byte or two per cell per task, regardless of feature frequency.
    """
    num_blocks = -(-num_cells // BLOCK_CELLS)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_blocks * BLOCK_CELLS, np.int64)
        for indices, increments in count_features(batches):
            np.add.at(counts, indices, increments)
        yield _pack_counts(counts)

    def merge_counts(batches: Batches) -> Batches:
        yield _pack_counts(_sum_blocks(batches, num_blocks))

    partial_counts = map_batches(df, count_partition, _BLOCK_SCHEMA)
    totals = map_batches(
        partial_counts.repartition("block"), merge_counts, _BLOCK_SCHEMA
    )
    return _sum_blocks(totals.toArrow().to_batches(), num_blocks)[:num_cells]


def _pack_counts(counts: np.ndarray) -> pa.RecordBatch:
    """Serialize each nonzero block of ``counts`` using the smallest unsigned integer type that fits."""
    blocks = counts.reshape(-1, BLOCK_CELLS)
    block_max = blocks.max(1)
    nonzero_blocks = np.flatnonzero(block_max)
    packed = [
        blocks[block]
        .astype(f"<u{np.min_scalar_type(block_max[block]).itemsize}")
        .tobytes()
        for block in nonzero_blocks
    ]
    return pa.record_batch(
        {"block": nonzero_blocks, "counts": pa.array(packed, pa.binary())}
    )


def _sum_blocks(batches: Iterable[pa.RecordBatch], num_blocks: int) -> np.ndarray:
    counts = np.zeros((num_blocks, BLOCK_CELLS), np.int64)
    for batch in batches:
        for block, packed in zip(
            batch["block"].to_pylist(), batch["counts"].to_pylist(), strict=True
        ):
            counts[block] += np.frombuffer(
                packed, f"<u{len(packed) // BLOCK_CELLS}"
            ).astype(np.int64)
    return counts.ravel()
