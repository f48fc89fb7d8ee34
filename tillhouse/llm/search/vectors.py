"""Utilities for preparing embedding tables and cogrouping query blocks with candidate blocks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_library


@dataclass(frozen=True)
class BlockSizes:
    """Approximate number of query and candidate vector components per task."""

    queries: int = 1 << 20
    candidates: int = 1 << 20


def select_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as ``vector``) from rows with a non-null id and only finite components."""
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    return vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: F.abs(x) < float("inf"))
    )


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by ``vec_id``, keeping the greatest vector, and materialize the result."""
    return materialize(
        vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )


class Tiling:
    """Pairs each query block with every candidate block of the same vector dimension."""

    def __init__(self, queries: DataFrame, candidates: DataFrame, sizes: BlockSizes):
        def count_blocks(
            vectors: DataFrame, block_size: int, output_col: str
        ) -> DataFrame:
            components = F.sum(F.greatest(F.size("vector"), F.lit(1)))
            return vectors.groupBy(F.size("vector").alias("length")).agg(
                F.ceil(components / block_size).alias(output_col)
            )

        layout = count_blocks(queries, sizes.queries, "rows").join(
            count_blocks(candidates, sizes.candidates, "columns"), "length"
        )
        self._layout = materialize(layout, "layout")
        self._candidates = self._dealt(candidates, "column", "row")
        ship_library(queries.sparkSession)

    def apply(
        self,
        queries: DataFrame,
        function: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``function`` to every tile (a query block paired with a candidate block) and combine the results."""

        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return (
                function(query_block, candidate_block.sort_by("vec_id"))
                if len(query_block) and len(candidate_block)
                else pa.table({})
            )

        tile_keys = ("length", "row", "column")
        cogrouped = (
            self._dealt(queries, "row", "column")
            .groupBy(*tile_keys)
            .cogroup(self._candidates.groupBy(*tile_keys))
        )
        return cogrouped.applyInArrow(process_tile, schema)

    def _dealt(
        self, vectors: DataFrame, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        joined_df = lookup(
            vectors.withColumn("length", F.size("vector")),
            self._layout,
            ["length"],
            "inner",
        )
        return joined_df.select(
            *vectors.columns,
            "length",
            F.pmod(F.xxhash64("vec_id"), F.col(f"{partition_axis}s")).alias(
                partition_axis
            ),
            F.explode(
                F.sequence(F.lit(0).cast("long"), F.col(f"{replication_axis}s") - 1)
            ).alias(replication_axis),
        )


def block_to_matrix(block: pa.Table) -> np.ndarray:
    """Convert a block to a matrix with one vector per row."""
    values = block["vector"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(block), len(values) // len(block))


def rank_top_k(matches: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` matches per query with their ``rank``, breaking ties by the smaller ``vec_id``."""
    ranked_df = get_top_n_per_key(
        matches, ["query_id"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
