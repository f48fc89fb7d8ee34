"""Single-pass heavy hitter detection using fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch tracking this many values has a count error below 0.025% of the total row count.
MAX_TRACKED_VALUES = 10_000
MIN_FREQUENCY = 0.0005

# Sketches are merged in two stages, so that no task receives one from every input partition.
_MERGE_GROUPS = 256


def heavy_values(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Return each column's values, including null, estimated to occur in at least ``min_share`` of the rows.

    All ``columns`` must have the same type. The result has at most about ``1 / min_share`` rows per column,
    with ``column_name``, ``value``, ``estimated_rows`` and the exact ``total_rows``.
    """
    if not MIN_FREQUENCY <= min_share <= 1:
        raise ValueError(f"share must lie between {MIN_FREQUENCY} and 1")
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    sketches = (
        df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            F.count("*").alias("_rows"),
            *(
                F.call_function("approx_top_k_accumulate", name, max_tracked).alias(
                    name
                )
                for name in columns
            ),
        )
        .unpivot("_rows", list(columns), "column_name", "summary")
    )
    merged_sketch = F.call_function("approx_top_k_combine", "summary", max_tracked)
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(1 / min_share) + 1)
    )
    return (
        sketches.groupBy("column_name")
        .agg(top_k.alias("commonest"), F.sum("_rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline("commonest").alias("value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)
    )
