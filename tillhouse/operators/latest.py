"""Select the latest record or the top N rows per key.

Spark applies this form of rank filter both before and after the shuffle. Each input partition therefore
shuffles at most N rows per key, regardless of skew, and unused columns are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.screening import bloom_filtered_lookup
from tillhouse.sources.scratch import materialize


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Null is treated as a key value."""
    return get_top_n_per_key(
        df, keys, [F.desc(column) for column in order_by], 1, "_position"
    ).drop("_position")


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key according to ``order_by``, numbered from 1 in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )


def split_by_key_conflict(
    batch_df: DataFrame, existing_dfs: list[DataFrame], key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``batch_df`` into rows with an existing or duplicate key and rows that need no deduplication.

    Only key hashes are shuffled to detect conflicts.
    """
    hashed_batch, *hashed_existing = (
        df.withColumn("_key_hash", F.xxhash64(key)) for df in (batch_df, *existing_dfs)
    )
    hash_counts = (
        union_all(df.select("_key_hash") for df in (hashed_batch, *hashed_existing))
        .groupBy("_key_hash")
        .count()
    )
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select("_key_hash"), "contested"
    )
    conflicting_df, unique_df = (
        bloom_filtered_lookup(hashed_batch, duplicate_hashes, ["_key_hash"], how)
        for how in ("semi", "anti")
    )
    return conflicting_df.select(*batch_df.columns), unique_df.select(*batch_df.columns)
