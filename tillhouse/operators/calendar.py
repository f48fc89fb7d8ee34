"""Date spines for filling gaps in daily time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum ``date_col``, or no rows if there are no dates."""
    return df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days")).select(
        F.explode("days").alias(date_col)
    )


def pad_with_date_spine(
    daily_df: DataFrame,
    date_col: str,
    group_cols: Sequence[str] = (),
    spanning: Column | None = None,
) -> DataFrame:
    """Append one null-filled row per group and date to ``daily_df``, so that aggregating it leaves no gaps.

    The spine runs from the minimum to the maximum ``date_col`` of the rows matching ``spanning`` (all
    rows by default). Rows outside that range are dropped.
    """
    daily_df = materialize(daily_df, "days")
    date_range = (
        (daily_df if spanning is None else daily_df.filter(spanning))
        .agg(F.min(date_col), F.max(date_col))
        .first()
    )
    start_date, end_date = map(date_literal, date_range)
    groups_df = (
        daily_df.select(*group_cols).distinct()
        if group_cols
        else daily_df.sparkSession.range(1, numPartitions=1)
    )
    spine_df = groups_df.select(
        *group_cols, F.explode(F.sequence(start_date, end_date)).alias(date_col)
    )
    return union_all(
        [daily_df.filter(F.col(date_col).between(start_date, end_date)), spine_df]
    )
