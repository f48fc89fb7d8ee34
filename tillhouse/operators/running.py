"""Running totals and exact quantiles over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.scratch import materialize

MAX_ROWS_PER_TASK = 100_000


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column | str],
) -> DataFrame:
    """Add ``running_<name>`` (inclusive cumulative sum) and ``total_<name>`` (group total) for each amount.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned evenly,
    and each partition is summed independently and offset by the total of the preceding partitions.
    ``order_by`` must have no ties within a group, and amounts must not be null.
    """
    # Range boundaries are sampled, so materialize to ensure both passes below see the same partitions.
    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")

    subtotals = partitioned_df.groupBy(*group_cols, "_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = subtotals.select(
        *group_cols,
        "_range",
        *(
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(full_window).alias(f"total_{name}") for name in amounts),
    )

    running_window = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        null_safe_join(partitioned_df, offsets, [*group_cols, "_range"])
        .withColumns(running_totals)
        .drop("_range")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add global row numbers, starting at 1, according to ``order_by``.

    The input is materialized and counted first, and is numbered in a single task only if it is small.
    """
    df = materialize(df, "numbered")
    if df.count() <= MAX_ROWS_PER_TASK:
        return df.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    numbered_df = add_running_totals(df, [], order_by, {output_col: F.lit(1)})
    return numbered_df.select(
        *df.columns, F.col(f"running_{output_col}").alias(output_col)
    )


def add_cumulative_counts(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts to a histogram (one ``row_count`` per group and value) for :func:`exact_percentile`."""
    return add_running_totals(
        histogram_df, group_cols, [value_col], {"rows": "row_count"}
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate the output of :func:`add_cumulative_counts` to the value at rank ``ceil(percent * n / 100)``."""
    return F.min(
        F.when(
            F.col("running_rows") * 100 >= F.col("total_rows") * percent,
            F.col(value_col),
        )
    )
