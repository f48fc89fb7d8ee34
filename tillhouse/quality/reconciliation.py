"""Reconcile line counts, units, revenue and profit from silver through to the marts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero, sum_or_zero
from tillhouse.models.lineage import TableReader
from tillhouse.operators.frames import union_all


class _MeasureColumns(NamedTuple):
    """Names of a model's measure columns. If ``lines`` is ``None``, each row counts as one sales line."""

    lines: str | None = "sales_line_count"
    units: str = "units_sold"
    revenue: str = "revenue"
    profit: str = "profit"


_RECONCILED_MODELS = {
    "silver_sales": _MeasureColumns(None, "quantity", "sales"),
    "fct_sales": _MeasureColumns(None, "quantity"),
    "mart_sales_daily": _MeasureColumns(),
    "mart_sales_monthly": _MeasureColumns(),
    "mart_customer_360": _MeasureColumns(
        units="lifetime_units", revenue="lifetime_revenue", profit="lifetime_profit"
    ),
    "mart_product_performance": _MeasureColumns(),
    "mart_region_performance": _MeasureColumns(),
}


def reconcile(read: TableReader) -> DataFrame:
    """Compute each model's totals independently and compare them with ``silver_sales``.

    Only the customer mart is allowed to differ, as it excludes sales lines with no matching customer record.
    """
    totals_df = union_all(
        _totals(read(model), model, columns)
        for model, columns in _RECONCILED_MODELS.items()
    )
    measures = F.struct("line_count", "units", "revenue", "profit")
    # The unpartitioned window is safe: there is only one row per model.
    silver_totals = F.max(F.when(F.col("model") == "silver_sales", measures)).over(
        Window.partitionBy()
    )
    return totals_df.withColumn("silver", silver_totals).select(
        *totals_df.columns,
        (F.col("silver.line_count") - F.col("line_count")).alias("missing_lines"),
        (F.col("silver.revenue") - F.col("revenue"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("missing_revenue"),
        (measures == F.col("silver")).alias("balanced"),
    )


def _totals(df: DataFrame, model: str, columns: _MeasureColumns) -> DataFrame:
    return df.agg(
        F.lit(model).alias("model"),
        (sum_or_zero(columns.lines) if columns.lines else F.count("*")).alias(
            "line_count"
        ),
        sum_or_zero(columns.units).alias("units"),
        money_sum_or_zero(columns.revenue).alias("revenue"),
        money_sum_or_zero(columns.profit).alias("profit"),
    )
