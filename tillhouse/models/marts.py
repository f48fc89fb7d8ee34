"""Data marts: the sales fact table aggregated by day, month, customer, product and region.

Each mart aggregates before joining its dimension, so the join is one-to-one. Spark shuffles distinct
counts by both the grouping key and the counted value, so a skewed group is spread across all tasks.

Totals and distinct counts are separate aggregations, each reading only the columns it needs from the
stored fact table. Combining them would shuffle a full set of decimal totals with every counted value.
Use ``one_pass`` when the input is not materialized, as computing it twice would cost more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.operators.frames import null_safe_join

_COUNT_COLUMNS = ("sales_line_count", "order_count", "customer_count")
_TOTAL_COLUMNS = ("units_sold", "revenue", "estimated_cost", "profit", "profit_margin")


def mart_sales_daily(lines: DataFrame, one_pass: bool = False) -> DataFrame:
    """Return one row per day with sales, plus one for null order dates. ``day_of_week`` is 0 on Sundays."""
    return _aggregate_by_period(lines, "order_date", one_pass).select(
        "order_date",
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        (F.dayofweek("order_date") - 1).alias("day_of_week"),
        *_COUNT_COLUMNS,
        *_TOTAL_COLUMNS,
        "weighted_average_discount",
        "unprofitable_line_count",
    )


def mart_sales_monthly(lines: DataFrame, one_pass: bool = False) -> DataFrame:
    """Return one row per month with sales, with growth relative to the previous month that had sales.

    Profit growth divides by the absolute previous profit, so recovering from a loss counts as positive growth.
    """
    monthly = _aggregate_by_period(
        lines.withColumn("month_start", month_start("order_date")),
        "month_start",
        one_pass,
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(F.asc_nulls_last("month_start"))
    lag_columns = {
        f"previous_{metric}": F.lag(metric).over(month_window)
        for metric in ("revenue", "profit")
    }
    revenue_growth = rounded_ratio(
        F.col("revenue") - F.col("previous_revenue"), "previous_revenue", 4
    )
    profit_growth = rounded_ratio(
        F.col("profit") - F.col("previous_profit"), F.abs("previous_profit"), 4
    )
    return monthly.withColumns(lag_columns).select(
        "month_start",
        F.year("month_start").alias("order_year"),
        F.month("month_start").alias("order_month"),
        *_COUNT_COLUMNS,
        *_TOTAL_COLUMNS,
        "weighted_average_discount",
        revenue_growth.alias("month_over_month_revenue_growth"),
        profit_growth.alias("month_over_month_profit_growth"),
    )


def mart_customer_360(
    lines: DataFrame, dim_customer: DataFrame, one_pass: bool = False
) -> DataFrame:
    """Return lifetime metrics for each customer in ``dim_customer`` who has purchases."""
    distinct_counts = (M.order_count(), M.product_count(), M.region_count())
    return _aggregate_by_dimension(
        lines, dim_customer, "customer_id", distinct_counts, one_pass
    ).select(
        "customer_id",
        "first_name",
        "last_name",
        "full_name",
        "gender",
        "marital_status",
        "email_address",
        "annual_income",
        "education_level",
        "occupation",
        "is_home_owner",
        "first_order_date",
        "last_order_date",
        "sales_line_count",
        "order_count",
        F.col("product_count").alias("distinct_products_purchased"),
        F.col("region_count").alias("distinct_regions"),
        F.col("units_sold").alias("lifetime_units"),
        F.col("revenue").alias("lifetime_revenue"),
        F.col("estimated_cost").alias("lifetime_estimated_cost"),
        F.col("profit").alias("lifetime_profit"),
        F.col("profit_margin").alias("lifetime_profit_margin"),
        _average_order_value(),
        "average_revenue_per_unit",
    )


def mart_product_performance(
    lines: DataFrame, dim_product: DataFrame, one_pass: bool = False
) -> DataFrame:
    """Return lifetime metrics for each product with sales, including the unknown member."""
    return _aggregate_by_dimension(
        lines,
        dim_product,
        "product_code",
        (M.order_count(), M.customer_count()),
        one_pass,
    ).select(
        *dim_product.columns,
        *_COUNT_COLUMNS,
        *_TOTAL_COLUMNS,
        "average_revenue_per_unit",
        "weighted_average_discount",
        *_sale_date_range_columns(),
    )


def mart_region_performance(
    lines: DataFrame, dim_region: DataFrame, one_pass: bool = False
) -> DataFrame:
    """Return lifetime metrics for each region code with sales, including the unknown member."""
    geo_columns = (
        "region_code",
        "city",
        "state",
        "country",
        "region",
        "market",
        "country_latitude",
        "country_longitude",
    )
    distinct_counts = (M.order_count(), M.customer_count(), M.product_count())
    return _aggregate_by_dimension(
        lines, dim_region, "region_code", distinct_counts, one_pass
    ).select(
        *geo_columns,
        *_COUNT_COLUMNS,
        F.col("product_count").alias("distinct_products_sold"),
        *_TOTAL_COLUMNS,
        _average_order_value(),
        "weighted_average_discount",
        *_sale_date_range_columns(),
    )


def _aggregate_by_period(
    lines: DataFrame, period_column: str, one_pass: bool
) -> DataFrame:
    grouped = lines.groupBy(period_column)
    distinct_counts = (M.order_count(), M.customer_count())
    if one_pass:
        return grouped.agg(*_sales_aggregates(), *distinct_counts)
    return null_safe_join(
        grouped.agg(*_sales_aggregates()),
        grouped.agg(*distinct_counts),
        [period_column],
    )


def _aggregate_by_dimension(
    lines: DataFrame,
    dim_df: DataFrame,
    key: str,
    distinct_counts: Sequence[Column],
    one_pass: bool,
) -> DataFrame:
    grouped = lines.groupBy(key)
    if one_pass:
        return grouped.agg(*_sales_aggregates(), *distinct_counts).join(dim_df, key)
    return (
        grouped.agg(*_sales_aggregates())
        .join(grouped.agg(*distinct_counts), key, "left")
        .join(dim_df, key)
    )


def _sales_aggregates() -> list[Column]:
    """Return the shared aggregate expressions. Spark prunes any that a mart does not select."""
    return [
        M.line_count().alias("sales_line_count"),
        M.unprofitable_line_count(),
        M.first_order_date(),
        M.last_order_date(),
        M.units_sold(),
        M.revenue(),
        M.estimated_cost(),
        M.profit(),
        M.profit_margin(),
        M.weighted_average_discount(),
        M.average_revenue_per_unit(),
    ]


def _average_order_value() -> Column:
    return rounded_ratio("revenue", "order_count", 2).alias("average_order_value")


def _sale_date_range_columns() -> list[Column]:
    return [
        F.col("first_order_date").alias("first_sale_date"),
        F.col("last_order_date").alias("last_sale_date"),
    ]
