"""Order summaries, revenue trends and margin distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.numbers import (
    MONEY_TOTAL_TYPE,
    money_sum_or_zero,
    ratio,
    rounded_ratio,
    sum_or_zero,
)
from tillhouse.operators.calendar import pad_with_date_spine
from tillhouse.operators.running import add_cumulative_counts, exact_percentile

PERCENTILES = (10, 25, 50, 75, 90)
TRAILING_DAYS = (7, 28)

# A day is a spike if its revenue exceeds SPIKE_FACTOR times the mean of the preceding SPIKE_BASELINE_DAYS days.
SPIKE_FACTOR = 3
SPIKE_BASELINE_DAYS = 28


def order_summary(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order. ``is_consistent`` is true if its lines agree on date and customer.

    Pre-aggregating by product gives the distinct product count and spreads very large orders across tasks.
    """
    order_products = (
        lines.filter(F.isnotnull("order_id"))
        .groupBy("order_id", "product_code")
        .agg(
            M.line_count(),
            M.units_sold(),
            M.revenue(),
            M.profit(),
            M.first_order_date(),
            M.last_order_date(),
            F.min("customer_id").alias("least_customer"),
            F.max("customer_id").alias("greatest_customer"),
            F.max("revenue").alias("best_line"),
        )
    )
    order_date = F.min("first_order_date")
    customer_id = F.min("least_customer")
    product_sort_key = F.struct(
        F.isnull("best_line"), -F.col("best_line"), "product_code"
    )
    is_consistent = order_date.eqNullSafe(
        F.max("last_order_date")
    ) & customer_id.eqNullSafe(F.max("greatest_customer"))
    return order_products.groupBy("order_id").agg(
        order_date.alias("order_date"),
        customer_id.alias("customer_id"),
        F.sum("line_count").alias("line_count"),
        F.count("*").alias("product_count"),
        F.sum("units_sold").alias("units"),
        M.revenue(),
        M.profit(),
        F.min(product_sort_key)["product_code"].alias("top_product_code"),
        is_consistent.alias("is_consistent"),
    )


def daily_trend(lines: DataFrame) -> DataFrame:
    """Compute revenue per market for every calendar day, with rolling and year-to-date totals and spike flags."""
    grouped = lines.filter(F.isnotnull("order_date")).groupBy(
        "market", F.col("order_date").alias("date_day")
    )
    padded = pad_with_date_spine(grouped.agg(M.revenue()), "date_day", ["market"])
    daily_revenue = padded.groupBy("market", "date_day").agg(
        money_sum_or_zero("revenue").alias("revenue")
    )

    def sum_revenue(window: WindowSpec) -> Column:
        return F.sum("revenue").over(window).cast(MONEY_TOTAL_TYPE)

    # Each window partition has one row per calendar day, so row offsets equal day offsets.
    market_window = Window.partitionBy("market").orderBy("date_day")
    ytd_window = Window.partitionBy("market", F.year("date_day")).orderBy("date_day")
    baseline_total = sum_revenue(market_window.rowsBetween(-SPIKE_BASELINE_DAYS, -1))
    has_baseline = (F.row_number().over(market_window) > SPIKE_BASELINE_DAYS) & (
        baseline_total > 0
    )
    return daily_revenue.select(
        "*",
        *(
            sum_revenue(market_window.rowsBetween(1 - days, 0)).alias(
                f"revenue_{days}d"
            )
            for days in TRAILING_DAYS
        ),
        sum_revenue(ytd_window).alias("revenue_ytd"),
        (
            has_baseline
            & (F.col("revenue") * SPIKE_BASELINE_DAYS > baseline_total * SPIKE_FACTOR)
        ).alias("is_spike"),
    )


def year_over_year(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue per subcategory, with year-over-year growth and share of category revenue."""
    monthly_revenue = (
        lines.filter(F.isnotnull("order_date"))
        .groupBy(
            "category", "subcategory", month_start("order_date").alias("month_start")
        )
        .agg(M.revenue())
    )
    subcategory_window = Window.partitionBy("category", "subcategory").orderBy(
        month_index("month_start")
    )
    comparison_df = monthly_revenue.withColumns(
        {
            "prior_year_revenue": F.max("revenue").over(
                subcategory_window.rangeBetween(-12, -12)
            ),
            "category_revenue": F.sum("revenue").over(
                Window.partitionBy("category", "month_start")
            ),
        }
    )
    return comparison_df.select(
        *monthly_revenue.columns,
        "prior_year_revenue",
        rounded_ratio(
            F.col("revenue") - F.col("prior_year_revenue"), "prior_year_revenue", 4
        ).alias("growth"),
        rounded_ratio("revenue", "category_revenue", 4).alias("category_share"),
    )


def margin_percentiles(lines: DataFrame) -> DataFrame:
    """Compute exact line margin percentiles from a histogram, per category and overall."""
    group_cols = ["is_total", "category"]
    histogram = (
        lines.groupBy("category", "profit_margin")
        .agg(F.count("profit_margin").alias("row_count"))
        .filter(F.col("row_count") > 0)
        .withColumn("is_total", F.explode(F.lit([False, True])))
        .withColumn("category", F.when(~F.col("is_total"), F.col("category")))
        .groupBy(*group_cols, "profit_margin")
        .agg(F.sum("row_count").alias("row_count"))
    )

    def share_at_or_above(margin: float) -> Column:
        return ratio(
            sum_or_zero(F.when(F.col("profit_margin") >= margin, F.col("row_count"))),
            F.sum("row_count"),
        )

    return (
        add_cumulative_counts(histogram, group_cols, "profit_margin")
        .groupBy(*group_cols)
        .agg(
            F.sum("row_count").alias("line_count"),
            *(
                exact_percentile("profit_margin", percent).alias(f"p{percent}")
                for percent in PERCENTILES
            ),
            share_at_or_above(M.GOOD_MARGIN).alias("good_share"),
            share_at_or_above(M.EXCELLENT_MARGIN).alias("excellent_share"),
        )
    )
