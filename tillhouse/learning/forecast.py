"""Twelve-month revenue forecast per category, modeled as level * damped growth * seasonal index."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, month_start
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero, ratio
from tillhouse.sources.scratch import materialize

# Year-over-year growth is clamped to a factor of two, then damped because only part of it is expected to persist.
GROWTH_DAMPING = 0.7
GROWTH_LIMIT = 2.0


def forecast_revenue(lines: DataFrame, first_month: date) -> DataFrame:
    """Return forecast and actual revenue for the twelve months starting at ``first_month``.

    The forecast uses only earlier months. Seasonality is pooled across categories because small ones are
    too noisy alone. Level and growth are estimated per category from its last two deseasonalized years.
    """
    forecast_start = month_start(date_literal(first_month))
    monthly = (
        lines.dropna(subset=["order_date", "category"])
        .groupBy("category", month_start("order_date").alias("month_start"))
        .agg(money_sum_or_zero("revenue").alias("revenue"))
    )
    monthly = materialize(monthly, "months")
    history = monthly.filter(F.col("month_start") < forecast_start)

    # Build a month spine per category: 24 months back and 12 ahead, starting no earlier than its first sale.
    timeline = (
        history.groupBy("category")
        .agg(F.min("month_start").alias("first_sold"))
        .withColumn("months_ahead", F.explode(F.sequence(F.lit(-24), F.lit(11))))
        .withColumn("month_start", F.add_months(forecast_start, "months_ahead"))
        .filter(F.col("month_start") >= F.col("first_sold"))
        .withColumn("month", F.month("month_start"))
        .join(monthly, ["category", "month_start"], "left")
        .join(F.broadcast(_seasonal_indices(history)), "month", "left")
        .withColumns(
            {
                "revenue": F.zeroifnull("revenue"),
                "season": F.coalesce("season", F.lit(1.0)),
            }
        )
    )

    growth = F.coalesce(ratio("level", "earlier_level"), F.lit(1.0))
    damped_growth = (
        F.greatest(F.least(growth, F.lit(GROWTH_LIMIT)), F.lit(1 / GROWTH_LIMIT))
        ** GROWTH_DAMPING
    )
    return (
        timeline.withColumns(
            {
                "level": _deseasonalized_level(-12, -1),
                "earlier_level": _deseasonalized_level(-24, -13),
            }
        )
        .filter(F.col("months_ahead") >= 0)
        .select(
            "category",
            "month_start",
            F.col("revenue").cast(MONEY_TOTAL_TYPE).alias("actual_revenue"),
            (F.col("level") * damped_growth * F.col("season")).alias(
                "forecast_revenue"
            ),
        )
    )


def _deseasonalized_level(start_offset: int, end_offset: int) -> Column:
    """Return a category's deseasonalized monthly revenue over an inclusive range of month offsets, floored at 0."""
    in_range = F.col("months_ahead").between(start_offset, end_offset)
    category_window = Window.partitionBy("category")
    revenue_sum, season_sum = (
        F.sum(F.when(in_range, F.col(name))).over(category_window)
        for name in ("revenue", "season")
    )
    return F.greatest(ratio(revenue_sum, season_sum), F.lit(0.0))


def _seasonal_indices(history: DataFrame) -> DataFrame:
    """Return the median ratio of monthly revenue to that year's mean, for each calendar month with sales."""
    year_mean = F.avg("total").over(Window.partitionBy(F.year("month_start")))
    return (
        history.groupBy("month_start")
        .agg(F.sum("revenue").cast("double").alias("total"))
        .filter(F.col("total") > 0)
        .withColumn("index", F.col("total") / year_mean)
        .groupBy(F.month("month_start").alias("month"))
        .agg(F.median("index").alias("season"))
    )
