"""Machine learning jobs over the sales data at ``location``, a warehouse or a folder of bronze tables.

Each predictive job trains only on order lines before its cutoff and returns the actual outcomes with its predictions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.rfm import rfm_values
from tillhouse.learning.discounts import fit_discount_margin
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.predictions import predict_repeat_purchases, unprofitable_lines
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.segments import assign_value_segments
from tillhouse.models.star import open_star_schema

HOLDOUT_START = date(2024, 1, 1)


def customer_value_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    star = open_star_schema(spark, location)
    return assign_value_segments(rfm_values(star.lines(), star.read("dim_customer")))


def unprofitable_line_model(
    spark: SparkSession, location: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each line from ``cutoff`` on is unprofitable, using order-time features."""
    return unprofitable_lines(
        open_star_schema(spark, location).lines("category", "subcategory", "market"),
        cutoff,
    )


def discount_margin_regression(spark: SparkSession, location: str) -> DataFrame:
    """Regress margin on discount for each subcategory and estimate the break-even discount."""
    return fit_discount_margin(
        open_star_schema(spark, location).lines("category", "subcategory")
    )


def customer_repeat_model(
    spark: SparkSession,
    location: str,
    cutoff: date = date(2024, 7, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Predict the probability that each customer buys again between ``cutoff`` and ``last_day``."""
    return predict_repeat_purchases(
        open_star_schema(spark, location).lines(), cutoff, last_day
    )


def monthly_revenue_forecast(
    spark: SparkSession, location: str, first_month: date = HOLDOUT_START
) -> DataFrame:
    """Forecast twelve months of revenue per category."""
    return forecast_revenue(
        open_star_schema(spark, location).lines("category"), first_month
    )


def product_recommendations(
    spark: SparkSession, location: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased."""
    return recommend(
        open_star_schema(spark, location).lines("category", "subcategory"), cutoff
    )
