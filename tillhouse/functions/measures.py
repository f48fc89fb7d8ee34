"""Shared business measures. Each is an aggregate over sales lines, aliased to its function's name.

Sums are exact, ignore nulls and return null if there are no values. Ratios are always computed from
totals, never by averaging line-level ratios.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import money_sum, rounded_ratio

# Minimum line-level margins for a sale to be classified as good or excellent.
GOOD_MARGIN = 0.1635
EXCELLENT_MARGIN = 0.40


def line_count() -> Column:
    return F.count("*").alias("line_count")


def unprofitable_line_count() -> Column:
    """Count lines with negative profit. Break-even lines are excluded."""
    return F.count_if(F.col("profit") < 0).alias("unprofitable_line_count")


def order_count() -> Column:
    return F.count_distinct("order_id").alias("order_count")


def customer_count() -> Column:
    return F.count_distinct("customer_id").alias("customer_count")


def product_count() -> Column:
    return F.count_distinct("product_code").alias("product_count")


def region_count() -> Column:
    return F.count_distinct("region_code").alias("region_count")


def first_order_date() -> Column:
    return F.min("order_date").alias("first_order_date")


def last_order_date() -> Column:
    return F.max("order_date").alias("last_order_date")


def units_sold() -> Column:
    return F.sum("quantity").alias("units_sold")


def revenue() -> Column:
    return money_sum("revenue").alias("revenue")


def estimated_cost() -> Column:
    return money_sum("estimated_cost").alias("estimated_cost")


def profit() -> Column:
    return money_sum("profit").alias("profit")


def profit_margin() -> Column:
    """Return total profit divided by total revenue, rounded to four decimal places."""
    return rounded_ratio(F.sum("profit"), F.sum("revenue"), 4).alias("profit_margin")


def weighted_average_discount() -> Column:
    """Return the revenue-weighted average discount, rounded to four decimal places."""
    weighted_sum = F.sum(F.col("discount") * F.col("revenue"))
    return rounded_ratio(weighted_sum, F.sum("revenue"), 4).alias(
        "weighted_average_discount"
    )


def average_revenue_per_unit() -> Column:
    """Return revenue per unit sold, rounded to two decimal places."""
    return rounded_ratio(F.sum("revenue"), F.sum("quantity"), 2).alias(
        "average_revenue_per_unit"
    )


def profitable_sales_percentage() -> Column:
    """Return the percentage of lines with positive profit, rounded to two decimal places."""
    return rounded_ratio(F.count_if(F.col("profit") > 0) * 100, F.count("*"), 2).alias(
        "profitable_sales_percentage"
    )
