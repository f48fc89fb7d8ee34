"""Linear regression of profit margin on discount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Discounts have two decimal places and margins four, so these factors scale both to integers.
_DISCOUNT_SCALE = 100
_MARGIN_SCALE = 10_000


def fit_discount_margin(lines: DataFrame) -> DataFrame:
    """Fit a least-squares regression of margin on discount per subcategory, and compute the break-even discount.

    The slope is computed from exact integer sums. Floating-point error could otherwise give a flat line
    a tiny negative slope and a spurious break-even point.
    """
    valid_lines = lines.filter(
        (F.col("revenue") > 0) & F.isnotnull("profit") & F.col("discount").between(0, 1)
    )
    x = (F.col("discount") * _DISCOUNT_SCALE).cast("bigint")
    y = F.rint(F.col("profit_margin") * _MARGIN_SCALE).cast("decimal(24,0)")
    margin_varies = F.min("profit_margin") < F.max("profit_margin")
    moments = (
        valid_lines.withColumns({"x": x, "y": y})
        .groupBy("category", "subcategory")
        .agg(
            F.count("*").alias("line_count"),
            (F.avg("x") / _DISCOUNT_SCALE).alias("mean_discount"),
            F.avg("profit_margin").alias("mean_margin"),
            (_exact_covariance("x", "x") / _DISCOUNT_SCALE**2).alias(
                "discount_variance"
            ),
            (_exact_covariance("x", "y") / (_DISCOUNT_SCALE * _MARGIN_SCALE)).alias(
                "covariance"
            ),
            F.when(margin_varies, F.var_pop("profit_margin")).alias("margin_variance"),
        )
    )
    slope = F.try_divide("covariance", "discount_variance")
    intercept = F.col("mean_margin") - slope * F.col("mean_discount")
    return moments.select(
        "category",
        "subcategory",
        "line_count",
        intercept.alias("intercept"),
        slope.alias("slope"),
        F.try_divide(slope * F.col("covariance"), "margin_variance").alias("r_squared"),
        F.when(slope < 0, -intercept / slope).alias("break_even_discount"),
    )


def _exact_covariance(a: str, b: str) -> Column:
    count = F.count("*")
    sum_a, sum_b, sum_ab = (
        F.sum(term).cast("decimal(38,0)") for term in (a, b, F.col(a) * F.col(b))
    )
    return (count * sum_ab - sum_a * sum_b).cast("double") / count / count
