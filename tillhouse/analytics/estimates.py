"""Fast approximate metrics with known error, computed from sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import ratio, sum_or_zero
from tillhouse.models.core import DIMENSIONS
from tillhouse.models.silver import trim_text
from tillhouse.operators.heavy_values import heavy_values
from tillhouse.operators.lookup import lookup
from tillhouse.sources.schemas import SALES
from tillhouse.sources.scratch import materialize

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Midpoint of two guarantees: keys below 0.4% of rows are never reported, and keys at or above 0.5% always are.
HEAVY_HITTER_SHARE = 0.0045

_DOUBLE_BITS = 53


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Build a bounded-size summary per day, with a line count and HyperLogLog sketches of customers and orders."""
    return (
        lines.filter(F.isnotnull("order_date"))
        .groupBy("order_date")
        .agg(
            M.line_count(),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers and orders per month, per year and overall."""
    period_starts = {
        "month": month_start("order_date"),
        "year": F.trunc("order_date", "year"),
        "all": F.lit(None),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_estimate"),
        )
    )


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value by month, using each order's earliest date."""
    quantiles = F.percentile_approx(
        "revenue", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lines.dropna(subset=["order_id", "order_date", "revenue"])
        .groupBy("order_id")
        .agg(M.first_order_date(), M.revenue())
        .groupBy(month_start("first_order_date").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(bronze_sales: DataFrame) -> DataFrame:
    """Find the customers, products and regions that account for about 0.5% or more of the bronze rows."""
    heavy_hitters = heavy_values(
        trim_text(bronze_sales, SALES),
        [dimension.key for dimension in DIMENSIONS],
        HEAVY_HITTER_SHARE,
    )
    return heavy_hitters.filter(F.isnotnull("value")).withColumnRenamed(
        "value", "key_value"
    )


def sample_by_market(
    lines: DataFrame, target_size: int = 2000, min_rate: float = 0.01, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of about ``target_size`` lines per market, at a rate of at least ``min_rate``.

    Each sampled line includes its ``sampling_rate`` and its market's line count. Sampling is based on a
    hash of ``row_id``, so it is deterministic across reruns and task retries.
    """
    # Wrap the join key in a struct to make the join null-safe.
    lines = lines.withColumn("stratum", F.struct("market"))
    rate = F.least(F.lit(1.0), F.greatest(F.lit(min_rate), target_size / F.count("*")))
    rates = lines.groupBy("stratum").agg(
        F.count("*").alias("market_lines"), rate.alias("sampling_rate")
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_id"), 64 - _DOUBLE_BITS)
        / 2.0**_DOUBLE_BITS
    )
    return (
        lookup(lines, materialize(rates, "rates"), ["stratum"])
        .filter(uniform_hash < F.col("sampling_rate"))
        .drop("stratum")
    )


def estimate_from_sample(sample: DataFrame) -> DataFrame:
    """Estimate revenue and profit per market by dividing the sample totals by the sampling rate."""
    return sample.groupBy(
        "market", F.col("market_lines").alias("line_count"), "sampling_rate"
    ).agg(
        F.count("*").alias("sample_lines"),
        ratio(sum_or_zero("revenue"), "sampling_rate").alias("revenue_estimate"),
        ratio(sum_or_zero("profit"), "sampling_rate").alias("profit_estimate"),
    )
