"""Customer behaviour over time: cohort retention, purchase gaps and active customers.

Lines are reduced to one row per customer and day (or month) before applying window functions. This limits
skew: even the guest account, which has a large share of all lines, has at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.dates import month_index, month_start
from tillhouse.functions.numbers import money_sum_or_zero, ratio, sum_or_zero
from tillhouse.operators.calendar import pad_with_date_spine
from tillhouse.sources.scratch import materialize

LAPSE_DAYS = 180
ACTIVE_WINDOW_DAYS = (1, 30, 90)


def purchase_days(lines: DataFrame) -> DataFrame:
    """Return distinct (``customer_id``, ``order_date``) pairs where neither value is null."""
    return lines.select("customer_id", "order_date").dropna().distinct()


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer, with cohorts defined by first purchase month."""
    cohorts = (
        lines.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(M.revenue())
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("month_offset"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cohort_size = F.first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio("active_customers", cohort_size).alias("retention"),
        "revenue",
        ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Summarise days between purchases per customer, and flag customers lapsed as of the latest order date."""
    previous_date = F.lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gap_stats = (
        purchase_days(lines)
        .withColumn("gap", F.datediff("order_date", previous_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.avg("gap").alias("mean_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.count_if(F.col("gap") > LAPSE_DAYS).alias("comebacks"),
            M.last_order_date(),
        )
    )
    gap_stats = materialize(gap_stats, "rhythms")
    as_of_date = gap_stats.agg(F.max("last_order_date")).scalar()
    return gap_stats.withColumn(
        "is_lapsed", F.datediff(as_of_date, "last_order_date") > LAPSE_DAYS
    ).drop("last_order_date")


def rolling_active_customers(lines: DataFrame) -> DataFrame:
    """Compute exact counts of new and active customers for each calendar day.

    Each purchase starts an activity period that ends when the window expires or the customer buys again.
    A customer's periods never overlap, so a running sum of starts minus ends counts distinct customers.
    """
    is_start = F.isnull("ended_span")
    periods = F.col("periods")
    deltas = {
        f"active_{window_days}d": sum_or_zero(
            F.when(is_start, periods).when(F.col("ended_span") == window_days, -periods)
        )
        for window_days in ACTIVE_WINDOW_DAYS
    }
    daily_deltas = (
        pad_with_date_spine(
            _count_period_boundaries(lines), "date_day", spanning=is_start
        )
        .groupBy("date_day")
        .agg(
            *(delta.alias(name) for name, delta in deltas.items()),
            sum_or_zero(F.when(is_start & F.col("is_first"), periods)).alias(
                "new_customers"
            ),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("date_day")
    running_totals = {name: F.sum(name).over(date_window) for name in deltas}
    return daily_deltas.withColumns(
        running_totals | {"total_customers": F.sum("new_customers").over(date_window)}
    )


def _count_period_boundaries(lines: DataFrame) -> DataFrame:
    """Count activity period starts and ends per day. ``ended_span`` is null for starts and the window length for ends."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    customer_days = (
        lines.select("customer_id", "order_date")
        .filter(F.isnotnull("order_date"))
        .distinct()
    )
    customer_days = customer_days.withColumns(
        {
            "is_first": F.lag("order_date").over(customer_window).isNull(),
            "next_date": F.lead("order_date").over(customer_window),
        }
    )
    boundaries = [F.lit(None), F.col("order_date")]
    for window_days in ACTIVE_WINDOW_DAYS:
        boundaries += [
            F.lit(window_days),
            F.least("next_date", F.date_add("order_date", window_days)),
        ]
    # Lines with a null customer_id are not counted, but still contribute to the date spine's range.
    return (
        customer_days.select(
            "*",
            F.stack(F.lit(len(boundaries) // 2), *boundaries).alias(
                "ended_span", "date_day"
            ),
        )
        .groupBy("date_day", "ended_span", "is_first")
        .agg(F.count("customer_id").alias("periods"))
    )
