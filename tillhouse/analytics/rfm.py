"""Recency, frequency and monetary value (RFM) analysis of customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.operators.running import add_cumulative_counts, exact_percentile
from tillhouse.sources.scratch import materialize

_QUINTILES = (20, 40, 60, 80)


def rfm_values(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Compute RFM metrics for customers in ``dim_customer`` with a non-null last order date and revenue.

    Recency is measured in days from the latest order date across these customers.
    """
    customer_totals = (
        lines.groupBy("customer_id")
        .agg(
            M.last_order_date(), M.order_count(), M.revenue().alias("lifetime_revenue")
        )
        .dropna(subset=["last_order_date", "lifetime_revenue"])
        .join(dim_customer, "customer_id", "semi")
    )
    customer_totals = materialize(customer_totals, "lifetimes")
    as_of_date = customer_totals.agg(F.max("last_order_date")).scalar()
    recency = F.datediff(as_of_date, "last_order_date").alias("recency_days")
    return customer_totals.select(
        "customer_id", recency, "order_count", "lifetime_revenue"
    )


def rfm_scores(rfm_df: DataFrame) -> DataFrame:
    """Add RFM scores from 1 to 5: 1, plus 1 for each full 20% of customers with a strictly worse value.

    This is computed by counting the exact quintile cutoffs a value exceeds, which avoids a global ranking.
    """
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("lifetime_revenue"),
    }
    histogram = (
        rfm_df.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .agg(F.count("*").alias("row_count"))
    )
    quintiles = F.array(*(exact_percentile("merit", percent) for percent in _QUINTILES))
    cutoffs = dict(
        add_cumulative_counts(histogram, ["score"], "merit")
        .groupBy("score")
        .agg(quintiles)
        .collect()
    )

    def compute_score(score_name: str) -> Column:
        return sum(
            (
                (metrics[score_name] > cutoff).cast("int")
                for cutoff in cutoffs.get(score_name, [])
            ),
            F.lit(1),
        )

    return rfm_df.withColumns(
        {score_name: compute_score(score_name) for score_name in metrics}
    )
