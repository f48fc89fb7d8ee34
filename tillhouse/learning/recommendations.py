"""Product recommendations based on each customer's subcategory affinity and on product popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import ratio
from tillhouse.models.core import PRODUCTS
from tillhouse.operators.frames import get_shuffle_partitions, union_all
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import add_running_totals
from tillhouse.sources.scratch import materialize

# Global popularity has the same weight as this many of a customer's own purchases.
GLOBAL_POPULARITY_WEIGHT = 5

# The partition count is chosen so that no task is expected to hold more candidates than this in memory.
OFFERS_PER_TASK = 1_000_000

_GLOBAL_GROUP = "*"
_RANKS_PER_CHUNK = 1024


def recommend(lines: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Return the top ``count`` products that each customer had not purchased before ``cutoff``.

    A product's score is its share of its subcategory's purchases times the customer's purchases there, plus
    its share of all purchases times ``GLOBAL_POPULARITY_WEIGHT``. To avoid a customer-product cross join,
    each product is ranked by buyer count in two groups (the ``shelf`` column): its subcategory and a global
    group. For a customer who has bought n products in a group, only the top ``count`` + n are candidates.
    """
    history = PRODUCTS.known(lines).filter(
        F.isnotnull("customer_id") & (F.col("order_date") < date_literal(cutoff))
    )
    subcategory_key = F.to_json(F.array("category", "subcategory")).alias("shelf")
    purchases = history.select(
        "customer_id", "product_code", "category", "subcategory"
    ).distinct()
    purchases = materialize(
        purchases.select("customer_id", "product_code", subcategory_key), "purchases"
    )
    group_purchases = purchases.withColumn(
        "shelf", F.explode(F.array("shelf", F.lit(_GLOBAL_GROUP)))
    )

    # Each purchase generates at most ``count`` + 1 candidates in each of its two groups.
    total_purchases = purchases.count()
    num_partitions = max(
        get_shuffle_partitions(lines.sparkSession),
        2 * (count + 1) * total_purchases // OFFERS_PER_TASK,
    )
    candidates = lookup(
        _candidate_ranks(group_purchases, count, num_partitions),
        _rank_products_by_group(group_purchases, total_purchases),
        ["shelf", "rank"],
        "inner",
    )
    score = F.col("taste") * F.col("shelf_share") + GLOBAL_POPULARITY_WEIGHT * F.col(
        "shop_share"
    )
    scored = candidates.select("customer_id", "product_code", score.alias("score"))
    purchased = purchases.select(
        "customer_id", "product_code", F.lit(True).alias("is_bought")
    )
    unpurchased = (
        union_all([scored, purchased])
        .repartition(num_partitions, "customer_id", "product_code")
        .groupBy("customer_id", "product_code")
        .agg(F.max("score").alias("score"), F.max("is_bought").alias("is_bought"))
        .filter(F.isnull("is_bought"))
    )
    top_products = get_top_n_per_key(
        unpurchased, ["customer_id"], [F.desc("score"), "product_code"], count
    )
    return top_products.select("customer_id", "position", "product_code", "score")


def _rank_products_by_group(
    group_purchases: DataFrame, total_purchases: int
) -> DataFrame:
    """Rank products by buyer count within each group and compute their shares of group and total purchases."""
    buyer_counts = group_purchases.groupBy("shelf", "product_code").agg(
        F.count("*").alias("buyers")
    )
    measures = {"places": F.lit(1), "buyers": "buyers"}
    ranked = add_running_totals(
        buyer_counts, ["shelf"], [F.desc("buyers"), "product_code"], measures
    ).select(
        "shelf",
        F.col("running_places").alias("rank"),
        "product_code",
        ratio("buyers", "total_buyers").alias("shelf_share"),
        ratio("buyers", F.lit(total_purchases)).alias("shop_share"),
    )
    return materialize(ranked, "shelves")


def _candidate_ranks(
    group_purchases: DataFrame, count: int, num_partitions: int
) -> DataFrame:
    """Generate candidate ranks per customer and group, partitioned in chunks to avoid skew from heavy buyers."""
    affinities = group_purchases.groupBy("customer_id", "shelf").agg(
        F.count_if(F.col("shelf") != _GLOBAL_GROUP).alias("taste"),
        (F.count("*") + count).alias("depth"),
    )
    chunk_end = F.least(F.col("depth"), F.col("run_start") + _RANKS_PER_CHUNK - 1)
    return (
        affinities.withColumn(
            "run_start",
            F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_CHUNK))),
        )
        .repartition(num_partitions, "customer_id", "shelf", "run_start")
        .withColumn("rank", F.explode(F.sequence("run_start", chunk_end)))
    )
