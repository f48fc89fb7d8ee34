"""Market basket analysis. A basket is the set of known products in an order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import ratio
from tillhouse.models.core import PRODUCTS
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup, prepare_lookup
from tillhouse.sources.scratch import materialize

DAMPING = 0.85

_ITERATIONS_PER_CHECKPOINT = 5
# The sign of ``received`` distinguishes an item's correction hub from a basket with the same ID.
_HUB_COLUMNS = ("hub", "received")


def build_order_baskets(lines: DataFrame) -> Baskets:
    """Build one basket per order, ignoring quantities and duplicate lines."""
    order_lines = PRODUCTS.known(lines).filter(F.isnotnull("order_id"))
    return Baskets(
        order_lines.select("order_id", "product_code").toDF("basket", "item")
    )


def pair_affinity(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with lift and confidence in both directions."""
    singletons, pairs = baskets.frequent_sets(min_orders, max_size=2)
    items = F.col("items")
    pairs = pairs.select(items[0], items[1], "baskets").toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in ("a", "b"):
        order_counts = singletons.select(items[0], "baskets").toDF(
            f"product_{side}", f"orders_{side}"
        )
        pairs = lookup(pairs, order_counts, [f"product_{side}"])
    expected_orders = ratio("orders_a", F.lit(baskets.count())) * F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        ratio("pair_orders", "orders_a").alias("confidence_a_to_b"),
        ratio("pair_orders", "orders_b").alias("confidence_b_to_a"),
        ratio("pair_orders", expected_orders).alias("lift"),
    )


def frequent_product_sets(
    baskets: Baskets,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets that occur in at least ``min_orders`` baskets and have support of at least ``min_support``.

    An itemset is maximal if no other returned itemset contains it.
    """
    basket_count = baskets.count()
    itemsets = union_all(
        baskets.frequent_sets(
            max(min_orders, math.ceil(min_support * basket_count)), max_size
        )
    )
    immediate_subsets = F.transform("items", lambda item: F.array_remove("items", item))
    non_maximal = itemsets.select(
        F.explode(immediate_subsets).alias("items"), F.lit(True).alias("is_contained")
    ).distinct()
    return itemsets.join(non_maximal, "items", "left").select(
        F.array_join("items", "|").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        ratio("baskets", F.lit(basket_count)).alias("support"),
        F.isnull("is_contained").alias("is_maximal"),
    )


def copurchase_rank(baskets: Baskets, iterations: int = 10) -> DataFrame:
    """Compute PageRank over products, weighting each edge by the number of shared baskets.

    Product pairs are generated once, to count distinct neighbours. The score iterations do not use them.
    """
    products = materialize(baskets.degrees(baskets.pairs_outside_giants()), "products")
    uniform_score = 1 / max(products.count(), 1)
    scores = products.select("item", F.lit(uniform_score).alias("score"))
    edges = materialize(build_hub_edges(baskets.members, products), "links")
    join_scores = prepare_lookup(edges, scores, ["item"], "inner")
    join_sums = prepare_lookup(
        edges, edges.select(*_HUB_COLUMNS, "paid"), _HUB_COLUMNS, "inner"
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores, "scores")
        hub_sums = (
            join_scores(scores)
            .groupBy(*_HUB_COLUMNS)
            .agg(F.sum(F.col("score") * F.col("paid")).alias("sum"))
        )
        contributions = F.sum(F.col("sum") * F.col("received"))
        scores = (
            join_sums(hub_sums)
            .groupBy("item")
            .agg(
                ((1 - DAMPING) * uniform_score + DAMPING * contributions).alias("score")
            )
        )
    return products.join(scores, "item").select(
        F.col("item").alias("product_code"), "neighbours", "strength", "score"
    )


def build_hub_edges(basket_items: DataFrame, products: DataFrame) -> DataFrame:
    """Build bipartite item-hub edges with an item-to-hub weight (``paid``) and a hub-to-item weight (``received``).

    Each basket is a hub that sends its summed contributions to all of its items. A per-item correction hub
    subtracts the item's own contribution. This needs only one edge per basket-item pair, plus one per item.
    """
    basket_edges = basket_items.select(
        "item", F.col("basket").cast("string").alias("hub"), F.lit(1).alias("payments")
    )
    corrections = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("payments"))
        .withColumn("hub", F.col("item").cast("string"))
    )
    edges = basket_edges.withColumn("received", F.lit(1)).unionByName(
        corrections.withColumn("received", F.lit(-1))
    )
    outgoing_weight = ratio("payments", "strength").alias("paid")
    return lookup(edges, products.select("item", "strength"), ["item"], "inner").select(
        "item", *_HUB_COLUMNS, outgoing_weight
    )
