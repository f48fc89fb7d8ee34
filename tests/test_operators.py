"""Tests for the generic operators: correctness against brute force, and handling of data skew."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    index_by_key,
    brute_force_components,
    get_query_plan,
    settings,
)
from tillhouse.analytics.copurchases import copurchase_rank, build_hub_edges
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_local_dataframe, union_all
from tillhouse.operators.heavy_values import heavy_values
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.lookup import fits_broadcast, lookup
from tillhouse.operators.running import add_running_totals


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows in 12 partitions. A third have key 1 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(6000, numPartitions=12).select(key.alias("key"), "id")


@pytest.fixture
def labels(spark):
    return spark.range(3000).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("label")
    )


def test_latest_per_key_deduplicates_before_and_after_shuffle(skewed):
    latest = get_latest_per_key(skewed, ["key"], ["id"])
    assert "Partial" in get_query_plan(latest)
    actual = index_by_key(latest, "key", "id")
    assert (actual[1], actual[None], actual[4]) == (5997, 5999, 4)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, labels, how):
    with settings(spark, NO_BROADCASTS):
        joined = lookup(skewed, labels, ["key"], how)
        assert "Broadcast" not in get_query_plan(joined)
        assert_same_rows(joined, skewed.join(labels, "key", how))


def test_salted_lookup_distributes_hot_keys_across_partitions(spark, skewed, labels):
    with settings(spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}):
        key_partitions = (
            lookup(skewed, labels, ["key"])
            .select("key", F.spark_partition_id())
            .collect()
        )
    assert max(Counter(map(tuple, key_partitions)).values()) <= 1001


def test_hot_keys_are_cached_for_stored_tables(
    spark, skewed, labels, warehouse, monkeypatch
):
    with settings(spark, NO_BROADCASTS):
        lookup(warehouse.replace("skewed", skewed), labels, ["key"])
        monkeypatch.delattr("tillhouse.operators.lookup.heavy_values")
        assert "_salt" in get_query_plan(
            lookup(warehouse.read("skewed"), labels, ["key"])
        )


def test_inaccurate_skew_hint_does_not_change_result(spark, skewed, labels):
    with settings(spark, NO_BROADCASTS):
        joined = lookup(
            skewed, labels, ["key"], skewed_like=labels.filter("key IN (4, 5)")
        )
        assert_same_rows(joined, skewed.join(labels, "key", "left"))


def test_broadcast_requires_small_estimated_or_measured_size(spark, labels):
    large_df = spark.range(100_000).select(
        F.repeat(F.col("id").cast("string"), 200).alias("text")
    )
    assert fits_broadcast(labels)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert fits_broadcast(labels)
        assert not fits_broadcast(large_df)
        assert fits_broadcast(large_df.limit(10_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert fits_broadcast(labels)
        assert not fits_broadcast(large_df.limit(10_000))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    value = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 1000 == 1, -2)
        .otherwise(F.col("id"))
    )
    [heavy_hitter] = heavy_values(
        spark.range(200_000, numPartitions=5).select(value.alias("v")), ["v"], 0.005
    ).collect()
    assert (heavy_hitter.value, heavy_hitter.total_rows) == (-1, 200_000)
    assert heavy_hitter.estimated_rows == pytest.approx(2000, abs=50)


def test_running_totals_carry_across_range_partitions(spark):
    groups = {"large": list(range(500)), None: [3, 5], "single": [7]}
    df = create_local_dataframe(
        spark,
        [(name, n) for name, values in groups.items() for n in values],
        "name string, n int",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals = add_running_totals(df, ["name"], ["n"], {"n": "n"})
    expected = [
        (name, n, running_total, sum(values))
        for name, values in groups.items()
        for n, running_total in zip(values, accumulate(values), strict=True)
    ]
    assert_same_rows(totals, expected)


@pytest.mark.parametrize("task_edges", [0, 40, 1000])
def test_connected_components_handles_long_chains_stars_and_self_loops(
    spark, task_edges
):
    chain = random.Random(1).sample(range(150), 150)
    edges = [
        *pairwise(chain),
        *((200, leaf) for leaf in range(201, 300)),
        (400, 401),
        (401, 400),
        (401, 401),
    ]
    graph = create_local_dataframe(spark, [*edges, (500, 500)], "a int, b int")
    actual = index_by_key(connected_components(graph, task_edges), "node", "component")
    assert brute_force_components(actual.items()) == brute_force_components(edges)
    assert len(set(actual.values())) == 3


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(1)
    items = [f"i{index:02d}" for index in range(18)]
    sizes = [1] * 5 + [2, 3] * 15 + [7, 8, 10, 12, 13, 15]
    return [sorted(rng.sample(items, size)) for size in sizes] + [
        ["alone"],
        [*items[:12], "only-in-a-giant"],
    ]


@pytest.fixture(scope="module", params=[0, 4], ids=["tiles", "tiles-and-giants"])
def baskets(spark, contents, request):
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(contents)
        for item in [*items, items[0]]
    ]
    return Baskets(
        create_local_dataframe(spark, rows, "basket int, item string"),
        tile_size=4,
        max_giants=request.param,
    )


def test_frequent_itemsets_match_brute_force(baskets, contents):
    counts = Counter(
        itemset
        for basket in contents
        for size in (1, 2, 3)
        for itemset in combinations(basket, size)
    )
    actual = union_all(baskets.frequent_sets(min_baskets=3, max_size=3))
    assert_same_rows(
        actual,
        [(list(itemset), count) for itemset, count in counts.items() if count >= 3],
    )


def test_copurchase_rank_matches_brute_force(baskets, contents):
    weights = Counter(pair for basket in contents for pair in permutations(basket, 2))
    neighbours = Counter(item for item, _ in weights)
    strength = Counter(item for item, _ in weights.elements())
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(3):
        contributions = Counter()
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / strength[source]
        scores = {
            item: 0.15 / len(scores) + 0.85 * contributions[item] for item in scores
        }
    expected = [
        (item, neighbours[item], strength[item], score)
        for item, score in scores.items()
    ]
    assert_same_rows(copurchase_rank(baskets, iterations=3), expected)


def test_hub_edge_count_stays_linear_with_many_large_baskets(spark):
    basket_items = spark.range(70 * 600).selectExpr(
        "id DIV 600 AS basket", "id % 600 AS item"
    )
    products = spark.range(600).selectExpr("id AS item", "70 * 599 AS strength")
    assert build_hub_edges(basket_items, products).count() == 70 * 600 + 600
