"""Tests that Bloom-filtered joins match plain joins and let few unmatched rows into the shuffle."""

from __future__ import annotations

import pytest

from tests import support
from tests.llm.support import sorted_rows
from tillhouse.operators.screening import (
    BLOOM_FILTER_WORDS,
    build_bloom_filter,
    bloom_filtered_lookup,
)


@pytest.mark.parametrize("words", [500, BLOOM_FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, words):
    matches = (
        spark.range(100_000)
        .filter(build_bloom_filter(spark.range(0, 100_000, 50), ["id"], words))
        .collect()
    )
    assert {row.id for row in matches} >= set(range(0, 100_000, 50))
    assert len(matches) < 3000


@pytest.mark.parametrize("how", ["left", "semi"])
@pytest.mark.parametrize(
    "filter_words", [BLOOM_FILTER_WORDS, 4, 1], ids=["roomy", "crowded", "too small"]
)
def test_lookup_matches_plain_join_for_skewed_null_and_missing_keys(
    spark, how, filter_words
):
    df = spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id AS bits"
    )
    lookup_df = spark.range(0, 700, 7).selectExpr("nullif(id, 0) AS key", "-id AS word")
    with support.settings(spark, support.NO_BROADCASTS):
        actual = bloom_filtered_lookup(
            df, lookup_df, ["key"], how, filter_words
        ).collect()
    assert sorted_rows(actual) == sorted_rows(df.join(lookup_df, "key", how).collect())


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert (
        spark.range(100).filter(build_bloom_filter(spark.range(0), ["id"], 1)).isEmpty()
    )
