"""Tests for exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.support import with_conflicting_columns
from tests.support import NO_BROADCASTS, assert_same_rows, settings
from tillhouse.llm import jobs
from tillhouse.llm.search.histogram_top_k import exact_top_k
from tillhouse.llm.search.prefix_forest import PrefixForest, find_approximate_neighbours
from tillhouse.llm.search.vectors import BlockSizes
from tillhouse.operators.frames import create_local_dataframe

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [0.5, 1.0]),
    (1, [0.5, 1.0]),
    (2, [0.5, -1.0]),
    (2, [0.25, 9.0]),
    (3, [0.0, 0.0]),
    (4, None),
    (5, [1.0, None]),
    (6, [math.nan, 1.0]),
    (7, [-math.inf, 1.0]),
    (8, [1.0, 1.0, 1.0]),
    (9, []),
    (None, [5.0, 5.0]),
]


def embeddings(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def brute_force_neighbours(vectors: np.ndarray, k: int) -> list[tuple]:
    rows = []
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return rows


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_exact_neighbours_match_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(jobs.EXACT_NEIGHBOURS_SQL).fetchall()
    assert_same_rows(jobs.exact_neighbours(spark, corpus), expected)


@pytest.mark.parametrize(("largest", "bins"), [(2, 4), (300_000_000, 1 << 16)])
def test_exact_search_handles_many_ties_and_large_scores_across_tiles(
    spark, largest, bins
):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (300, 4))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.astype(float).tolist()))
    with settings(spark, NO_BROADCASTS):
        actual = exact_top_k(
            df.filter("vec_id % 20 = 0"), df, 7, 1, bins, BlockSizes(30, 250)
        )
        assert_same_rows(actual, brute_force_neighbours(vectors, 7))


def test_approximate_search_meets_recall_target_with_exact_scores(spark, samples):
    folder = str(samples / "sf0.1")
    vectors = np.array(
        [
            row.embedding
            for row in jobs.read_table(spark, folder, "embeddings")
            .sort("vec_id")
            .collect()
        ]
    )
    actual = jobs.nearest_neighbours(spark, folder).collect()
    expected = brute_force_neighbours(vectors, 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.92
    assert all(
        row.score == np.cumsum(vectors[row.query_id] * vectors[row.vec_id])[-1]
        for row in actual
    )


def test_approximate_search_handles_shards_skewed_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors[::3] = 8 * rng.standard_normal(16)
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = find_approximate_neighbours(
        df.filter("vec_id % 20 = 0"), df, 20, sizes=BlockSizes(1500, 20_000)
    ).collect()
    assert recall(actual, brute_force_neighbours(vectors, 20)) >= 0.92


def test_prefix_forest_finds_query_cluster_with_low_search_effort():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 25, axis=0
    ) + 0.1 * rng.standard_normal((5000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = PrefixForest(vectors, trees=16, seed=0)
    (path,) = forest.descend(vectors[:1])
    candidates = forest.ascend(path, effort=300)
    assert set(range(25)) <= set(candidates) and len(candidates) < 100

    indices = np.arange(3, 5000, 50)
    for index, effort in zip(
        indices, forest.effort_to_reach(path, indices), strict=True
    ):
        assert index in forest.ascend(path, effort) and (
            effort == 1 or index not in forest.ascend(path, effort - 1)
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    df = with_conflicting_columns(
        embeddings(spark, EDGE_CASE_VECTORS), "score", "rank", "low"
    )
    queries_df = df.filter("vec_id NOT IN (1, 2)")
    assert_same_rows(
        find_approximate_neighbours(queries_df, df, 20),
        [(0, 1, 1, 0.5), (0, 2, 2, 0.5)],
    )
    expected_exact = [
        (0, 1, 1, 8),
        (0, 2, 2, 8),
        (0, 3, 3, 0),
        (3, 1, 0, 0),
        (3, 2, 1, 0),
        (3, 3, 2, 0),
    ]
    assert_same_rows(exact_top_k(queries_df, df, 20, scale=4), expected_exact)


def test_exact_search_accepts_large_components_when_scores_fit_int64(spark):
    df = embeddings(spark, [(0, [2.0**61, 0.0]), (1, [3.0, 9.0]), (2, [-3.0, 1.0])])
    expected = [
        (0, 1, 1, 3 * 2**61),
        (0, 2, 2, -3 * 2**61),
        (1, 1, 0, 3 * 2**61),
        (1, 2, 2, 0),
    ]
    assert_same_rows(
        exact_top_k(df.filter("vec_id < 2"), df, 2, 1, bins=1 << 22), expected
    )


@pytest.mark.parametrize("component", [2.0**62, 1e300])
def test_exact_search_raises_when_score_or_component_overflows_int64(spark, component):
    with pytest.raises(PySparkException, match="vector 1 does not fit in 64 bits"):
        exact_top_k(
            embeddings(spark, [(0, [2.0, 0.0])]),
            embeddings(spark, [(1, [component, 1.0])]),
            1,
            1,
        ).collect()


def test_handles_empty_input(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(0, [1.0])])
    for queries_df, candidates_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert find_approximate_neighbours(queries_df, candidates_df, 3).isEmpty()
        assert exact_top_k(queries_df, candidates_df, 3, 64).isEmpty()
