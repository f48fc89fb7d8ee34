"""Tests for the ML models: accuracy on holdout months, data leakage and edge cases."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import support
from tests.support import (
    assert_same_rows,
    index_by_key,
    customer,
    get_reference_rows,
    run_duckdb_sql,
    product,
    make_sale,
)
from tillhouse.definitions import build_definition_sql
from tillhouse.learning import jobs
from tillhouse.learning.forecast import forecast_revenue
from tillhouse.learning.predictions import predict_repeat_purchases, unprofitable_lines
from tillhouse.learning.recommendations import recommend
from tillhouse.models.star import derive_star_schema
from tillhouse.sources.scratch import materialize

CUTOFF = jobs.HOLDOUT_START


@pytest.fixture(scope="module")
def large_lines(large_shop):
    columns = "row_id, order_date, customer_id, product_code, category, discount::DOUBLE AS discount, revenue"
    return run_duckdb_sql(
        large_shop, f"SELECT {columns} FROM ({build_definition_sql('graded_lines')})"
    ).to_pandas()


@pytest.fixture(scope="module")
def two_futures(spark, awkward_shop):
    """Return two edge-case sales DataFrames that differ only in holdout profit, revenue, customer and product."""
    sales_df = materialize(
        derive_star_schema(spark, awkward_shop).lines(
            "category", "subcategory", "market"
        ),
        "lines",
    )
    overrides = {
        "profit": -F.col("profit"),
        "revenue": F.lit(7),
        "customer_id": F.lit("C2"),
        "product_code": F.lit("P2"),
    }
    is_holdout = F.col("order_date") >= CUTOFF
    perturbed_columns = {
        name: F.when(is_holdout, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return sales_df, sales_df.withColumns(perturbed_columns)


def as_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(scores, labels):
    ranks = pd.Series(scores).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def brier_score(probability, labels):
    return ((probability - labels.astype(float)) ** 2).mean()


def test_unprofitable_line_model_beats_baselines(spark, large_shop, large_lines):
    predictions = as_pandas(jobs.unprofitable_line_model(spark, large_shop)).merge(
        large_lines, on="row_id"
    )
    labels = predictions.is_unprofitable
    assert len(predictions) > 5000
    assert roc_auc(predictions.probability, labels) >= roc_auc(
        predictions.discount.fillna(0), labels
    )
    assert brier_score(predictions.probability, labels) <= 0.7 * brier_score(
        labels.mean(), labels
    )


def test_repeat_purchase_model_beats_recency_baseline(spark, large_shop):
    predictions = as_pandas(jobs.customer_repeat_model(spark, large_shop))
    labels = predictions.bought_again
    assert len(predictions) > 1000
    assert roc_auc(predictions.probability, labels) >= roc_auc(
        -predictions.recency_days, labels
    )
    assert brier_score(predictions.probability, labels) <= 0.85 * brier_score(
        labels.mean(), labels
    )


def test_forecast_beats_prior_year_monthly_average(spark, large_shop, large_lines):
    forecast = as_pandas(jobs.monthly_revenue_forecast(spark, large_shop))
    prior_year_sales = large_lines[
        large_lines.order_date.between(date(2023, 1, 1), date(2023, 12, 31))
    ]
    baseline = forecast.category.map(
        prior_year_sales.groupby("category").revenue.sum().astype(float) / 12
    ).fillna(0)
    actual = forecast.actual_revenue.astype(float)
    assert (forecast.forecast_revenue - actual).abs().sum() <= 0.75 * (
        baseline - actual
    ).abs().sum()


def test_recommendation_hit_rate_beats_best_seller_baseline(
    spark, large_shop, large_lines
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for sale in large_lines[
        large_lines.customer_id.notna() & (large_lines.product_code != "UNKNOWN")
    ].itertuples():
        (train if sale.order_date < CUTOFF else holdout)[sale.customer_id].add(
            sale.product_code
        )
    for row in as_pandas(jobs.product_recommendations(spark, large_shop)).itertuples():
        recommended[row.customer_id].add(row.product_code)
    buyer_counts = Counter(code for codes in train.values() for code in codes)
    best_sellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        customer_id: set(
            islice(
                (code for code in best_sellers if code not in train[customer_id]), 10
            )
        )
        for customer_id in train
    }

    def count_hits(recommendations):
        return sum(
            bool(recommendations[customer_id] & holdout[customer_id])
            for customer_id in train
        )

    assert recommended.keys() == train.keys()
    assert all(
        len(codes) == 10 and not codes & train[customer_id]
        for customer_id, codes in recommended.items()
    )
    assert count_hits(recommended) > count_hits(baseline)


def test_recommends_all_unpurchased_products_when_few_remain(spark, shop):
    purchases = [
        ("C1", "P1"),
        ("C1", "P2"),
        ("C1", "P3"),
        ("C2", "P1"),
        ("C3", "P1"),
        ("C3", "P3"),
    ]
    sales = [
        make_sale(row_id, customer_id=customer_id, product_code=code)
        for row_id, (customer_id, code) in enumerate(purchases)
    ]
    products = [product(code) for code in ("P1", "P2", "P3")]
    recommendations = jobs.product_recommendations(
        spark, shop(bronze_sales=sales, bronze_product=products)
    ).collect()
    assert sorted(row[:3] for row in recommendations) == [
        ("C2", 1, "P3"),
        ("C2", 2, "P2"),
        ("C3", 1, "P2"),
    ]


def test_segments_have_low_inertia_and_correct_centroid_distances(spark, large_shop):
    assignments = as_pandas(jobs.customer_value_segments(spark, large_shop))
    log_features = np.log1p(
        assignments[["recency_days", "order_count", "lifetime_revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(assignments.segment_id).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert set(assignments.customer_id) == {
        row["customer_id"]
        for row in get_reference_rows("customer_rfm_scores", large_shop)
    }
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert np.allclose(
        assignments.distance, distances[assignments.index, assignments.segment_id - 1]
    )
    assert (assignments.distance**2).sum() <= 0.35 * (
        scaled_features**2
    ).to_numpy().sum()
    assert (distances.argmin(axis=1) + 1 == assignments.segment_id).mean() >= 0.95


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [(["0", "-5"], 1), (["1", "1", "9", "500"], 3), (range(1, 7), 5)],
)
def test_segment_count_is_five_unless_fewer_distinct_points(
    spark, shop, amounts, segments
):
    sales = [
        make_sale(row_id, customer_id=f"C{row_id}", sales=amount)
        for row_id, amount in enumerate(amounts)
    ]
    input_dir = shop(
        bronze_sales=sales,
        bronze_customer=[customer(sale["customer_id"]) for sale in sales],
    )
    assignments = index_by_key(
        jobs.customer_value_segments(spark, input_dir), "customer_id", "segment_id"
    )
    assert set(assignments.values()) == set(range(1, segments + 1))


@pytest.mark.parametrize(
    ("learn", "key", "prediction", "highest"),
    [
        (unprofitable_lines, ["row_id"], "probability", 1),
        (
            lambda sales_df, cutoff: predict_repeat_purchases(
                sales_df, cutoff, date(2024, 2, 29)
            ),
            ["customer_id"],
            "probability",
            1,
        ),
        (forecast_revenue, ["category", "month_start"], "forecast_revenue", 1e12),
        (recommend, ["customer_id", "position", "product_code"], "score", 1e12),
    ],
    ids=["unprofitable", "repeat", "forecast", "recommend"],
)
def test_predictions_on_edge_case_data_are_in_range_without_holdout_leakage(
    two_futures, learn, key, prediction, highest
):
    original, perturbed = (
        {
            row[:-1]: row[-1]
            for row in learn(sales_df, CUTOFF).select(*key, prediction).collect()
        }
        for sales_df in two_futures
    )
    assert original and all(0 <= value <= highest for value in original.values())
    assert original == pytest.approx(perturbed, abs=1e-6)


def test_probability_defaults_to_half_without_training_data(spark, shop):
    input_dir = shop(
        bronze_sales=[
            make_sale(1, order_date="2024-06-30"),
            make_sale(2, order_date="2024-12-31", profit="0"),
        ]
    )
    assert_same_rows(
        jobs.unprofitable_line_model(spark, input_dir),
        [(1, False, 0.5), (2, True, 0.5)],
    )
    assert_same_rows(
        jobs.customer_repeat_model(spark, input_dir), [("C1", 1, True, 0.5)]
    )


def test_regression_has_no_break_even_for_constant_margin_and_no_fit_for_constant_discount(
    spark, shop
):
    constant_margin_sales = [
        make_sale(row_id, discount=discount, profit="33.33")
        for row_id, discount in enumerate(["0.1", "0.2", "0.7"])
    ]
    input_dir = shop(
        bronze_sales=[
            *constant_margin_sales,
            make_sale(8, product_code="gone"),
            make_sale(9, product_code="gone", profit="1"),
        ]
    )
    regression_df = jobs.discount_margin_regression(spark, input_dir)
    assert index_by_key(
        regression_df, "category", "slope", "r_squared", "break_even_discount"
    ) == {
        "Kitchen": (0.0, None, None),
        "Unknown": (None, None, None),
    }


def test_scoring_parallelism_scales_with_purchases_without_changing_results(
    spark, shop, monkeypatch
):
    sales = [
        make_sale(row_id, customer_id=f"C{row_id % 7}", product_code=f"P{row_id % 15}")
        for row_id in range(30)
    ]
    input_dir = shop(
        bronze_sales=sales, bronze_product=[product(f"P{i}") for i in range(15)]
    )
    expected = jobs.product_recommendations(spark, input_dir).collect()
    monkeypatch.setattr("tillhouse.learning.recommendations.OFFERS_PER_TASK", 30)
    with support.stages_run(spark) as stages:
        assert_same_rows(jobs.product_recommendations(spark, input_dir), expected)
    assert len(expected) == 70 and max(stage.numTasks() for stage in stages) >= 22
