"""Tests for reports that have no reference SQL definition.

Identity clusters are checked against brute force, and estimates against their error bounds.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    index_by_key,
    brute_force_components,
    get_reference_rows,
    run_duckdb_sql,
)
from tillhouse.analytics import jobs
from tillhouse.definitions import build_definition_sql


@pytest.fixture(params=["awkward_shop", "large_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_sales_lines(folder, query):
    return run_duckdb_sql(
        folder, f"WITH lines AS ({build_definition_sql('described_lines')}) {query}"
    ).to_pylist()


@pytest.mark.parametrize("folder", ["awkward_shop", "small_shop"], indirect=True)
def test_identity_clusters_match_brute_force(spark, folder):
    def get_match_keys(account):
        person = (account["first_name"], account["last_name"], account["birth_date"])
        return {
            account["email_address"],
            None if None in person else tuple(str(part).lower() for part in person),
        }

    match_keys = {
        row["customer_id"]: get_match_keys(row) - {None}
        for row in get_reference_rows("dim_customer", folder)
    }
    del match_keys["UNKNOWN"]
    revenue = Counter()
    for line in get_reference_rows("fct_sales", folder):
        revenue[line["customer_id"]] += line["revenue"] or 0
    clusters = brute_force_components(
        (a, b)
        for a in match_keys
        for b in match_keys
        if a == b or match_keys[a] & match_keys[b]
    )

    assert 1 < len(clusters) < len(match_keys)
    expected = [
        (customer_id, min(ids), len(ids), sum(revenue[member] for member in ids))
        for ids in clusters
        for customer_id in ids
    ]
    assert_same_rows(jobs.customer_identity_clusters(spark, folder), expected)


def test_distinct_counts_from_daily_sketches_are_within_five_percent(spark, folder):
    exact_counts = query_sales_lines(
        folder,
        """SELECT grain, if(grain = 'all', NULL, date_trunc(grain, order_date)::DATE) AS start, count(*) AS lines,
                  count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
           FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain FROM lines WHERE order_date IS NOT NULL)
           GROUP BY ALL""",
    )
    estimates = {
        (row.grain, row.period_start): row
        for row in jobs.approx_distinct_rollup(spark, folder).collect()
    }
    assert len(estimates) == len(exact_counts)
    for period in exact_counts:
        estimate = estimates[period["grain"], period["start"]]
        assert estimate.line_count == period["lines"]
        assert estimate.customers_estimate == pytest.approx(
            period["customers"], rel=0.05, abs=2
        )
        assert estimate.orders_estimate == pytest.approx(
            period["orders"], rel=0.05, abs=2
        )


def test_order_value_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    months = query_sales_lines(
        folder,
        """SELECT month, list(value ORDER BY value) AS values
           FROM (SELECT date_trunc('month', min(order_date))::DATE AS month, sum(revenue) AS value FROM lines
                 WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND revenue IS NOT NULL GROUP BY order_id)
           GROUP BY month""",
    )
    estimates = index_by_key(
        jobs.approx_order_value_quantiles(spark, folder), "month_start"
    )
    assert len(estimates) == len(months)
    for month in months:
        values = month["values"]
        estimate = estimates[month["month"]]
        assert estimate.order_count == len(values)
        for actual, quantile in (
            (estimate.p50, 0.5),
            (estimate.p90, 0.9),
            (estimate.p99, 0.99),
        ):
            min_rank = bisect_left(values, actual) + 1
            max_rank = bisect_right(values, actual)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, folder):
    trimmed_keys_sql = "SELECT nullif(trim(COLUMNS(['customer_id', 'product_code', 'region_code'])), '') FROM bronze_sales"
    rows = run_duckdb_sql(folder, trimmed_keys_sql).to_pylist()
    counts = Counter(
        (column, value)
        for row in rows
        for column, value in row.items()
        if value is not None
    )
    heavy_hitters = {
        (row.column_name, row.key_value): row
        for row in jobs.approx_heavy_keys(spark, folder).collect()
    }

    assert heavy_hitters.keys() >= {
        key for key, count in counts.items() if count >= 0.005 * len(rows)
    }
    for key, row in heavy_hitters.items():
        assert counts[key] >= 0.004 * len(rows) and row.total_rows == len(rows)
        assert row.estimated_rows == pytest.approx(counts[key], abs=0.001 * len(rows))


def test_sampled_totals_are_within_six_standard_errors_and_deterministic(
    spark, folder, warehouse
):
    markets = query_sales_lines(
        folder,
        """SELECT market, count(*) AS n, sum(revenue::DOUBLE) AS revenue, sum(profit::DOUBLE) AS profit,
                  sum(revenue ** 2) AS revenue_squares, sum(profit ** 2) AS profit_squares FROM lines GROUP BY ALL""",
    )
    estimates = index_by_key(
        jobs.approx_sampled_kpis(spark, folder, warehouse.path), "market"
    )
    assert len(estimates) == len(markets)
    for market in markets:
        estimate = estimates[market["market"]]
        count = market["n"]
        rate = min(1, max(0.01, 2000 / count))
        assert (estimate.line_count, estimate.sampling_rate) == (count, rate)
        assert abs(estimate.sample_lines - count * rate) <= 6 * math.sqrt(
            count * rate * (1 - rate)
        )
        for measure in ("revenue", "profit"):
            tolerance = (
                6 * math.sqrt(market[f"{measure}_squares"] * (1 - rate) / rate) + 0.01
            )
            assert estimate[f"{measure}_estimate"] == pytest.approx(
                market[measure], abs=tolerance
            )

    assert warehouse.read(jobs.SAMPLE_TABLE).count() == sum(
        row.sample_lines for row in estimates.values()
    )
    assert index_by_key(jobs.approx_sampled_kpis(spark, folder), "market") == estimates
