"""Tests for the data quality checks and the jobs that persist their results."""

from __future__ import annotations

from collections import Counter

from tests.support import (
    assert_same_rows,
    index_by_key,
    get_reference_rows,
    get_file_mtimes,
)
from tillhouse.models.star import derive_star_schema
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.quality import checks, jobs, rules
from tillhouse.quality.quarantine import ACCEPTED_TABLE, QUARANTINE_TABLE
from tillhouse.quality.report import CHECK_RESULTS_TABLE


def test_each_check_type_reports_expected_failures(spark):
    tables = {
        "child": create_local_dataframe(
            spark, [(value,) for value in (1, 1, 2, 2, 2, 3, None, None)], "n int"
        ),
        "parent": create_local_dataframe(spark, [(1,), (1,), (9,), (None,)], "n int"),
    }
    suite = [
        checks.not_null("child", "n"),
        checks.unique("child", "n"),
        checks.accepted_values("child", "n", [1, 3]),
        checks.relationships("child", "n", checks.ValueSource("parent", "n")),
        checks.no_rows_where("child", "range", {"odd": "n % 2 = 1", "large": "n > 2"}),
        checks.no_rows_where("child", "sign", {"negative": "n < 0"}),
    ]
    failures = index_by_key(checks.run_checks(tables.get, suite), "test", "failures")
    assert failures == {
        "not_null": 2,
        "unique": 2,
        "accepted_values": 1,
        "relationships": 4,
        "range": 3,
        "sign": 0,
    }
    assert_same_rows(
        checks.get_failing_values(tables.get, suite).select(
            "test", "value", "row_count"
        ),
        [
            ("not_null", "(null)", 2),
            ("unique", "1", 2),
            ("unique", "2", 3),
            ("accepted_values", "2", 3),
            ("relationships", "2", 3),
            ("relationships", "3", 1),
            ("range", "odd", 2),
            ("range", "odd,large", 1),
        ],
    )


def test_declared_checks_have_unique_identifiers():
    assert [
        len(suite)
        for suite in (rules.SILVER_CHECKS, rules.CORE_CHECKS, rules.MART_CHECKS)
    ] == [19, 16, 23]
    assert (
        len(
            {(check.model, check.column_name, check.test) for check in rules.ALL_CHECKS}
        )
        == 58
    )


def test_warnings_do_not_fail_a_run(spark):
    results = [("a", "warn", 5), ("a", "error", 0), ("b", "error", 0)]
    verdicts = checks.verdicts(
        create_local_dataframe(
            spark, results, "model string, severity string, failures bigint"
        )
    )
    assert_same_rows(verdicts, [("a", 2, 1, 1, 0, 5, True), ("b", 1, 1, 0, 0, 0, True)])


def test_failing_values_account_for_all_failures(spark, awkward_shop):
    failure_counts = Counter()
    for row in jobs.quality_failing_values(spark, awkward_shop).collect():
        failure_counts[row.model, row.column_name, row.test] += row.failures
    expected = get_reference_rows("check_results", awkward_shop)
    assert failure_counts == Counter(
        {
            (row["model"], row["column_name"], row["test"]): row["failures"]
            for row in expected
        }
    )


def test_warehouse_checks_write_report_without_modifying_models(spark, small_warehouse):
    mtimes_before = [
        get_file_mtimes(f"{small_warehouse.path}/{layer}")
        for layer in ("silver", "gold")
    ]
    jobs.warehouse_test_all(spark, small_warehouse.path)
    assert small_warehouse.read(CHECK_RESULTS_TABLE).count() == 58
    assert [
        get_file_mtimes(f"{small_warehouse.path}/{layer}")
        for layer in ("silver", "gold")
    ] == mtimes_before


def test_quarantine_routes_each_line_once_and_accepted_lines_pass_error_checks(
    spark, awkward_shop, warehouse
):
    jobs.quality_sales_quarantine(spark, awkward_shop, warehouse.path)
    star = derive_star_schema(spark, awkward_shop)
    silver = star.read("silver_sales")
    accepted, quarantined = (
        warehouse.read(name).select(*silver.columns)
        for name in (ACCEPTED_TABLE, QUARANTINE_TABLE)
    )
    assert_same_rows(accepted.union(quarantined), silver)

    suite = [
        check
        for check in rules.SILVER_CHECKS
        if (check.model, check.severity) == ("silver_sales", checks.ERROR)
    ]
    assert not accepted.isEmpty()
    assert checks.get_failing_values(
        lambda name: accepted if name == "silver_sales" else star.read(name), suite
    ).isEmpty()


def test_failing_values_match_when_stored_model_keys_are_counted_separately(
    spark, awkward_shop, warehouse
):
    star = derive_star_schema(spark, awkward_shop).store(
        warehouse, {check.model for check in rules.ALL_CHECKS}
    )
    expected = checks.get_failing_values(star.read, rules.ALL_CHECKS).collect()
    assert {"unique", "not_null", "relationships"} <= {row.test for row in expected}
    assert_same_rows(
        checks.get_failing_values(star.read, rules.ALL_CHECKS, stored=True), expected
    )
