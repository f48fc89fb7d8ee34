"""Tests for incremental table updates: out-of-order batches, replays and interrupted runs."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    index_by_key,
    customer,
    get_file_mtimes,
    make_completed_load,
    make_sale,
)
from tillhouse.incremental import jobs
from tillhouse.incremental.daily_mart import refresh_daily_mart
from tillhouse.incremental.fact_repairs import backfill_months
from tillhouse.models.star import derive_star_schema
from tillhouse.sources.inputs import InputFolder


def test_replayed_increment_still_flags_its_dates_as_refreshed(bronze, warehouse):
    refresh_daily_mart(warehouse, bronze(make_sale(1, order_date="2024-01-01")))
    increment_df = bronze(make_sale(2, order_date="2024-01-02"))
    for _ in range(2):
        flags = index_by_key(
            refresh_daily_mart(warehouse, increment_df), "order_date", "refreshed"
        )
        assert flags == {date(2024, 1, 1): False, date(2024, 1, 2): True}


def test_backfill_clears_month_without_sales_and_preserves_other_partitions(
    spark, shop, warehouse
):
    existing_sales = [
        make_sale(1, order_date="2024-01-31"),
        make_sale(2, order_date="2024-02-01"),
    ]
    corrected_sales = [
        make_sale(1, order_date="2024-03-31"),
        make_sale(2, order_date="2024-04-01"),
    ]
    derive_star_schema(spark, shop(bronze_sales=existing_sales)).store(
        warehouse, ["fct_sales"]
    )
    january_files = warehouse.table("fct_sales").read(["2024-01-01"]).inputFiles()
    rebuilt_df = derive_star_schema(
        spark, shop(bronze_sales=existing_sales + corrected_sales)
    ).read("fct_sales")

    for _ in range(2):
        fact_df = backfill_months(
            warehouse, rebuilt_df, date(2024, 2, 1), date(2024, 3, 1)
        )
        assert_same_rows(
            fact_df.select("row_id", "order_date"),
            [(1, date(2024, 1, 31)), (1, date(2024, 3, 31))],
        )
        assert set(january_files) < set(fact_df.inputFiles())
    with pytest.raises(ValueError, match="before the first"):
        backfill_months(warehouse, rebuilt_df, date(2024, 3, 1), date(2024, 2, 1))


def test_maintenance_does_not_revert_existing_fact_to_earlier_loads(
    spark, shop, warehouse
):
    input_dir = shop(
        bronze_sales=[make_sale(1, load="1730000000", order_date="2024-10-26")]
    )
    derive_star_schema(spark, input_dir).store(warehouse, ["fct_sales"])
    jobs.fact_month_backfill(spark, input_dir, warehouse.path)
    assert jobs.fact_late_dimension_repair(spark, input_dir, warehouse.path).isEmpty()
    assert_matches_reference(warehouse.read("fct_sales"), "fct_sales", input_dir)


def test_late_dimension_repair_matches_full_rebuild(spark, awkward_shop, warehouse):
    assert not jobs.fact_late_dimension_repair(
        spark, awkward_shop, warehouse.path
    ).isEmpty()
    assert_matches_reference(warehouse.read("fct_sales"), "fct_sales", awkward_shop)


def test_captured_changes_are_stored_with_old_and_new_values(spark, shop, warehouse):
    source_rows = [
        make_sale(1, segment=" Consumer "),
        make_sale(2, sales="90", profit=None),
        make_sale(4),
        make_sale(5),
        make_sale(5, quantity=2),
    ]
    input_dir = shop(
        bronze_sales=[make_sale(1), make_sale(2), make_sale(3)],
        source_sales=source_rows,
    )
    changes_df = jobs.sales_change_capture(spark, input_dir, warehouse.path)
    assert index_by_key(
        changes_df, "row_id", "change_type", "changed_columns", "sales_delta"
    ) == {
        2: ("update", "sales,profit", -10),
        3: ("delete", None, -100),
        4: ("insert", None, 100),
        5: ("conflict", None, None),
    }
    update = index_by_key(warehouse.read(jobs.CHANGES_TABLE), "row_id")[2]
    assert (update.old_values.sales, update.new_values.sales) == (100, 90)


def test_customer_snapshot_merge_is_idempotent(spark, shop, warehouse):
    source_rows = [
        customer("C1", last_name=None),
        customer("C3"),
        customer("C3", gender="F"),
        customer("C4"),
    ]
    input_dir = shop(
        bronze_customer=[customer("C1"), customer("C2"), customer("C3")],
        source_customer=source_rows,
    )
    first_df, second_df = (
        jobs.customer_snapshot_merge(spark, input_dir, warehouse.path) for _ in range(2)
    )
    actions = {
        "C1": "updated",
        "C2": "deleted",
        "C3": "conflict",
        "C4": "inserted",
        "UNKNOWN": "unchanged",
    }
    assert index_by_key(first_df, "customer_id", "merge_action") == actions
    assert index_by_key(second_df, "customer_id", "merge_action") == actions | {
        "C1": "unchanged",
        "C4": "unchanged",
    }
    assert_same_rows(first_df.drop("merge_action"), second_df.drop("merge_action"))


def test_rollback_loses_no_rows_and_is_idempotent(spark, shop, warehouse):
    duplicate = make_sale(2, load="200")
    rows = [
        make_sale(1),
        make_sale(1, load="200"),
        duplicate,
        duplicate,
        make_sale(3, load="200"),
        make_sale(3, load="300"),
    ]
    input_dir = shop(
        bronze_sales=rows,
        bronze_loads=[
            make_completed_load(load_id, "2024-01-01T06:00")
            for load_id in ("100", "300")
        ],
    )
    changes_df = jobs.load_rollback_unfinished(spark, input_dir, warehouse.path)
    assert_same_rows(
        changes_df.drop("table_name"),
        [("1", "200", "100", "reverted"), ("2", "200", None, "removed")],
    )

    retained_df = warehouse.read("bronze_sales")
    removed_df = warehouse.read("bronze_sales_unfinished")
    assert (retained_df.count(), removed_df.count()) == (2, 4)
    assert_same_rows(
        retained_df.union(removed_df),
        InputFolder(spark, input_dir).read("bronze_sales"),
    )
    mtimes_before = get_file_mtimes(warehouse.path)
    assert jobs.load_rollback_unfinished(spark, input_dir, warehouse.path).isEmpty()
    assert get_file_mtimes(warehouse.path) == mtimes_before
