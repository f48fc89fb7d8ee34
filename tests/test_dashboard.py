"""Tests for dashboard filters and panels."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date

import pytest

from tests import support
from tests.support import (
    NO_BROADCASTS,
    assert_same_rows,
    index_by_key,
    get_file_mtimes,
    get_query_plan,
    product,
    make_sale,
    settings,
)
from tillhouse.dashboard import headlines, jobs
from tillhouse.dashboard.headlines import kpis_by_selection
from tillhouse.dashboard.panels import PANELS
from tillhouse.dashboard.selection import Selection
from tillhouse.models.star import StoredStar
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.sources.schemas import INPUT_SCHEMAS


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(category="All", market="", segment=None), {1, 2, 3}),
        (Selection(date(2023, 1, 1), date(2023, 1, 31)), {1, 2}),
        (Selection(date(2023, 1, 31), date(2023, 1, 1)), set()),
        (Selection(category="Kitchen", segment="Consumer"), {1}),
        (Selection(category="kitchen"), set()),
        (Selection(category="Unknown"), {3}),
        (Selection(category="Kid's"), {2}),
        (Selection(category="x' OR '1' = '1"), set()),
    ],
)
def test_filters_use_inclusive_date_range_and_treat_values_as_literals(
    spark, shop, selection, expected
):
    sales = [
        make_sale(1, order_date="2023-01-01"),
        make_sale(2, order_date="2023-01-31", product_code="P2"),
        make_sale(3, order_date="2023-02-01", product_code="gone"),
        make_sale(4, order_date=None),
    ]
    input_dir = shop(
        bronze_sales=sales,
        bronze_product=[product("P1"), product("P2", category="Kid's")],
    )
    assert (
        index_by_key(
            jobs.dashboard_filtered_sales(spark, input_dir, selection), "row_id"
        ).keys()
        == expected
    )


def test_sale_quality_boundaries(spark, shop):
    profits = ["-0.01", "0", "0.01", "16.34", None, "16.35", "39.99", "40"]
    input_dir = shop(
        bronze_sales=[
            make_sale(row_id, profit=profit) for row_id, profit in enumerate(profits)
        ]
    )
    panel = [
        (row.sale_quality, row.sales_count)
        for row in jobs.dashboard_sale_quality(spark, input_dir).collect()
    ]
    assert panel == [
        ("Low margin", 3),
        ("Good", 2),
        ("Unprofitable", 2),
        ("Excellent", 1),
    ]


def test_discount_band_boundaries(spark, shop):
    discounts = [
        "0",
        "-0.01",
        "0.01",
        "0.10",
        "0.11",
        "0.20",
        "0.21",
        "0.40",
        "0.41",
        "1.01",
        None,
    ]
    input_dir = shop(
        bronze_sales=[
            make_sale(row_id, discount=discount)
            for row_id, discount in enumerate(discounts)
        ]
    )
    panel = [
        (row.discount_band, row.sales_count)
        for row in jobs.dashboard_discount_bands(spark, input_dir).collect()
    ]
    assert panel == [
        ("No discount", 1),
        ("1-10%", 3),
        ("11-20%", 2),
        ("21-40%", 2),
        ("Over 40%", 3),
    ]


def test_dashboard_load_writes_every_panel_without_modifying_gold(
    spark, small_warehouse, warehouse
):
    mtimes_before = get_file_mtimes(small_warehouse.path)
    overview_df = jobs.dashboard_load(
        spark, small_warehouse.path, Selection(market="Nowhere"), warehouse.path
    )
    assert [tuple(row) for row in overview_df.collect()] == [
        ("kpis", 1, None, None, None)
    ]
    assert tuple(warehouse.read("report_panel_kpis").first()) == (
        None,
        None,
        None,
        0,
        0,
        None,
        1,
    )
    assert set(warehouse.table_names()) == {f"report_panel_{name}" for name in PANELS}
    assert get_file_mtimes(small_warehouse.path) == mtimes_before


def test_batched_kpis_match_per_selection_kpis(spark, small_warehouse):
    star = StoredStar(small_warehouse)
    selections = [
        Selection(date(2021, 1, 1), date(2024, 12, 31)),
        Selection(date(2022, 6, 15), date(2023, 2, 1), segment="Corporate"),
        Selection(date(2021, 1, 1), date(2024, 12, 31), "Kitchen", "Northreach"),
    ]
    rows = [(i, *astuple(selections[i % 3])) for i in range(150)]
    selections_df = create_local_dataframe(
        spark, rows, INPUT_SCHEMAS["dashboard_filters"].toDDL()
    )
    expected = [
        tuple(PANELS["kpis"].load(star, selection).first()) for selection in selections
    ]
    actual = {
        row.filter_id: row[1:]
        for row in kpis_by_selection(star, selections_df).collect()
    }
    assert actual == {i: expected[i % 3] for i in range(150)}


def test_sparse_ids_duplicate_filters_and_open_date_ranges_do_not_fan_out_rows(
    spark, small_warehouse, monkeypatch
):
    star = StoredStar(small_warehouse)
    with_masks = headlines.with_masks
    masked_dfs = []
    monkeypatch.setattr(
        headlines,
        "with_masks",
        lambda *dfs: masked_dfs.append(with_masks(*dfs)) or masked_dfs[-1],
    )
    selections = [
        Selection(date(1900, 1, 1), date.max, segment=segment)
        for segment in (None, "All", "Corporate")
    ]
    rows = [(i * 10**9, *astuple(selections[i % 3])) for i in range(-75, 75)]
    selections_df = create_local_dataframe(
        spark, rows, INPUT_SCHEMAS["dashboard_filters"].toDDL()
    )
    actual = {
        row.filter_id: row[1:]
        for row in kpis_by_selection(star, selections_df).collect()
    }

    expected = [
        tuple(PANELS["kpis"].load(star, selection).first()) for selection in selections
    ]
    assert actual == {i * 10**9: expected[i % 3] for i in range(-75, 75)}
    assert masked_dfs[0].count() == selections[0].lines(star).count()


def test_filters_are_pushed_down_through_salted_joins(spark, small_warehouse):
    selection = Selection(category="Kitchen", market="Northreach", segment="Consumer")
    broadcast_rows = selection.lines(StoredStar(small_warehouse)).collect()
    with settings(spark, NO_BROADCASTS | {"spark.sql.shuffle.partitions": "50"}):
        salted_df = selection.lines(StoredStar(small_warehouse))
        plan = get_query_plan(salted_df)
        assert_same_rows(salted_df, broadcast_rows)
    pushed_filters = "".join(
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    )
    assert (
        broadcast_rows
        and "_salt" in plan
        and "Broadcast" not in plan
        and "LeftOuter" not in plan
    )
    assert all(
        f"EqualTo({name}," in pushed_filters
        for name in ("segment", "category", "market")
    )


def test_cube_counts_distinct_ids_without_aggregating_them_at_every_level(spark, shop):
    sales = [
        make_sale(1),
        make_sale(2, order_id="O1", segment=None),
        make_sale(3, segment=None),
        make_sale(4, order_id=None),
    ]
    input_dir = shop(
        bronze_sales=[
            *sales,
            make_sale(5, order_date="2024-01-01", customer_id="O1", product_code="P9"),
        ]
    )
    cube_df = jobs.dashboard_kpi_cube(spark, input_dir)
    grouping_keys = [
        line for line in get_query_plan(cube_df).splitlines() if line.startswith("Keys")
    ]
    assert grouping_keys and not any(
        "rolled_up#" in line and "is_order#" in line for line in grouping_keys
    )
    support.assert_matches_reference(cube_df, "dashboard_kpi_cube", input_dir)
