"""Tests for warehouse builds: data quality checks, layers, retries and resuming."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_reference,
    assert_same_rows,
    index_by_key,
    customer,
    with_task_failure,
    get_file_mtimes,
    get_query_plan,
    make_sale,
    stages_run,
)
from tillhouse.errors import ConcurrentWriteError, MissingTableError
from tillhouse.models.lineage import CORE, MARTS, MODELS, get_model_names
from tillhouse.plans.build import build_warehouse, refresh_warehouse
from tillhouse.plans.jobs import warehouse_daily_refresh
from tillhouse.plans.report import BuildReport
from tillhouse.plans.runs import TableProgress, Run, Status
from tillhouse.sources.catalog import publish
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.warehouse import Warehouse, layer_of


def tables_with_status(report, status):
    return {
        name for name, progress in report.tables.items() if progress.status == status
    }


def inject_write_failure(failing_table, warehouse):
    """Return a warehouse at the same path where every write to `failing_table` fails mid-write."""

    class FailingWarehouse(Warehouse):
        def replace(self, name, df, **metadata):
            return super().replace(
                name, with_task_failure(df) if name == failing_table else df, **metadata
            )

    return FailingWarehouse(warehouse.spark, warehouse.path)


def test_refresh_keeps_greatest_conflicting_row_and_continues_on_warnings(
    spark, shop, warehouse
):
    conflicting = [
        make_sale(1, sales="9"),
        make_sale(1, sales="10", profit=None),
        make_sale(1, sales=None),
    ]
    input_dir = shop(
        source_sales=[*conflicting, make_sale(2, sales="5", product_code="gone")]
    )
    report = index_by_key(
        warehouse_daily_refresh(spark, input_dir, warehouse.path), "table_name"
    )

    assert len(report) == 18 and {row.status for row in report.values()} == {"passed"}
    assert report["bronze_sales"][1:] == ("bronze", "passed", 4, 0, 0, 24)
    assert report["silver_sales"][1:] == ("silver", "passed", 2, 0, 1, 15)
    assert report["mart_customer_360"][1:] == ("gold", "passed", 1, 0, 0, 15)
    assert report["dim_product"][1:] == ("gold", "passed", 2, 0, 0, None)
    assert index_by_key(spark.table("silver.silver_sales"), "row_id", "sales") == {
        1: 10,
        2: 5,
    }


@pytest.mark.parametrize("name", MODELS)
def test_each_model_is_stored_and_published_with_expected_columns_and_rows(
    spark, small_shop, small_warehouse, name
):
    publish(small_warehouse, [name])
    published_df = spark.table(f"{layer_of(name)}.{name}")
    assert small_warehouse.read(name).columns == published_df.columns
    assert_matches_reference(published_df, name, small_shop)


def test_failed_check_skips_only_downstream_models_and_preserves_their_tables(
    spark, shop, warehouse
):
    existing_df = warehouse.replace("dim_customer", spark.range(3))
    input_dir = shop(
        bronze_sales=[make_sale(1)], bronze_customer=[customer("C1"), customer(" C1")]
    )
    report = build_warehouse(InputFolder(spark, input_dir).read, warehouse)

    assert report.finished and not report.succeeded
    assert tables_with_status(report, Status.FAILED) == {"silver_customer"}
    assert tables_with_status(report, Status.SKIPPED) == {
        "dim_customer",
        "mart_customer_360",
    }
    assert report.tables["silver_customer"].problem == "unique(customer_id): 1"
    assert report.tables["silver_customer"].attempts == 1
    assert_same_rows(warehouse.read("dim_customer"), existing_df)


def test_layers_build_separately_and_gold_requires_silver(spark, shop, warehouse):
    read_bronze = InputFolder(spark, shop(bronze_sales=[make_sale(1, quantity=0)])).read
    with pytest.raises(
        MissingTableError,
        match="first: silver_customer, silver_product, silver_region, silver_sales",
    ):
        build_warehouse(read_bronze, warehouse, ["gold"])
    with pytest.raises(ValueError, match="silver, gold"):
        build_warehouse(read_bronze, warehouse, ["platinum"])

    assert tables_with_status(
        build_warehouse(read_bronze, warehouse, ["silver"]), Status.FAILED
    ) == {"silver_sales"}
    assert not Path(warehouse.path, "gold").exists()
    silver_mtimes = get_file_mtimes(f"{warehouse.path}/silver")
    assert tables_with_status(
        build_warehouse(read_bronze, warehouse, ["gold"]), Status.PASSED
    ) == set(get_model_names(CORE, MARTS))
    assert get_file_mtimes(f"{warehouse.path}/silver") == silver_mtimes


def test_building_selected_models_requires_upstream_tables(spark, shop, warehouse):
    read_bronze = InputFolder(spark, shop(bronze_sales=[make_sale(1)])).read
    assert build_warehouse(
        read_bronze, warehouse, ["dim_product", "silver_product"]
    ).succeeded
    assert warehouse.table_names() == ["silver_product", "dim_product"]
    with pytest.raises(
        MissingTableError, match="first: silver_customer, silver_region$"
    ):
        build_warehouse(read_bronze, warehouse, ["silver_sales"])


def test_failed_write_is_retried_then_resumed_without_source(
    spark, shop, warehouse, tmp_path
):
    source = InputFolder(spark, shop(source_sales=[make_sale(1), make_sale(2)]))
    first_report = refresh_warehouse(
        source, inject_write_failure("fct_sales", warehouse)
    )
    assert not first_report.finished and not warehouse.table("fct_sales").exists()
    assert (
        first_report.tables["fct_sales"].status,
        first_report.tables["fct_sales"].attempts,
    ) == (Status.BROKEN, 3)
    assert tables_with_status(first_report, Status.WAITING) == set(
        get_model_names(MARTS)
    )

    resumed_report = refresh_warehouse(
        InputFolder(spark, str(tmp_path / "gone")), warehouse, resume=True
    )
    assert resumed_report.succeeded and resumed_report.tables["fct_sales"].attempts == 4
    assert {
        name
        for name, progress in resumed_report.tables.items()
        if progress.built_in_run == 2
    } == {"fct_sales", *get_model_names(MARTS)}
    assert {progress.version for progress in resumed_report.tables.values()} == {1}
    assert warehouse.read("mart_sales_monthly").first().revenue == 200


def test_model_stays_unchecked_while_check_dependency_is_missing(
    spark, shop, warehouse
):
    read_bronze = InputFolder(
        spark, shop(bronze_sales=[make_sale(1, customer_id="nobody")])
    ).read
    first_report = build_warehouse(
        read_bronze,
        inject_write_failure("silver_customer", warehouse),
        ["silver"],
        retries=0,
    )
    assert tables_with_status(first_report, Status.UNCHECKED) == {"silver_sales"}
    resumed_report = build_warehouse(read_bronze, warehouse, ["silver"], resume=True)
    assert (
        resumed_report.tables["silver_sales"].status,
        resumed_report.tables["silver_sales"].attempts,
    ) == (Status.FAILED, 1)


def test_concurrent_run_is_rejected_without_take_over(warehouse):
    with Run(warehouse, ["a", "b"]) as first_run:
        first_run.record({"a": {"status": Status.PASSED}})
        with pytest.raises(ConcurrentWriteError, match="still active"), Run(
            warehouse, ["a", "b"]
        ):
            pass
        with Run(warehouse, ["a", "b"], resume=True, take_over=True) as second_run:
            assert (
                second_run.state.run_number,
                second_run.status("a"),
                second_run.status("b"),
            ) == (2, "passed", "waiting")


def test_resume_after_finished_build_resets_state(warehouse):
    with Run(warehouse, ["a"]) as first_run:
        first_run.record({"a": {"status": Status.FAILED}})
    with Run(warehouse, ["a"], resume=True) as second_run:
        assert (second_run.state.run_number, second_run.status("a")) == (
            1,
            Status.WAITING,
        )


def test_build_shuffles_only_sales_lines_with_duplicate_keys(spark, shop, warehouse):
    rng = random.Random(0)
    order_ids = {row_id: rng.randbytes(400).hex() for row_id in (None, *range(2000))}
    sales = [
        make_sale(row_id, load="200", order_id=order_id)
        for row_id, order_id in order_ids.items()
    ]
    input_dir = shop(bronze_sales=[*sales, sales[9], make_sale(1), make_sale(None)])
    with stages_run(spark) as stages:
        build_warehouse(InputFolder(spark, input_dir).read, warehouse, ["silver"])
    assert (
        index_by_key(warehouse.read("silver_sales"), "row_id", "order_id") == order_ids
    )
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, order_ids.values())) / 4
    )


def test_report_aggregates_each_table_without_group_by(bronze, warehouse):
    sales_df = bronze(
        make_sale(1, sales="1.25"), make_sale(2, sales="2.75"), make_sale(3, sales=None)
    )
    warehouse.replace("bronze_sales", sales_df)
    warehouse.replace("silver_sales", sales_df.limit(0))
    tables = {
        "bronze_sales": TableProgress(version=1),
        "silver_sales": TableProgress(version=1),
        "fct_sales": TableProgress(),
    }
    report_df = BuildReport(warehouse, tables).to_frame()
    assert "Keys [1]: [table_name" not in get_query_plan(report_df)
    assert index_by_key(report_df, "table_name", "row_count", "revenue") == {
        "bronze_sales": (3, 4),
        "silver_sales": (0, None),
        "fct_sales": (None, None),
    }
