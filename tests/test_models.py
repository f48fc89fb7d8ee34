"""Tests for the models, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.support import (
    assert_same_rows,
    index_by_key,
    customer,
    get_query_plan,
    product,
    make_sale,
)
from tillhouse.models import jobs
from tillhouse.models.lineage import MODELS, STAGES, get_model_names
from tillhouse.models.star import StoredStar, derive_star_schema


def test_deduplication_keeps_latest_record_including_nulls(spark, shop):
    rows = [
        make_sale(1, load="200", quantity=2),
        make_sale(1, load="200", quantity=3, profit=None),
        make_sale(1, load="100"),
    ]
    rows += [make_sale(None, quantity=4), make_sale(None, quantity=5)]
    lines = jobs.silver_sales(spark, shop(bronze_sales=rows + rows))
    assert index_by_key(
        lines, "row_id", "quantity", "estimated_cost", "profit_margin"
    ) == {
        1: (3, None, None),
        None: (5, 80, 0.2),
    }


def test_whitespace_padded_keys_are_kept_in_silver_and_deduplicated_in_dimension(
    spark, shop
):
    records = [
        customer("C1", gender="x"),
        customer(
            " C1",
            last_name=" ",
            gender=" f ",
            marital_status="m",
            email_address=" Ä@Shop.Example",
        ),
        customer("UNKNOWN"),
        customer(" "),
    ]
    input_dir = shop(bronze_customer=records)
    silver = jobs.silver_customer(spark, input_dir).select("customer_id", "gender")
    assert_same_rows(
        silver, [("C1", None), ("C1", "Female"), ("UNKNOWN", None), (None, None)]
    )
    assert index_by_key(
        jobs.dim_customer(spark, input_dir),
        "customer_id",
        "full_name",
        "marital_status",
        "email_address",
    ) == {
        "C1": (None, "Married", "ä@shop.example"),
        "UNKNOWN": ("Unknown", None, None),
    }


def test_fact_table_does_not_drop_or_duplicate_lines(spark, shop):
    codes = {1: "P1 ", 2: "p1", 3: None, 4: "P1\t"}
    lines = [
        make_sale(row_id, product_code=code, customer_id="nobody")
        for row_id, code in codes.items()
    ]
    star = derive_star_schema(
        spark,
        shop(
            bronze_sales=lines,
            bronze_product=[product("P1"), product(" P1"), product(None)],
        ),
    )
    expected = [
        (1, "P1", "nobody"),
        (2, "UNKNOWN", "nobody"),
        (3, "UNKNOWN", "nobody"),
        (4, "UNKNOWN", "nobody"),
    ]
    for fact in (star.read("fct_sales"), MODELS["fct_sales"].derive(star.read)):
        assert_same_rows(fact.select("row_id", "product_code", "customer_id"), expected)


def test_dim_date_is_contiguous_uses_iso_weeks_and_ignores_superseded_dates(
    spark, shop
):
    lines = [
        make_sale(1, order_date="2020-01-01"),
        make_sale(1, order_date="2024-12-28"),
        make_sale(2, order_date="2024-12-30"),
    ]
    calendar = jobs.dim_date(spark, shop(bronze_sales=lines))
    assert index_by_key(
        calendar, "day_of_month", "month_name", "week_number", "day_name", "is_weekend"
    ) == {
        28: ("December", 52, "Saturday", True),
        29: ("December", 52, "Sunday", True),
        30: ("December", 1, "Monday", False),
    }
    assert jobs.dim_date(
        spark, shop(bronze_sales=[make_sale(1, order_date=None)])
    ).isEmpty()


def test_daily_ratios_are_computed_from_totals(spark, shop):
    lines = [
        make_sale(
            1,
            order_date="2023-03-05",
            order_id="O",
            sales="900",
            profit="0",
            discount="0.10",
        ),
        make_sale(
            2,
            order_date="2023-03-05",
            order_id="O",
            sales="100",
            profit="-50",
            discount="0.50",
        ),
    ]
    [day] = jobs.mart_sales_daily(spark, shop(bronze_sales=lines)).collect()
    assert (
        day.day_of_week,
        day.sales_line_count,
        day.order_count,
        day.unprofitable_line_count,
    ) == (0, 2, 1, 1)
    assert (day.profit_margin, day.weighted_average_discount) == (-0.05, 0.14)


def test_monthly_growth_skips_empty_months_and_is_positive_on_recovery_from_loss(
    spark, shop
):
    lines = [
        make_sale(1, order_date="2023-01-31", sales="100", profit="-20"),
        make_sale(2, order_date="2023-03-01", sales="0", profit="10"),
        make_sale(3, order_date=None, sales="50", profit="5"),
    ]
    months = jobs.mart_sales_monthly(spark, shop(bronze_sales=lines))
    assert index_by_key(
        months,
        "month_start",
        "month_over_month_revenue_growth",
        "month_over_month_profit_growth",
    ) == {
        date(2023, 1, 1): (None, None),
        date(2023, 3, 1): (-1.0, 1.5),
        None: (None, -0.5),
    }


def test_customer_mart_includes_only_known_customers_with_purchases_and_rounds_half_up(
    spark, shop
):
    lines = [
        make_sale(1, sales="1.00"),
        make_sale(2, sales="1.01", product_code="gone"),
        make_sale(3, customer_id="nobody"),
    ]
    input_dir = shop(
        bronze_sales=lines, bronze_customer=[customer("C1"), customer("C2")]
    )
    [row] = jobs.mart_customer_360(spark, input_dir).collect()
    assert (row.customer_id, row.distinct_products_purchased) == ("C1", 2)
    assert (row.lifetime_revenue, row.average_order_value) == (Decimal("2.01"), 1.01)


def test_gold_model_overwrites_its_table(spark, shop, warehouse):
    for code in ("P1", "P2"):
        jobs.dim_product(spark, shop(bronze_product=[product(code)]), warehouse.path)
    assert index_by_key(warehouse.read("dim_product"), "product_code").keys() == {
        "P2",
        "UNKNOWN",
    }


def test_every_model_depends_only_on_earlier_stages():
    for stage_index, stage in enumerate(STAGES):
        parents = {parent for model in stage for parent in model.parents}
        assert parents & MODELS.keys() <= set(get_model_names(*STAGES[:stage_index]))


def test_reading_lines_prunes_partitions_columns_and_dimension_joins(small_warehouse):
    lines = StoredStar(small_warehouse).lines(
        "market", first_day=date(2023, 2, 15), last_day=date(2023, 3, 1)
    )
    partitions = {
        path.split("/")[-2] for path in lines.inputFiles() if "dim_region" not in path
    }
    assert partitions == {"month=2023-02-01", "month=2023-03-01"}
    plan = get_query_plan(lines.select("market", "revenue"))
    assert "GreaterThanOrEqual(order_date,2023-02-15)" in plan
    assert (
        "ReadSchema: struct<order_date:date,region_code:string,revenue:decimal(18,2)>"
        in plan
    )
