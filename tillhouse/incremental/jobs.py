"""Incremental maintenance jobs over the load history in the input folder at ``location``.

If a job's target table is missing from the warehouse at ``destination``, the job first bootstraps it
to its state before the loads being applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.dates import date_literal, month_start
from tillhouse.incremental import history
from tillhouse.incremental.daily_mart import MART_TABLE, refresh_daily_mart
from tillhouse.incremental.fact_repairs import backfill_months, repair_unknown_codes
from tillhouse.incremental.loads import freshness_audit, roll_back_incomplete_loads
from tillhouse.incremental.merge import by_id_block, merge_sales
from tillhouse.incremental.snapshots import (
    merge_customer_snapshot,
    capture_sales_changes,
)
from tillhouse.models.core import UNKNOWN_KEY
from tillhouse.models.star import DerivedStarSchema
from tillhouse.operators.frames import run_concurrently
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.schemas import ENTITIES, PRODUCT, REGION, SALES, Entity
from tillhouse.sources.warehouse import Warehouse

MERGED_SALES_TABLE = "silver_sales_merged"
CHANGES_TABLE = "audit_sales_changes"

# Load ids are epoch seconds, compared as strings.
JANUARY_2024 = "1704067200"
OCTOBER_2024 = "1727740800"
DECEMBER_2024 = "1733011200"

type LoadRange = tuple[str | None, str | None]

# Load id ranges are [start, end). The middle batch arrives last and is delivered twice.
LATE_AND_REPLAYED_BATCHES: Sequence[LoadRange] = (
    (None, JANUARY_2024),
    (OCTOBER_2024, None),
    (JANUARY_2024, OCTOBER_2024),
    (JANUARY_2024, OCTOBER_2024),
)


def sales_incremental_merge(
    spark: SparkSession,
    location: str,
    destination: str | None = None,
    batches: Sequence[LoadRange] = LATE_AND_REPLAYED_BATCHES,
) -> DataFrame:
    """Upsert batches of bronze rows sequentially into a silver sales table."""
    bronze = InputFolder(spark, location).read(SALES.bronze)
    table = Warehouse.at(spark, destination).table(MERGED_SALES_TABLE, by_id_block())
    for start, end in batches:
        merge_sales(table, _filter_load_range(bronze, start, end))
    return table.read()


def daily_mart_incremental(
    spark: SparkSession,
    location: str,
    destination: str | None = None,
    increment_from: str = DECEMBER_2024,
) -> DataFrame:
    """Apply loads starting at ``increment_from`` to the daily mart, recomputing only the affected dates."""
    bronze = InputFolder(spark, location).read(SALES.bronze)
    warehouse = Warehouse.at(spark, destination)
    if not warehouse.table(MART_TABLE).exists():
        refresh_daily_mart(warehouse, _filter_load_range(bronze, None, increment_from))
    return refresh_daily_mart(
        warehouse, _filter_load_range(bronze, increment_from, None)
    )


def fact_month_backfill(
    spark: SparkSession,
    location: str,
    destination: str | None = None,
    stored_until: str = JANUARY_2024,
    first_month: date = date(2023, 10, 1),
    last_month: date = date(2024, 3, 1),
) -> DataFrame:
    """Backfill a range of months in the fact table from all loads, and return totals for every stored month."""
    inputs = InputFolder(spark, location)
    warehouse = Warehouse.at(spark, destination)
    _store_fact_if_missing(inputs, warehouse, stored_until, SALES)
    fact = backfill_months(
        warehouse,
        DerivedStarSchema(inputs.read).read("fct_sales"),
        first_month,
        last_month,
    )
    monthly_totals = fact.groupBy(month_start("order_date").alias("month_start")).agg(
        M.line_count(),
        F.count_if(F.col("product_code") == UNKNOWN_KEY).alias("unknown_product_lines"),
        M.revenue(),
        M.profit(),
    )
    is_backfilled = F.col("month_start").between(
        month_start(date_literal(first_month)), date_literal(last_month)
    )
    return monthly_totals.withColumn("backfilled", is_backfilled.eqNullSafe(True))


def fact_late_dimension_repair(
    spark: SparkSession,
    location: str,
    destination: str | None = None,
    known_until: str = JANUARY_2024,
) -> DataFrame:
    """Resolve fact table keys for late-arriving products and regions, and return the repaired lines."""
    inputs = InputFolder(spark, location)
    warehouse = Warehouse.at(spark, destination)
    _store_fact_if_missing(inputs, warehouse, known_until, PRODUCT, REGION)
    return repair_unknown_codes(
        warehouse, DerivedStarSchema(inputs.read).read("fct_sales")
    )


def sales_change_capture(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write and return the sales lines inserted, updated or deleted in the source since the last load."""
    inputs = InputFolder(spark, location)
    changes = capture_sales_changes(
        DerivedStarSchema(inputs.read).read(SALES.silver), inputs.read(SALES.source)
    )
    return (
        Warehouse.at(spark, destination)
        .replace(CHANGES_TABLE, changes)
        .drop("old_values", "new_values")
    )


def customer_snapshot_merge(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Merge the source snapshot into the customer dimension, building the dimension first if it is missing."""
    inputs = InputFolder(spark, location)
    dimension = Warehouse.at(spark, destination).table("dim_customer")
    if not dimension.exists():
        dimension.replace(DerivedStarSchema(inputs.read).read("dim_customer"))
    return merge_customer_snapshot(dimension, inputs.read("source_customer"))


def customer_history(spark: SparkSession, location: str) -> DataFrame:
    """Build the SCD Type 2 customer history."""
    return history.customer_history(
        InputFolder(spark, location).read("bronze_customer")
    )


def category_as_of_order(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate sales by product category as of the order date and by current category."""
    inputs = InputFolder(spark, location)
    lines = DerivedStarSchema(inputs.read).lines("category")
    return history.category_as_of_order(
        lines, inputs.read(PRODUCT.bronze), inputs.read("bronze_loads")
    )


def monthly_revenue_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Compute the change in each month's revenue since it was first reported."""
    inputs = InputFolder(spark, location)
    return history.revenue_restatement(
        inputs.read(SALES.bronze), inputs.read("bronze_loads")
    )


def load_freshness_audit(spark: SparkSession, location: str) -> DataFrame:
    """Report daily load counts, row counts and sales data staleness."""
    inputs = InputFolder(spark, location)
    return freshness_audit(inputs.read(SALES.bronze), inputs.read("bronze_loads"))


def load_rollback_unfinished(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Roll back incomplete loads in the bronze tables, first copying any missing table from the input folder."""
    inputs = InputFolder(spark, location)
    warehouse = Warehouse.at(spark, destination)
    missing_tables = [
        entity.bronze
        for entity in ENTITIES
        if not warehouse.table(entity.bronze).exists()
    ]
    run_concurrently(
        spark, lambda name: warehouse.replace(name, inputs.read(name)), missing_tables
    )
    return roll_back_incomplete_loads(warehouse, inputs.read("bronze_loads"))


def _filter_load_range(
    bronze: DataFrame, start: str | None, end: str | None
) -> DataFrame:
    if start:
        bronze = bronze.filter(F.col("_load_id") >= start)
    return bronze.filter(F.col("_load_id") < end) if end else bronze


def _store_fact_if_missing(
    inputs: InputFolder, warehouse: Warehouse, cutoff: str, *cutoff_entities: Entity
) -> None:
    """Bootstrap the fact table if it is missing, limiting ``cutoff_entities`` to loads before ``cutoff``."""
    if not warehouse.table("fct_sales").exists():
        names = {entity.bronze for entity in cutoff_entities}
        star = DerivedStarSchema(
            lambda name: _filter_load_range(
                inputs.read(name), None, cutoff if name in names else None
            )
        )
        star.store(warehouse, ["fct_sales"])
