"""Data quality jobs. ``location`` is a warehouse or a directory of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.lineage import MODELS
from tillhouse.models.star import open_star_schema, open_stored_star_schema
from tillhouse.quality import diagnostics
from tillhouse.quality.checks import get_failing_values, run_checks
from tillhouse.quality.quarantine import quarantine_sales
from tillhouse.quality.reconciliation import reconcile
from tillhouse.quality.report import check_warehouse
from tillhouse.quality.rules import ALL_CHECKS, CORE_CHECKS, MART_CHECKS, SILVER_CHECKS
from tillhouse.sources.warehouse import Warehouse


def warehouse_test_all(spark: SparkSession, location: str) -> DataFrame:
    """Run all checks on a warehouse. For bronze input, first build a warehouse without quality gates."""
    return check_warehouse(open_stored_star_schema(spark, location, MODELS).warehouse)


def quality_silver_checks(spark: SparkSession, location: str) -> DataFrame:
    """Return the failure count for each check on the silver models."""
    return run_checks(open_star_schema(spark, location).read, SILVER_CHECKS)


def quality_core_checks(spark: SparkSession, location: str) -> DataFrame:
    """Return the failure count for each check on the dimension and fact tables."""
    return run_checks(open_star_schema(spark, location).read, CORE_CHECKS)


def quality_mart_checks(spark: SparkSession, location: str) -> DataFrame:
    """Return the failure count for each check on the marts."""
    return run_checks(
        open_star_schema(spark, location).sharing("fct_sales").read, MART_CHECKS
    )


def quality_failing_values(spark: SparkSession, location: str) -> DataFrame:
    """Return the failing values of every check, with their row counts."""
    return get_failing_values(
        open_star_schema(spark, location).sharing("silver_sales").read, ALL_CHECKS
    )


def quality_invalid_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return sales lines with an invalid quantity, amount or discount."""
    return diagnostics.find_invalid_sales(
        open_star_schema(spark, location).read("silver_sales")
    )


def quality_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return customer, product and region keys that fail the key checks, with the failure reason."""
    return diagnostics.find_invalid_keys(open_star_schema(spark, location).read)


def quality_orphan_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return sales foreign keys with no matching record, with the affected revenue."""
    return diagnostics.find_orphan_keys(open_star_schema(spark, location).read)


def quality_unaccepted_values(spark: SparkSession, location: str) -> DataFrame:
    """Return segments and customer codes that are not in the accepted lists."""
    return diagnostics.find_unaccepted_values(open_star_schema(spark, location).read)


def quality_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile each raw column: null, blank, padded and distinct counts, and maximum length."""
    return diagnostics.profile_columns(open_star_schema(spark, location).read)


def quality_sales_quarantine(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write accepted and quarantined sales lines to separate tables, and return each line's rule violations."""
    return quarantine_sales(
        open_star_schema(spark, location).read, Warehouse.at(spark, destination)
    )


def quality_layer_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile totals across silver sales, the fact table and each mart."""
    return reconcile(open_star_schema(spark, location).sharing("fct_sales").read)
