"""Load and build the warehouse at ``destination`` from the tables at ``location``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models.star import make_bronze_reader
from tillhouse.plans.build import MODEL_LAYERS, build_warehouse, refresh_warehouse
from tillhouse.plans.report import BuildReport
from tillhouse.sources.catalog import publish
from tillhouse.sources.ingest import bronze_summary, ingest
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.warehouse import Warehouse

_OUTCOME_COLUMNS = (
    "table_name",
    "layer",
    "status",
    "row_count",
    "failed_checks",
    "warned_checks",
)


def ingest_bronze_replace(
    spark: SparkSession,
    location: str,
    destination: str | None = None,
    num_loads: int = 2,
) -> DataFrame:
    """Load the source tables into bronze ``num_loads`` times and return a summary showing only the last load remains."""
    warehouse = Warehouse.at(spark, destination)
    for _ in range(num_loads):
        ingest(InputFolder(spark, location), warehouse)
    return bronze_summary(warehouse)


def warehouse_daily_refresh(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Refresh from source tables to validated marts, publish to the SQL catalog, and report on all eighteen tables."""
    report = refresh_warehouse(
        InputFolder(spark, location), Warehouse.at(spark, destination)
    )
    publish(report.warehouse, report.stored_tables)
    return report.to_frame().select(*_OUTCOME_COLUMNS, "revenue")


def warehouse_build_gated(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Build all models from bronze tables, skipping those downstream of a model that failed its checks."""
    return _get_model_outcomes(
        build_warehouse(
            make_bronze_reader(spark, location), Warehouse.at(spark, destination)
        )
    )


def warehouse_build_by_layer(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Build silver and then gold in separate runs, so that failures in silver do not block gold."""
    warehouse = Warehouse.at(spark, destination)
    read_bronze = make_bronze_reader(spark, location)
    silver_report, gold_report = (
        build_warehouse(read_bronze, warehouse, [layer]) for layer in MODEL_LAYERS
    )
    return _get_model_outcomes(
        BuildReport(warehouse, silver_report.tables | gold_report.tables)
    )


def _get_model_outcomes(report: BuildReport) -> DataFrame:
    return (
        report.to_frame()
        .select(*_OUTCOME_COLUMNS)
        .withColumnRenamed("table_name", "model")
    )
