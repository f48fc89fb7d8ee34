"""Register warehouse tables in the Spark catalog so that SQL can query them as ``<layer>.<name>``."""

from __future__ import annotations

import threading
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.catalog import Table as CatalogEntry
from pyspark.sql.types import StructType

from tillhouse.errors import CatalogConflictError
from tillhouse.operators.frames import run_concurrently
from tillhouse.sources.warehouse import Warehouse, layer_of

# The table comment identifies the owner of a catalog entry.
_TABLE_COMMENT_PREFIX = "Tillhouse table"
_TEMPORARY_TABLE_COMMENT = f"{_TABLE_COMMENT_PREFIX} of a temporary warehouse"

_PUBLISH_LOCK = threading.Lock()


def publish(warehouse: Warehouse, table_names: Collection[str]) -> None:
    """Register the current version of each given table in the catalog. Call again after each build.

    The entries are external tables, so replacing one never modifies data files. Entries not created by
    Tillhouse, or owned by another persistent warehouse in a shared metastore, are not replaced.
    """
    spark = warehouse.spark
    with _PUBLISH_LOCK:
        for layer in set(map(layer_of, table_names)):
            layer_path = (warehouse.root / layer).qualified_path()
            # In a shared metastore the database would outlive a temporary directory.
            location_clause = (
                ""
                if warehouse.is_temporary and _is_shared(spark)
                else "LOCATION {folder}"
            )
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} {location_clause}",
                folder=layer_path,
            )
        run_concurrently(
            spark, lambda name: _publish_table(warehouse, name), table_names
        )


def _publish_table(warehouse: Warehouse, name: str) -> None:
    spark = warehouse.spark
    table = warehouse.table(name)
    qualified_name = f"{layer_of(name)}.{name}"
    location = table.location()
    comment = _build_table_comment(warehouse)
    schema = StructType(
        [
            field
            for field in table.version().schema.toNullable()
            if field.name not in table.hidden
        ]
    )
    if spark.catalog.tableExists(qualified_name):
        entry = spark.catalog.getTable(qualified_name)
        if not _can_replace(entry, warehouse):
            raise CatalogConflictError(
                f"{qualified_name} is taken in the catalog: {entry.description or entry.tableType}"
            )
        if spark.table(qualified_name).schema.simpleString() == schema.simpleString():
            # Update the location in place so that readers never see a missing table.
            spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {{location}}",
                location=location,
            )
            spark.sql(
                f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ('comment' = {{comment}})",
                comment=comment,
            )
            spark.catalog.refreshTable(qualified_name)
            return
        spark.sql(f"DROP TABLE {qualified_name}")
    spark.catalog.createTable(
        qualified_name, location, "parquet", schema, comment, recursiveFileLookup="true"
    )


def _can_replace(entry: CatalogEntry, warehouse: Warehouse) -> bool:
    if entry.tableType != "EXTERNAL" or not (entry.description or "").startswith(
        _TABLE_COMMENT_PREFIX
    ):
        return False
    return not _is_shared(warehouse.spark) or entry.description in (
        _build_table_comment(warehouse),
        _TEMPORARY_TABLE_COMMENT,
    )


def _is_shared(spark: SparkSession) -> bool:
    """Return whether the catalog is shared with other applications."""
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"


def _build_table_comment(warehouse: Warehouse) -> str:
    return (
        _TEMPORARY_TABLE_COMMENT
        if warehouse.is_temporary
        else f"{_TABLE_COMMENT_PREFIX} of {warehouse.root.path}"
    )
