"""Load auditing and rollback of incomplete loads. The ``loads`` argument lists the completed loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_date
from tillhouse.operators.calendar import build_date_spine
from tillhouse.operators.frames import run_concurrently, union_all
from tillhouse.operators.lookup import lookup
from tillhouse.sources.schemas import ENTITIES, LOAD_METADATA_COLUMNS, Entity
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

# A row is late if it is loaded more than this many days after its order date.
ON_TIME_DAYS = 1


def filter_completed_loads(bronze: DataFrame, loads: DataFrame) -> DataFrame:
    """Return the rows from completed loads, each with its load's ``inserted_at``."""
    return lookup(
        bronze,
        loads.select(F.col("load_id").alias("_load_id"), "inserted_at"),
        ["_load_id"],
        "inner",
    )


def freshness_audit(bronze_sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Report load, row and late-row counts and data staleness for each day from the first load to the last."""
    load_day = utc_date("inserted_at").alias("load_day")
    completed_loads = loads.select(load_day, "load_id")
    # Rows with identical load metadata are duplicates, so they also share an order date.
    sales = filter_completed_loads(
        bronze_sales.select(*LOAD_METADATA_COLUMNS, "order_date").distinct(), loads
    )
    daily_stats = (
        union_all(
            [
                build_date_spine(completed_loads, "load_day"),
                completed_loads,
                sales.select(load_day, "_row_id", "order_date"),
            ]
        )
        .groupBy("load_day")
        .agg(
            F.count("load_id").alias("load_count"),
            F.count("_row_id").alias("sales_rows"),
            F.count_if(F.datediff("load_day", "order_date") > ON_TIME_DAYS).alias(
                "late_rows"
            ),
            F.max("order_date").alias("newest_order_date"),
        )
    )
    # The unpartitioned window is safe: there is only one row per day.
    daily_stats = daily_stats.withColumn(
        "newest_order_date", F.max("newest_order_date").over(Window.orderBy("load_day"))
    )
    return daily_stats.withColumn(
        "staleness_days", F.datediff("load_day", "newest_order_date")
    )


def quarantine_table_name(entity: Entity) -> str:
    """Return the name of the quarantine table for rows removed from the entity's bronze table."""
    return f"{entity.bronze}_unfinished"


def roll_back_incomplete_loads(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Move rows of incomplete loads from bronze to quarantine tables, and return the affected keys.

    A key is ``reverted`` to its last completed load, or ``removed`` if it has none. Do not run this
    while a load is in progress: it is not in ``loads`` yet and would also be rolled back.
    """
    completed_ids = loads.select(F.col("load_id").alias("_load_id"))

    def roll_back(entity: Entity) -> DataFrame:
        return _changed_keys(
            entity, *_quarantine_incomplete_loads(warehouse, entity, completed_ids)
        )

    return union_all(run_concurrently(warehouse.spark, roll_back, ENTITIES))


def _quarantine_incomplete_loads(
    warehouse: Warehouse, entity: Entity, completed_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Quarantine rows from incomplete loads, and return the retained and removed rows."""
    bronze = warehouse.table(entity.bronze)
    quarantine = warehouse.table(quarantine_table_name(entity))
    version = bronze.version()
    df = bronze.read(version=version)
    retained, removed = (
        lookup(df, completed_ids, ["_load_id"], how).select(*df.columns)
        for how in ("semi", "anti")
    )
    removed = materialize(removed, "unfinished")
    if removed.isEmpty():
        return df, removed

    # Write the quarantine table first and record the bronze version, so a rerun neither loses nor duplicates rows.
    quarantine_version = quarantine.version_or_empty(df.schema)
    if quarantine_version.note.get("bronze_version") != version.number:
        quarantine.append(removed, quarantine_version, bronze_version=version.number)
    return bronze.replace(retained, **version.note), removed


def _changed_keys(entity: Entity, retained: DataFrame, removed: DataFrame) -> DataFrame:
    # Wrap the key in a struct to make the join null-safe.
    key = F.struct(F.col(entity.key).alias("value")).alias("key")
    dropped = removed.groupBy(key).agg(F.max("_load_id").alias("dropped_load_id"))
    remaining = lookup(
        retained.select(key, "_load_id"), dropped.select("key"), ["key"], "semi"
    )
    has_no_completed_load = F.isnull("restored_load_id")
    return (
        union_all([dropped, remaining])
        .groupBy("key")
        .agg(
            F.max("dropped_load_id").alias("dropped_load_id"),
            F.max("_load_id").alias("restored_load_id"),
        )
        .filter(
            has_no_completed_load
            | (F.col("restored_load_id") < F.col("dropped_load_id"))
        )
        .select(
            F.lit(entity.bronze).alias("table_name"),
            F.col("key.value").cast("string").alias("key_value"),
            "dropped_load_id",
            "restored_load_id",
            F.when(has_no_completed_load, "removed")
            .otherwise("reverted")
            .alias("outcome"),
        )
    )
