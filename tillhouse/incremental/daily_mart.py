"""Incremental refresh of the daily mart, recomputing only the affected dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.merge import by_id_block, merge_latest, rows_with_keys
from tillhouse.models.core import to_fact_lines
from tillhouse.models.marts import mart_sales_daily
from tillhouse.models.silver import clean_sales
from tillhouse.sources.warehouse import Warehouse

LINES_TABLE = "silver_sales_live"
MART_TABLE = "mart_sales_daily_live"


def refresh_daily_mart(warehouse: Warehouse, bronze_increment: DataFrame) -> DataFrame:
    """Upsert the increment into the lines table, then recompute the mart for its lines' old and new dates.

    Recomputed dates are flagged ``refreshed``, even if no value changed. The mart records the lines table
    version it was built from, so if a run fails between the two writes, the next run catches up.
    """
    lines_table = warehouse.table(LINES_TABLE, by_id_block())
    mart_table = warehouse.table(MART_TABLE)
    merge_latest(lines_table, clean_sales(bronze_increment), "row_id")
    lines_version = lines_table.version()

    if mart_table.exists():
        mart_version = mart_table.version()
        changed_lines = lines_table.changes(
            mart_version.note["lines_version"], lines_version
        )
        increment_lines = rows_with_keys(
            lines_table, bronze_increment.select("row_id"), lines_version
        )
        is_affected = _order_date_in(
            changed_lines.select("order_date")
            .union(increment_lines.select("order_date"))
            .distinct()
        )
        lines = to_fact_lines(
            lines_table.read(
                version=lines_version, only=lambda df: df.filter(is_affected)
            )
        )
        unaffected_days = mart_table.read(version=mart_version).filter(
            ~is_affected.eqNullSafe(True)
        )
        mart = _with_refreshed_flag(mart_sales_daily(lines), True).unionByName(
            _with_refreshed_flag(unaffected_days, False)
        )
    else:
        mart = _with_refreshed_flag(
            mart_sales_daily(to_fact_lines(lines_table.read(version=lines_version))),
            True,
        )
    return mart_table.replace(mart, lines_version=lines_version.number)


def _order_date_in(order_dates: DataFrame) -> Column:
    """Build a literal IN predicate for Parquet pushdown. Collects at most one value per calendar day."""
    dates = [
        row[0]
        for row in order_dates.select(F.col("order_date").cast("string")).collect()
    ]
    date_literals = ", ".join(f"DATE '{day}'" for day in dates if day) or "NULL"
    return F.expr(f"order_date IN ({date_literals})") | (
        F.isnull("order_date") & F.lit(None in dates)
    )


def _with_refreshed_flag(df: DataFrame, refreshed: bool) -> DataFrame:
    return df.withColumn("refreshed", F.lit(refreshed))
