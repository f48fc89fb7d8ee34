"""Fact table backfills and repairs that overwrite only the affected month partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, month_range
from tillhouse.models.core import FACT_COLUMNS, PRODUCTS, REGIONS, UNKNOWN_KEY
from tillhouse.operators.frames import null_safe_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

_DIMENSION_KEYS = (PRODUCTS.key, REGIONS.key)


def backfill_months(
    warehouse: Warehouse, rebuilt_fact: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Overwrite the given range of month partitions with the corresponding lines of ``rebuilt_fact``.

    A month in the range with no lines is emptied. Other partitions are not rewritten, even if a line
    has since moved to a different month. Returns the updated fact table.
    """
    months = month_range(first_month, last_month)
    if not months:
        raise ValueError("The last month lies before the first")
    is_in_range = F.col("order_date").between(
        date_literal(months[0]), F.last_day(date_literal(months[-1]))
    )
    table = warehouse.table("fct_sales")
    partitions = [month.isoformat() for month in months]
    return table.replace_partitions(
        rebuilt_fact.filter(is_in_range).select(*FACT_COLUMNS),
        partitions,
        table.version(),
    )


def repair_unknown_codes(warehouse: Warehouse, rebuilt_fact: DataFrame) -> DataFrame:
    """Replace unknown-member keys in the fact table with the codes now resolved in ``rebuilt_fact``.

    Reads only the ids and codes of ``rebuilt_fact`` and never changes a known code. Returns the old
    and new codes of each repaired line.
    """
    table = warehouse.table("fct_sales")
    base_version = table.version()
    repairs = materialize(
        _find_repairs(table.read(version=base_version), rebuilt_fact), "repairs"
    )
    if months := base_version.rows_by_partition(repairs):
        # A backfill can leave the same row_id in two partitions, so the join key includes order_date.
        joined = null_safe_join(
            table.read(months, base_version),
            repairs.drop("revenue"),
            ["row_id", "order_date"],
            "left",
        )
        repaired = joined.withColumns(
            {key: F.coalesce(f"new_{key}", key) for key in _DIMENSION_KEYS}
        )
        table.replace_partitions(repaired.select(*FACT_COLUMNS), months, base_version)
    return repairs.drop("order_date")


def _find_repairs(stored_fact: DataFrame, rebuilt_fact: DataFrame) -> DataFrame:
    unmatched = stored_fact.filter(
        (F.col(PRODUCTS.key) == UNKNOWN_KEY) | (F.col(REGIONS.key) == UNKNOWN_KEY)
    )
    rebuilt_codes = rebuilt_fact.select(
        "row_id", F.struct(*_DIMENSION_KEYS).alias("fresh")
    )
    code_columns = []
    for key in _DIMENSION_KEYS:
        new_code = F.when(F.col(key) == UNKNOWN_KEY, F.col("fresh")[key]).otherwise(
            F.col(key)
        )
        code_columns += [F.col(key).alias(f"old_{key}"), new_code.alias(f"new_{key}")]
    old_codes, new_codes = (
        F.array(*(f"{prefix}_{key}" for key in _DIMENSION_KEYS))
        for prefix in ("old", "new")
    )
    return (
        null_safe_join(unmatched, rebuilt_codes, ["row_id"])
        .select("row_id", "order_date", *code_columns, "revenue")
        .filter(old_codes != new_codes)
    )
