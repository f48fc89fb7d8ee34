"""Quarantine invalid sales lines so that a few bad records do not have to fail a build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import true_condition_names
from tillhouse.models.core import (
    CUSTOMERS,
    DIMENSIONS,
    PRODUCTS,
    REGIONS,
    Dimension,
    select_distinct_keys,
)
from tillhouse.models.lineage import TableReader
from tillhouse.operators.frames import run_concurrently, union_all
from tillhouse.operators.lookup import lookup
from tillhouse.quality.rules import (
    INVALID_VALUE_CONDITIONS,
    REQUIRED_SALES_COLUMNS,
    SEGMENTS,
)
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

ACCEPTED_TABLE = "silver_sales_accepted"
QUARANTINE_TABLE = "silver_sales_quarantine"


def add_rule_violations(read: TableReader) -> DataFrame:
    """Return ``silver_sales`` with ``errors`` and ``warnings`` columns listing the rules each line violates."""
    df = sales_df = read("silver_sales")
    for dimension in DIMENSIONS:
        keys_df = select_distinct_keys(
            read(dimension.entity.silver), dimension
        ).withColumn(f"_in_{dimension.name}", F.lit(True))
        df = lookup(df, keys_df, [dimension.key], skewed_like=sales_df)
    errors = {
        **{f"null_{column}": F.isnull(column) for column in REQUIRED_SALES_COLUMNS},
        "unknown_customer": _is_orphan(CUSTOMERS),
        "bad_segment": ~F.col("segment").isin(*SEGMENTS),
        **{
            name: F.expr(condition)
            for name, condition in INVALID_VALUE_CONDITIONS.items()
        },
    }
    warnings = {
        "unknown_product": _is_orphan(PRODUCTS),
        "unknown_region": _is_orphan(REGIONS),
    }
    return df.select(
        *sales_df.columns,
        true_condition_names(errors).alias("errors"),
        true_condition_names(warnings).alias("warnings"),
    )


def quarantine_sales(read: TableReader, warehouse: Warehouse) -> DataFrame:
    """Overwrite the accepted and quarantine tables, and return the validation result for each written line."""
    validated_df = materialize(add_rule_violations(read), "findings")
    output_dfs = {
        ACCEPTED_TABLE: validated_df.filter("errors IS NULL").drop("errors"),
        QUARANTINE_TABLE: validated_df.filter("errors IS NOT NULL"),
    }
    written_dfs = run_concurrently(
        warehouse.spark,
        lambda name: warehouse.replace(name, output_dfs[name]),
        output_dfs,
    )
    return union_all(written_dfs).select(
        "row_id", "errors", "warnings", F.isnotnull("errors").alias("quarantined")
    )


def _is_orphan(dimension: Dimension) -> Column:
    return F.isnotnull(dimension.key) & F.isnull(f"_in_{dimension.name}")
