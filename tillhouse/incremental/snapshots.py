"""Snapshot-based change data capture between source and warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import true_condition_names
from tillhouse.models.core import CUSTOMERS, UNKNOWN_KEY, with_full_name
from tillhouse.models.silver import clean_customers, trim_text
from tillhouse.operators.frames import union_all
from tillhouse.sources.schemas import SALES
from tillhouse.sources.tables import Table


def diff_snapshot(target: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Return the ``old`` and ``new`` value structs and the ``change`` type for each non-null key.

    The type is ``conflict`` if the snapshot has differing rows for the key, otherwise ``insert``, ``delete``,
    ``update`` or null. Uses a single aggregation over both inputs, even with duplicate keys.
    """
    values = F.struct(*(column for column in snapshot.columns if column != key))
    combined = union_all(
        [
            target.select(key, values.alias("old")),
            snapshot.select(key, values.alias("new")),
        ]
    )
    old, new = F.max("old"), F.max("new")
    change = (
        F.when(F.min("new") != new, "conflict")
        .when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
    )
    return (
        combined.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(change.alias("change"), old.alias("old"), new.alias("new"))
    )


def capture_sales_changes(
    silver_sales: DataFrame, source_sales: DataFrame
) -> DataFrame:
    """Return the sales lines that differ between the warehouse and the source, with old and new values."""
    change = F.col("change")
    old = F.col("old")
    new = F.col("new")
    change_flags = {
        name: ~old[name].eqNullSafe(new[name])
        for name in SALES.schema.names
        if name != SALES.key
    }
    return (
        diff_snapshot(silver_sales, trim_text(source_sales, SALES), SALES.key)
        .filter(change.isNotNull())
        .select(
            SALES.key,
            change.alias("change_type"),
            F.when(change == "update", true_condition_names(change_flags)).alias(
                "changed_columns"
            ),
            F.when(
                change != "conflict",
                F.zeroifnull(new["sales"]) - F.zeroifnull(old["sales"]),
            ).alias("sales_delta"),
            old.alias("old_values"),
            F.when(change != "conflict", new).alias("new_values"),
        )
    )


def merge_customer_snapshot(dimension: Table, source_customer: DataFrame) -> DataFrame:
    """Merge a snapshot into the customer dimension, and record each member's ``merge_action``.

    Customers missing from the source are soft-deleted because facts may still reference them.
    Ids with conflicting source rows keep their existing values.
    """
    snapshot = CUSTOMERS.known(with_full_name(clean_customers(source_customer))).select(
        *CUSTOMERS.columns
    )
    change = F.col("change")
    action = (
        F.when(change.isNull() | (F.col(CUSTOMERS.key) == UNKNOWN_KEY), "unchanged")
        .when(change == "insert", "inserted")
        .when(change == "update", "updated")
        .when(change == "delete", "deleted")
        .otherwise("conflict")
    )
    merged = (
        diff_snapshot(dimension.read(), snapshot, CUSTOMERS.key)
        .withColumn(
            "kept",
            F.when(change.isin("insert", "update"), F.col("new")).otherwise(
                F.col("old")
            ),
        )
        .filter(F.isnotnull("kept"))
        .select(CUSTOMERS.key, "kept.*", action.alias("merge_action"))
    )
    return dimension.replace(merged)
