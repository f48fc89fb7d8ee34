"""Silver layer: bronze rows deduplicated to the latest version per key, then cleaned and decoded.

Deduplication uses the raw key, so ``' C1'`` and ``'C1'`` are both kept and the ``unique`` check can
report the collision. Customers, products and regions keep ``_row_id``, so that their dimensions can
break ties between such rows from the same load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import rounded_ratio
from tillhouse.functions.text import decode_code, trimmed
from tillhouse.operators.latest import get_latest_per_key, split_by_key_conflict
from tillhouse.sources.schemas import (
    CUSTOMER,
    PRODUCT,
    REGION,
    SALES,
    LOAD_METADATA_COLUMNS,
    Entity,
)

# Columns used to order the versions of a cleaned row.
VERSION_COLUMNS = ("load_id", "_row_id")

# Decoded values for the single-letter codes in customer records.
CUSTOMER_CODES = {
    "marital_status": {"M": "Married", "S": "Single"},
    "gender": {"M": "Male", "F": "Female"},
    "home_owner": {"Y": True, "N": False},
}


def trim_text(df: DataFrame, entity: Entity) -> DataFrame:
    """Trim every text column of a source or bronze table, leaving load metadata columns unchanged."""
    return df.withColumns({column: trimmed(column) for column in entity.text_columns})


def get_latest_records(bronze: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest bronze record for each key, without cleaning it."""
    return get_latest_per_key(bronze, [entity.key], LOAD_METADATA_COLUMNS)


def clean_customers(df: DataFrame) -> DataFrame:
    """Trim text columns, lower-case email addresses and decode coded columns. Unknown codes become null."""
    decoded_columns = {
        column: decode_code(column, codes) for column, codes in CUSTOMER_CODES.items()
    }
    return (
        trim_text(df, CUSTOMER)
        .withColumns({"email_address": F.lower("email_address"), **decoded_columns})
        .withColumnsRenamed({"home_owner": "is_home_owner", "_load_id": "load_id"})
    )


def clean_products(df: DataFrame) -> DataFrame:
    """Trim text columns and apply the silver column names."""
    return trim_text(df, PRODUCT).withColumnsRenamed(
        {"product": "product_name", "_load_id": "load_id"}
    )


def clean_regions(df: DataFrame) -> DataFrame:
    """Trim text columns and apply the silver column names."""
    return trim_text(df, REGION).withColumnRenamed("_load_id", "load_id")


def clean_sales(bronze: DataFrame) -> DataFrame:
    """Trim text columns and derive month, year, cost and margin. Invalid values are left for data quality checks."""
    return trim_text(bronze, SALES).select(
        "row_id",
        "order_id",
        "order_date",
        month_start("order_date").alias("order_month"),
        F.year("order_date").alias("order_year"),
        "customer_id",
        "segment",
        "region_code",
        "product_code",
        "quantity",
        "sales",
        "discount",
        "profit",
        (F.col("sales") - F.col("profit")).alias("estimated_cost"),
        rounded_ratio("profit", "sales", 4).alias("profit_margin"),
        F.col("_load_id").alias("load_id"),
        "_row_id",
    )


def silver_customer(bronze: DataFrame) -> DataFrame:
    """Return the latest version of each customer record, cleaned."""
    return clean_customers(get_latest_records(bronze, CUSTOMER))


def silver_product(bronze: DataFrame) -> DataFrame:
    """Return the latest version of each product record, cleaned."""
    return clean_products(get_latest_records(bronze, PRODUCT))


def silver_region(bronze: DataFrame) -> DataFrame:
    """Return the latest version of each region record, cleaned."""
    return clean_regions(get_latest_records(bronze, REGION))


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Return the latest version of each sales line, cleaned."""
    return clean_sales(get_latest_records(bronze, SALES)).drop("_row_id")


def silver_sales_to_store(bronze: DataFrame) -> DataFrame:
    """Return the same rows as :func:`silver_sales`, counting keys first to sort only rows with duplicate keys."""
    duplicates_df, unique_df = split_by_key_conflict(bronze, [], SALES.key)
    return silver_sales(duplicates_df).unionByName(
        clean_sales(unique_df).drop("_row_id")
    )
