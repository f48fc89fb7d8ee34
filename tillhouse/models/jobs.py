"""Jobs that each build one model from the bronze tables at ``location``.

Gold jobs overwrite their table in the warehouse at ``destination`` and return the written table.
To build all models with their data quality checks, see :mod:`tillhouse.plans`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import marts
from tillhouse.models.star import derive_star_schema
from tillhouse.sources.warehouse import Warehouse


def silver_customer(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each customer record, trimmed and decoded."""
    return _derive_silver_table(spark, location, "silver_customer")


def silver_product(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each product record, trimmed."""
    return _derive_silver_table(spark, location, "silver_product")


def silver_region(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each region record, trimmed."""
    return _derive_silver_table(spark, location, "silver_region")


def silver_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest version of each sales line, trimmed, with month, year, cost and margin."""
    return _derive_silver_table(spark, location, "silver_sales")


def dim_customer(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write the customer dimension."""
    return _write_gold_table(spark, location, destination, "dim_customer")


def dim_product(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write the product dimension."""
    return _write_gold_table(spark, location, destination, "dim_product")


def dim_region(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write the region dimension."""
    return _write_gold_table(spark, location, destination, "dim_region")


def dim_date(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write the date dimension, from the first order date to the last."""
    return _write_gold_table(spark, location, destination, "dim_date")


def fct_sales(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write the sales fact table, partitioned by month, with unmatched keys mapped to the unknown members."""
    return _write_gold_table(spark, location, destination, "fct_sales")


def mart_sales_daily(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write daily order and customer counts, sales totals, margin and discount."""
    mart = marts.mart_sales_daily(
        derive_star_schema(spark, location).lines(), one_pass=True
    )
    return Warehouse.at(spark, destination).replace("mart_sales_daily", mart)


def mart_sales_monthly(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write monthly sales metrics, with revenue and profit growth."""
    mart = marts.mart_sales_monthly(
        derive_star_schema(spark, location).lines(), one_pass=True
    )
    return Warehouse.at(spark, destination).replace("mart_sales_monthly", mart)


def mart_customer_360(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write attributes and lifetime metrics per customer."""
    star = derive_star_schema(spark, location)
    mart = marts.mart_customer_360(
        star.read("fct_sales"), star.read("dim_customer"), one_pass=True
    )
    return Warehouse.at(spark, destination).replace("mart_customer_360", mart)


def mart_product_performance(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write lifetime metrics per product."""
    star = derive_star_schema(spark, location)
    mart = marts.mart_product_performance(
        star.lines("product_code"), star.read("dim_product"), one_pass=True
    )
    return Warehouse.at(spark, destination).replace("mart_product_performance", mart)


def mart_region_performance(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write lifetime metrics per region code."""
    star = derive_star_schema(spark, location)
    mart = marts.mart_region_performance(
        star.read("fct_sales"), star.read("dim_region"), one_pass=True
    )
    return Warehouse.at(spark, destination).replace("mart_region_performance", mart)


def _derive_silver_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return derive_star_schema(spark, location).read(name).drop("_row_id")


def _write_gold_table(
    spark: SparkSession, location: str, destination: str | None, name: str
) -> DataFrame:
    return Warehouse.at(spark, destination).replace(
        name, derive_star_schema(spark, location).read(name)
    )
