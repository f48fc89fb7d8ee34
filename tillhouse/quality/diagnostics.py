"""Diagnostic reports that identify the rows and values causing check failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tillhouse.functions import measures as M
from tillhouse.functions.text import is_code, trimmed
from tillhouse.models.core import DIMENSIONS, UNKNOWN_KEY, to_fact_lines
from tillhouse.models.lineage import TableReader
from tillhouse.models.silver import CUSTOMER_CODES, get_latest_records, trim_text
from tillhouse.operators.frames import create_local_dataframe, union_all
from tillhouse.quality.rules import HAS_INVALID_VALUE, ORPHAN_SEVERITY, SEGMENTS
from tillhouse.sources.schemas import CUSTOMER, ENTITIES, SALES, Entity


def find_invalid_sales(silver_sales_df: DataFrame) -> DataFrame:
    """Return sales lines with an invalid quantity, amount or discount."""
    return silver_sales_df.filter(HAS_INVALID_VALUE)


def find_invalid_keys(read: TableReader) -> DataFrame:
    """Return bronze keys that are ``missing``, ``reserved`` for the unknown member, or in ``collision`` after trimming."""
    raw_keys_df = union_all(
        read(entity.bronze).select(
            _table_name_column(entity), F.col(entity.key).alias("spelling"), "_load_id"
        )
        for entity in (dimension.entity for dimension in DIMENSIONS)
    )
    key_variants_df = raw_keys_df.groupBy("table_name", "spelling").agg(
        F.count("*").alias("bronze_rows"), F.max("_load_id").alias("latest_load_id")
    )
    problem = (
        F.when(F.isnull("key_value"), "missing")
        .when(F.col("key_value") == UNKNOWN_KEY, "reserved")
        .when(F.count("*") > 1, "collision")
    )
    return (
        key_variants_df.withColumn("key_value", trimmed("spelling"))
        .groupBy("table_name", "key_value")
        .agg(
            problem.alias("problem"),
            F.count("*").alias("spellings"),
            F.sum("bronze_rows").alias("bronze_rows"),
            F.max("latest_load_id").alias("latest_load_id"),
        )
        .filter(F.isnotnull("problem"))
    )


def find_orphan_keys(read: TableReader) -> DataFrame:
    """Return sales foreign keys with no matching silver record, with the affected line count and revenue.

    Sales are aggregated by key first, so the join has one row per key regardless of skew.
    """
    severity = F.coalesce(
        *(
            F.when(F.col("column_name") == key, level)
            for key, level in ORPHAN_SEVERITY.items()
        )
    )
    sales_keys_df = (
        to_fact_lines(read(SALES.silver))
        .unpivot(
            ["order_date", "revenue"], list(ORPHAN_SEVERITY), "column_name", "key_value"
        )
        .filter(F.isnotnull("key_value"))
        .groupBy("column_name", "key_value")
        .agg(
            severity.alias("severity"),
            M.line_count(),
            M.revenue(),
            M.first_order_date(),
            M.last_order_date(),
        )
    )
    dimension_keys_df = union_all(
        read(dim.entity.silver).select(
            F.lit(dim.key).alias("column_name"), F.col(dim.key).alias("key_value")
        )
        for dim in DIMENSIONS
    )
    return sales_keys_df.join(
        dimension_keys_df, ["column_name", "key_value"], "left_anti"
    )


def find_unaccepted_values(read: TableReader) -> DataFrame:
    """Return values not in the accepted lists, including codes that decode to null."""

    def select_unaccepted(entity: Entity, rules: dict[str, Column]) -> DataFrame:
        latest_df = trim_text(get_latest_records(read(entity.bronze), entity), entity)
        columns = (
            F.when(~is_accepted, F.col(name)).alias(name)
            for name, is_accepted in rules.items()
        )
        return latest_df.select(_table_name_column(entity), *columns).unpivot(
            "table_name", list(rules), "column_name", "value"
        )

    segments_df = select_unaccepted(
        SALES, {"segment": F.col("segment").isin(*SEGMENTS)}
    )
    codes_df = select_unaccepted(
        CUSTOMER,
        {name: is_code(name, *codes) for name, codes in CUSTOMER_CODES.items()},
    )
    return (
        segments_df.unionByName(codes_df)
        .filter(F.isnotnull("value"))
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def profile_columns(read: TableReader) -> DataFrame:
    """Profile each raw bronze column: null, blank, padded and exact distinct counts, and maximum length.

    Rows are aggregated by value first, so trimming and length are computed only once per distinct value.
    """
    unpivoted_df = union_all(
        _unpivot_columns(read(entity.bronze), entity) for entity in ENTITIES
    )
    counts_df = unpivoted_df.groupBy("table_name", "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    # Zero-count placeholder rows keep the columns of empty tables in the profile.
    metadata_df = create_local_dataframe(
        unpivoted_df.sparkSession,
        [
            (entity.bronze, name, name in entity.text_columns, 0)
            for entity in ENTITIES
            for name in entity.schema.names
        ],
        "table_name string, column_name string, is_text boolean, rows bigint",
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    is_text = F.bool_or("is_text")
    return (
        union_all([counts_df.withColumn("trimmed", trimmed("value")), metadata_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(F.isnull("value")).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.when(
                is_text, count_rows_where(F.isnotnull("value") & F.isnull("trimmed"))
            ).alias("blank_count"),
            F.when(is_text, count_rows_where(F.col("trimmed") != F.col("value"))).alias(
                "padded_count"
            ),
            F.when(is_text, F.max(F.length("value"))).alias("max_length"),
        )
    )


def _unpivot_columns(bronze_df: DataFrame, entity: Entity) -> DataFrame:
    def cast_to_string(field: StructField) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so these equal values cast to the same string.
        value = (
            F.col(field.name) + 0.0
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        return value.cast("string").alias(field.name)

    strings_df = bronze_df.select(
        _table_name_column(entity), *map(cast_to_string, entity.schema)
    )
    return strings_df.unpivot("table_name", entity.schema.names, "column_name", "value")


def _table_name_column(entity: Entity) -> Column:
    return F.lit(entity.bronze).alias("table_name")
