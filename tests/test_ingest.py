"""Tests for ingesting source data into bronze from files and from a database."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, index_by_key, make_sale
from tillhouse.plans.jobs import ingest_bronze_replace
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.schemas import SALES, LOAD_METADATA_COLUMNS


def max_partition_share(df):
    partition_sizes = index_by_key(
        df.groupBy(F.spark_partition_id().alias("reader")).count(), "reader", "count"
    ).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_second_load_overwrites_first_and_preserves_source_values(
    spark, shop, warehouse
):
    rows = [
        make_sale(1),
        make_sale(1),
        make_sale(1, order_id=" O1"),
        make_sale(None, order_id=""),
        make_sale(None, order_id=None),
    ]
    input_dir = shop(source_sales=rows, source_region=[])
    summary = index_by_key(
        ingest_bronze_replace(spark, input_dir, warehouse.path), "table_name"
    )

    assert summary["bronze_sales"][1:4] == (5, 4, 1)
    assert summary["bronze_region"][1:] == (0, 0, 0, None)
    assert summary["bronze_sales"].load_id == summary["bronze_customer"].load_id
    assert (
        summary["bronze_sales"].load_id
        > warehouse.table("bronze_sales").version(1).note["load_id"]
    )
    assert_same_rows(
        warehouse.read("bronze_sales").drop(*LOAD_METADATA_COLUMNS),
        InputFolder(spark, input_dir).read("source_sales"),
    )


def test_new_source_column_is_logged_and_dropped(spark, shop, caplog):
    input_dir = shop(source_sales=[make_sale(1)])
    path = f"{input_dir}/source_sales.parquet"
    pq.write_table(pq.read_table(path).append_column("coupon", [["SPRING"]]), path)
    assert InputFolder(spark, input_dir).snapshot(SALES).schema == SALES.schema
    assert "not loaded: coupon" in caplog.text
