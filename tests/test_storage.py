"""Tests for table storage, catalog publishing and scratch space."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import with_task_failure, get_file_mtimes
from tillhouse.errors import (
    SPARK_ERRORS,
    CatalogConflictError,
    ConcurrentWriteError,
    MissingSettingError,
    MissingTableError,
)
from tillhouse.sources.catalog import publish
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.tables import Partitioning
from tillhouse.sources.warehouse import Warehouse

ID_RANGE_PARTITIONING = Partitioning("tens", "id DIV 10")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replacing_table_preserves_reader_snapshot(spark, warehouse):
    snapshot = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", snapshot.selectExpr("id + 10 AS id"))
    assert ids(snapshot) == [0, 1, 2]
    assert ids(warehouse.read("numbers")) == [10, 11, 12]


def test_failed_write_preserves_previous_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(SPARK_ERRORS):
        warehouse.replace("numbers", with_task_failure(spark.range(5)))
    assert ids(warehouse.read("numbers")) == [0, 1, 2]


def test_write_from_stale_version_raises_concurrent_write_error(spark, warehouse):
    table = warehouse.table("numbers")
    base_version = table.version_or_empty(spark.range(1).schema)
    table.append(spark.range(1), base_version)
    with pytest.raises(ConcurrentWriteError):
        table.append(spark.range(5, 6), base_version)
    assert ids(table.read()) == [0]


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, warehouse
):
    warehouse.table("numbers", ID_RANGE_PARTITIONING).replace(spark.range(0, 30, 5))
    mtimes_before = get_file_mtimes(warehouse.path)
    table = warehouse.table("numbers")
    assert ids(
        table.replace_partitions(spark.range(11, 13), ["1", "2"], table.version())
    ) == [0, 5, 11, 12]
    assert mtimes_before.items() <= get_file_mtimes(warehouse.path).items()
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(spark.range(1), ["1"], table.version())


def test_compaction_writes_single_folder_without_deleting_old_data(spark, warehouse):
    table = warehouse.table("numbers", ID_RANGE_PARTITIONING)
    table.replace(spark.range(9, 11))
    table.append(spark.range(11, 12), table.version())
    assert table.unused_folders(keep_versions=1) == []

    table.compact()
    assert ids(spark.read.parquet(table.location())) == [9, 10, 11]
    unused = table.unused_folders(keep_versions=1)
    assert len(unused) == 2 and all(Path(folder).exists() for folder in unused)


def test_error_messages_identify_missing_table_or_setting(spark, warehouse):
    with pytest.raises(MissingTableError, match="silver/silver_sales"):
        warehouse.read("silver_sales")
    with pytest.raises(MissingSettingError, match="warehouse folder"):
        Warehouse(spark, "")


def test_published_tables_are_readable_by_layer_and_name(spark, warehouse):
    for count in (2, 25, 0):
        warehouse.table("audit_numbers", ID_RANGE_PARTITIONING).replace(
            spark.range(count)
        )
        publish(warehouse, ["audit_numbers"])
        assert ids(spark.table("audit.audit_numbers")) == list(range(count))


def test_table_with_replaced_partitions_is_published_without_rewrite(spark, warehouse):
    table = warehouse.table("audit_patched", ID_RANGE_PARTITIONING)
    table.replace(spark.range(0, 40, 10))
    for new_id, expected in ((11, [0, 11, 30]), (12, [0, 12, 30])):
        table.replace_partitions(
            spark.range(new_id, new_id + 1), ["1", "2"], table.version()
        )
        publish(warehouse, ["audit_patched"])
        assert [
            tuple(row)
            for row in spark.table("audit.audit_patched").orderBy("id").collect()
        ] == [*zip(expected)]


def test_publish_supports_relative_warehouse_path_with_space(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "my warehouse"))
    warehouse.replace("audit_numbers", spark.range(2))
    publish(warehouse, ["audit_numbers"])
    assert ids(spark.table("audit.audit_numbers")) == [0, 1]


def test_publish_does_not_overwrite_table_it_does_not_own(spark, warehouse, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS report")
    spark.range(1).write.saveAsTable(
        "report.report_theirs", path=str(tmp_path / "theirs")
    )
    warehouse.replace("report_theirs", spark.range(2))
    with pytest.raises(CatalogConflictError):
        publish(warehouse, ["report_theirs"])
    assert ids(spark.table("report.report_theirs")) == [0]


def test_temporary_warehouse_cannot_overwrite_persistent_table_in_shared_catalog(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.catalog._is_shared", lambda _: True)
    temp_warehouse = Warehouse.temporary(spark)
    for count, current_warehouse in enumerate(
        [temp_warehouse, warehouse, warehouse], start=1
    ):
        current_warehouse.replace("audit_shared", spark.range(count))
        publish(current_warehouse, ["audit_shared"])
    with pytest.raises(CatalogConflictError):
        publish(temp_warehouse, ["audit_shared"])
    assert spark.table("audit.audit_shared").count() == 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "numbers")
