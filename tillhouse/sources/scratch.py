"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingSettingError
from tillhouse.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return (
        Folder(spark, _get_scratch_root(spark))
        .create_temporary(f"tillhouse-{label}")
        .path
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage and giving Spark size statistics."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise MissingSettingError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
