"""Read input tables from Parquet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingSettingError, MissingTableError
from tillhouse.sources.schemas import INPUT_SCHEMAS, Entity


class InputFolder:
    """A read-only input directory with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, path: str):
        if not path:
            raise MissingSettingError("The input folder is not set")
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read the table ``name`` with its declared schema."""
        try:
            return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                self._path_of(name)
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise MissingTableError(
                    f"Table {name} is missing from {self.path}"
                ) from error
            raise

    def snapshot(self, entity: Entity) -> DataFrame:
        """Read a source table for ingestion. Raise if a declared column is missing, as it would read as all nulls."""
        df = self.read(entity.source)
        entity.check_columns(
            entity.source, self.spark.read.parquet(self._path_of(entity.source)).columns
        )
        return df

    def _path_of(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
