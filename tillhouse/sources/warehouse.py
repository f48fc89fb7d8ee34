"""Read and write warehouse tables by name under ``<root>/<layer>/<table>``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import MissingSettingError
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import ADDED_IN_COLUMN, Partitioning, Table

LAYERS = ("bronze", "silver", "gold", "audit", "report")

BY_ORDER_MONTH = Partitioning(
    "month", "coalesce(CAST(trunc(order_date, 'MM') AS STRING), 'undated')"
)


def layer_of(name: str) -> str:
    """Return the layer given by the table name's prefix, defaulting to gold."""
    prefix = name.partition("_")[0]
    return prefix if prefix in LAYERS else "gold"


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``path``. The sales fact table is partitioned by month by default."""

    spark: SparkSession
    path: str
    fact_partitioning: Partitioning | None = BY_ORDER_MONTH
    is_temporary: bool = False

    def __post_init__(self) -> None:
        if not self.path:
            raise MissingSettingError("The warehouse folder is not set")

    @classmethod
    def temporary(
        cls,
        spark: SparkSession,
        fact_partitioning: Partitioning | None = BY_ORDER_MONTH,
    ) -> Self:
        """Create an empty warehouse that lasts until the application ends."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            fact_partitioning,
            is_temporary=True,
        )

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> Self:
        """Return the warehouse at ``path``, or a temporary warehouse if ``path`` is None."""
        return cls.temporary(spark) if path is None else cls(spark, path)

    @property
    def root(self) -> Folder:
        return Folder(self.spark, self.path)

    def exists(self) -> bool:
        return any(name in LAYERS for name in self.root.children())

    def table_names(self) -> list[str]:
        """List the names of all existing tables, ordered by layer."""
        return [
            name
            for layer in LAYERS
            for name in (self.root / layer).children()
            if self.table(name).exists()
        ]

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Return a handle to table ``name``, which may not exist yet.

        Silver tables hide the bronze row ID, which they keep only as a tiebreaker.
        """
        default_partitioning = self.fact_partitioning if name == "fct_sales" else None
        hidden_columns = ["_row_id"] if layer_of(name) == "silver" else []
        return Table(
            self.root / layer_of(name) / name,
            partitioning or default_partitioning,
            hidden_columns,
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def read_as_parent(self, name: str) -> DataFrame:
        """Read a table, including its hidden columns, as input to downstream models."""
        return self.table(name).read(internal=True).drop(ADDED_IN_COLUMN)

    def replace(self, name: str, rows: DataFrame, **note: object) -> DataFrame:
        """Atomically overwrite table ``name`` with ``rows`` and return the committed data."""
        return self.table(name).replace(rows, **note)
