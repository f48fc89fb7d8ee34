"""Allowlist of tables for ad-hoc SQL, and schema descriptions for query authors."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame

from tillhouse.errors import MissingTableError
from tillhouse.operators.frames import create_local_dataframe
from tillhouse.sources.warehouse import Warehouse

APPROVED_SCHEMA = "gold"

# All gold tables except the two that contain PII: dim_customer and mart_customer_360.
APPROVED_TABLES = (
    "dim_date",
    "dim_product",
    "dim_region",
    "fct_sales",
    "mart_product_performance",
    "mart_region_performance",
    "mart_sales_daily",
    "mart_sales_monthly",
)


def stored_approved_tables(warehouse: Warehouse) -> list[str]:
    """Return the sorted names of existing approved tables. Raise ``MissingTableError`` if there are none."""
    names = [name for name in sorted(APPROVED_TABLES) if warehouse.table(name).exists()]
    if not names:
        raise MissingTableError(
            f"{warehouse.root.path} holds no approved gold table; build the warehouse first"
        )
    return names


class SchemaDescription:
    """Column names and types of the stored approved tables. Reads only schemas, never row data."""

    def __init__(self, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._columns = [
            (
                f"{APPROVED_SCHEMA}.{table}",
                ordinal,
                field.name,
                field.dataType.simpleString(),
            )
            for table in stored_approved_tables(warehouse)
            for ordinal, field in enumerate(warehouse.read(table).schema, start=1)
        ]

    def to_frame(self) -> DataFrame:
        """Return one row per column, with its 1-based position in the table."""
        schema = "table_name string, ordinal int, column_name string, data_type string"
        return create_local_dataframe(self._spark, self._columns, schema)

    def to_text(self) -> str:
        """One line per table, like ``gold.dim_date: date_day date, year int, ...``."""
        return "\n".join(
            f"{table}: "
            + ", ".join(f"{name} {data_type}" for _, _, name, data_type in columns)
            for table, columns in groupby(self._columns, key=lambda column: column[0])
        )

    def to_lines(self) -> DataFrame:
        """Return the lines of :meth:`to_text` as rows, numbered from 1."""
        return create_local_dataframe(
            self._spark,
            enumerate(self.to_text().split("\n"), start=1),
            "position int, line string",
        )
