"""Explicit schemas for all input tables. Schemas are never inferred from data."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.errors import MissingTableError

_TEXT = StringType()
_DATE = DateType()
_MONEY = DecimalType(18, 2)

# Every bronze row has the ID of the load that ingested it and its own row ID.
LOAD_METADATA_COLUMNS = ("_load_id", "_row_id")

_log = logging.getLogger(__name__)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Entity:
    """One of the four source entities, with its key, schema and table name in each layer."""

    name: str
    key: str
    schema: StructType

    @property
    def source(self) -> str:
        return f"source_{self.name}"

    @property
    def bronze(self) -> str:
        return f"bronze_{self.name}"

    @property
    def silver(self) -> str:
        return f"silver_{self.name}"

    @property
    def text_columns(self) -> list[str]:
        return [field.name for field in self.schema if field.dataType == _TEXT]

    def check_columns(self, table: str, source_columns: Iterable[str]) -> None:
        """Check a source ``table`` for schema drift: raise on missing columns and warn about extra ones."""
        actual_columns = {name.lower() for name in source_columns}
        if missing_columns := [
            name for name in self.schema.names if name not in actual_columns
        ]:
            raise MissingTableError(
                f"Table {table} lacks the columns {', '.join(missing_columns)}"
            )
        if extra_columns := sorted(actual_columns.difference(self.schema.names)):
            _log.warning(
                "Table %s has columns that are not declared, so not loaded: %s",
                table,
                ", ".join(extra_columns),
            )


SALES = Entity(
    "sales",
    "row_id",
    _build_schema(
        row_id=LongType(),
        order_id=_TEXT,
        order_date=_DATE,
        customer_id=_TEXT,
        segment=_TEXT,
        region_code=_TEXT,
        product_code=_TEXT,
        quantity=IntegerType(),
        sales=_MONEY,
        discount=DecimalType(5, 2),
        profit=_MONEY,
    ),
)
CUSTOMER = Entity(
    "customer",
    "customer_id",
    _build_schema(
        customer_id=_TEXT,
        first_name=_TEXT,
        last_name=_TEXT,
        birth_date=_DATE,
        marital_status=_TEXT,
        gender=_TEXT,
        email_address=_TEXT,
        annual_income=_MONEY,
        education_level=_TEXT,
        occupation=_TEXT,
        home_owner=_TEXT,
    ),
)
PRODUCT = Entity(
    "product",
    "product_code",
    _build_schema(product_code=_TEXT, product=_TEXT, category=_TEXT, subcategory=_TEXT),
)
REGION = Entity(
    "region",
    "region_code",
    _build_schema(
        region_code=_TEXT,
        city=_TEXT,
        state=_TEXT,
        country=_TEXT,
        country_latitude=DoubleType(),
        country_longitude=DoubleType(),
        region=_TEXT,
        market=_TEXT,
    ),
)
ENTITIES = (SALES, CUSTOMER, PRODUCT, REGION)

INPUT_SCHEMAS: dict[str, StructType] = {
    **{entity.source: entity.schema for entity in ENTITIES},
    **{
        entity.bronze: StructType(
            [
                *entity.schema,
                *_build_schema(**dict.fromkeys(LOAD_METADATA_COLUMNS, _TEXT)),
            ]
        )
        for entity in ENTITIES
    },
    "bronze_loads": _build_schema(load_id=_TEXT, inserted_at=TimestampType()),
    "dashboard_filters": _build_schema(
        filter_id=LongType(),
        start_date=_DATE,
        end_date=_DATE,
        category=_TEXT,
        market=_TEXT,
        segment=_TEXT,
    ),
    "ask_requests": _build_schema(
        request_id=LongType(),
        question=_TEXT,
        proposed_sql=_TEXT,
        assumptions=ArrayType(_TEXT),
        approval=_TEXT,
    ),
}
