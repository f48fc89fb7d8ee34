"""A common interface for reading models, whether stored in a warehouse or derived from bronze on demand."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal
from tillhouse.functions.text import trimmed
from tillhouse.models.core import (
    FACT_COLUMNS,
    PRODUCTS,
    REGIONS,
    Dimension,
    to_fact_lines,
    join_dimension,
    dim_date,
)
from tillhouse.models.lineage import (
    CORE,
    MARTS,
    MODELS,
    SILVER,
    TableReader,
    get_model_names,
)
from tillhouse.operators.frames import run_concurrently
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.schemas import SALES
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import BY_ORDER_MONTH, Warehouse

# The fact table has the same dates as silver, so building dim_date from it avoids a second deduplication.
_WRITE_ORDER = (
    get_model_names(SILVER),
    [name for name in get_model_names(CORE) if name != "dim_date"],
    ["dim_date", *get_model_names(MARTS)],
)


class StarSchema(ABC):
    """Base class for reading the models of one retail dataset."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a model or a bronze table by name."""

    def lines(
        self,
        *columns: str,
        first_day: date | None = None,
        last_day: date | None = None,
        **having: str,
    ) -> DataFrame:
        """Return the sales fact table with the requested product and region ``columns`` (attributes or keys).

        A dimension is joined only if one of its columns is needed. ``first_day`` and ``last_day`` are inclusive.
        Any other keyword argument is an equality filter on a fact or dimension column.
        """
        lines = self._fact(first_day, last_day)
        for name in having.keys() & FACT_COLUMNS:
            lines = lines.filter(F.col(name) == F.lit(having[name]))
        if first_day:
            lines = lines.filter(F.col("order_date") >= date_literal(first_day))
        if last_day:
            lines = lines.filter(F.col("order_date") <= date_literal(last_day))
        for dimension in (PRODUCTS, REGIONS):
            attributes = [
                name
                for name in dimension.attributes
                if name in columns or name in having
            ]
            filters = {name: having[name] for name in attributes if name in having}
            is_needed = attributes or dimension.key in columns
            lines = (
                self._described(lines, dimension, attributes, filters)
                if is_needed
                else lines.drop(dimension.key)
            )
        return lines

    def sharing(self, name: str) -> Self:
        """Materialize a model if needed, so that repeated reads do not recompute it."""
        return self

    @abstractmethod
    def _fact(self, first_day: date | None, last_day: date | None) -> DataFrame:
        """Return a superset of the fact rows in the date range. Foreign keys may still be unmatched."""

    @abstractmethod
    def _described(
        self,
        lines: DataFrame,
        dimension: Dimension,
        attributes: Sequence[str],
        having: Mapping[str, str],
    ) -> DataFrame:
        """Return ``lines`` with keys conformed to ``dimension`` and ``attributes`` joined, filtered by ``having``."""


class StoredStar(StarSchema):
    """Models read from warehouse tables."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def read(self, name: str) -> DataFrame:
        return self.warehouse.read(name)

    def _fact(self, first_day: date | None, last_day: date | None) -> DataFrame:
        table = self.warehouse.table("fct_sales")
        version = table.version()
        if version.partitioning != BY_ORDER_MONTH or not (first_day or last_day):
            return table.read(version=version)
        start = (first_day or date.min).replace(day=1).isoformat()
        end = (last_day or date.max).isoformat()
        return table.read(
            [month for month in version.folders if start <= month <= end], version
        )

    def _described(
        self,
        lines: DataFrame,
        dimension: Dimension,
        attributes: Sequence[str],
        having: Mapping[str, str],
    ) -> DataFrame:
        if not attributes:
            return lines
        return join_dimension(
            lines,
            self.read(dimension.name).select(dimension.key, *attributes),
            dimension,
            having=having,
        )


class DerivedStarSchema(StarSchema):
    """Models built as lazy query plans over bronze tables. Only the tables that a query needs are read."""

    def __init__(self, read_bronze: TableReader):
        self._read_bronze = read_bronze
        self._plans: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if name not in self._plans:
            self._plans[name] = self._derive(name)
        return self._plans[name]

    def sharing(self, name: str) -> Self:
        self._plans[name] = materialize(self.read(name), name)
        return self

    def store(self, warehouse: Warehouse, model_names: Collection[str]) -> StoredStar:
        """Write the named models in dependency order, reusing any stored parents. No data quality checks are run."""

        def write_model(name: str) -> None:
            warehouse.replace(name, self._derive(name))
            self._plans[name] = warehouse.read_as_parent(name)

        for stage in _WRITE_ORDER:
            run_concurrently(
                warehouse.spark,
                write_model,
                [name for name in stage if name in model_names],
            )
        return StoredStar(warehouse)

    def _derive(self, name: str) -> DataFrame:
        if name == "fct_sales":
            return self.lines(PRODUCTS.key, REGIONS.key).select(*FACT_COLUMNS)
        if name == "dim_date" and "fct_sales" in self._plans:
            return dim_date(self._plans["fct_sales"])
        return (
            MODELS[name].derive(self.read)
            if name in MODELS
            else self._read_bronze(name)
        )

    def _fact(self, first_day: date | None, last_day: date | None) -> DataFrame:
        # A correction may change a line's order date, so the date filter must be applied after deduplication.
        return to_fact_lines(self.read(SALES.silver)).select(*FACT_COLUMNS)

    def _described(
        self,
        lines: DataFrame,
        dimension: Dimension,
        attributes: Sequence[str],
        having: Mapping[str, str],
    ) -> DataFrame:
        join_key = trimmed(dimension.key).alias(dimension.key)
        if attributes:
            dim_df = self.read(dimension.name).select(dimension.key, *attributes)
        else:
            # Silver keeps every raw key, so a key-only lookup can skip selecting the latest version.
            dim_df = self.read(dimension.entity.bronze).select(join_key).distinct()
        return join_dimension(
            lines, dim_df, dimension, self.read(SALES.bronze).select(join_key), having
        )


def derive_star_schema(spark: SparkSession, location: str) -> DerivedStarSchema:
    """Derive the star schema from the bronze tables in an input folder or a warehouse."""
    return DerivedStarSchema(make_bronze_reader(spark, location))


def open_star_schema(spark: SparkSession, location: str) -> StarSchema:
    """Open the stored models if ``location`` is a warehouse; otherwise derive them from its bronze files."""
    warehouse = Warehouse(spark, location)
    return (
        StoredStar(warehouse)
        if warehouse.exists()
        else DerivedStarSchema(InputFolder(spark, location).read)
    )


def open_stored_star_schema(
    spark: SparkSession, location: str, model_names: Collection[str]
) -> StoredStar:
    """Open the warehouse at ``location`` or, for bronze files, write the named models to a temporary one.

    The temporary fact table is not read often enough to justify the shuffle needed to partition it by month.
    """
    star = open_star_schema(spark, location)
    if isinstance(star, DerivedStarSchema):
        return star.store(
            Warehouse.temporary(spark, fact_partitioning=None), model_names
        )
    return star


def make_bronze_reader(spark: SparkSession, location: str) -> TableReader:
    """Return a reader for the bronze tables at ``location``, which may be a warehouse or an input folder."""
    warehouse = Warehouse(spark, location)
    return warehouse.read if warehouse.exists() else InputFolder(spark, location).read
