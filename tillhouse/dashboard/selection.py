"""Dashboard filters: listing the available options and applying them to sales lines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.core import PRODUCTS, REGIONS
from tillhouse.models.star import StarSchema
from tillhouse.operators.frames import union_all

FILTERS = ("category", "market", "segment")

# Values that disable a filter, in addition to None.
NO_FILTER = ("", "All")


@dataclass(frozen=True)
class Selection:
    """The selected filter values. Date bounds are inclusive, and an omitted bound is open-ended.

    The other values are matched exactly as literals and are never interpolated into SQL.
    """

    start_date: date | None = None
    end_date: date | None = None
    category: str | None = None
    market: str | None = None
    segment: str | None = None

    def lines(self, star: StarSchema, *columns: str) -> DataFrame:
        """Return the matching lines with the given product and region ``columns``, excluding null order dates."""
        active_filters = {
            name: getattr(self, name)
            for name in FILTERS
            if getattr(self, name) not in (None, *NO_FILTER)
        }
        lines = star.lines(
            *columns,
            first_day=self.start_date,
            last_day=self.end_date,
            **active_filters,
        )
        return lines.filter(F.isnotnull("order_date"))


EVERYTHING = Selection()


def date_bounds(star: StarSchema) -> DataFrame:
    """Return the earliest and latest order dates for the date picker."""
    return star.lines().agg(
        F.min("order_date").alias("minimum_date"),
        F.max("order_date").alias("maximum_date"),
    )


def filter_options(star: StarSchema) -> DataFrame:
    """Return each filter's distinct values with their sort position, excluding unknown dimension members."""
    sources = {
        "category": PRODUCTS.known(star.read(PRODUCTS.name)),
        "market": REGIONS.known(star.read(REGIONS.name)),
        "segment": star.lines(),
    }
    values = union_all(
        df.select(F.lit(name).alias("filter_name"), F.col(name).alias("value"))
        for name, df in sources.items()
    )
    position = F.row_number().over(Window.partitionBy("filter_name").orderBy("value"))
    return (
        values.filter(F.isnotnull("value")).distinct().withColumn("position", position)
    )
