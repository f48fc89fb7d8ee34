"""Dashboard query jobs. Each reads from ``location``, which is a warehouse or a folder of bronze tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboard.headlines import kpi_cube, kpis_by_selection
from tillhouse.dashboard.panels import PANELS, load_page, page_overview, store_page
from tillhouse.dashboard.selection import (
    EVERYTHING,
    Selection,
    date_bounds,
    filter_options,
)
from tillhouse.models.core import FACT_COLUMNS
from tillhouse.models.star import open_star_schema, open_stored_star_schema
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.warehouse import Warehouse

# Default filter selections for the detail table and the dashboard page.
DETAIL_SELECTION = Selection(
    date(2023, 1, 1), date(2023, 12, 31), "Kitchen", "Northreach", "Consumer"
)
PAGE_SELECTION = Selection(
    date(2023, 1, 1), date(2024, 12, 31), "All", "All", "Consumer"
)

_DETAIL_ATTRIBUTES = (
    "product_name",
    "category",
    "subcategory",
    "city",
    "country",
    "region",
    "market",
    "country_latitude",
    "country_longitude",
)


def dashboard_date_bounds(spark: SparkSession, location: str) -> DataFrame:
    """Return the earliest and latest order dates."""
    return date_bounds(open_star_schema(spark, location))


def dashboard_filter_options(spark: SparkSession, location: str) -> DataFrame:
    """Return the sorted options for the category, market and segment filters."""
    return filter_options(open_star_schema(spark, location))


def dashboard_filtered_sales(
    spark: SparkSession, location: str, selection: Selection = DETAIL_SELECTION
) -> DataFrame:
    """Return the sales lines matching ``selection``, enriched with product and region attributes."""
    lines = selection.lines(open_star_schema(spark, location), *_DETAIL_ATTRIBUTES)
    return lines.select(*FACT_COLUMNS, *_DETAIL_ATTRIBUTES)


def dashboard_kpis(
    spark: SparkSession, location: str, selections_folder: str | None = None
) -> DataFrame:
    """Return the six KPIs for every selection in the ``dashboard_filters`` table."""
    selections = InputFolder(spark, selections_folder or location).read(
        "dashboard_filters"
    )
    return kpis_by_selection(open_star_schema(spark, location), selections)


def dashboard_kpi_cube(spark: SparkSession, location: str) -> DataFrame:
    """Return the KPI cube over year, category, market and segment, including subtotals and the grand total."""
    return kpi_cube(open_star_schema(spark, location))


def dashboard_headline_figures(
    spark: SparkSession, location: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the six KPIs for ``selection`` as a single row, even if no sales lines match."""
    return PANELS["kpis"].load(open_star_schema(spark, location), selection)


def dashboard_monthly_performance(
    spark: SparkSession, location: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return revenue, profit and margin per month."""
    return PANELS["monthly"].load(open_star_schema(spark, location), selection)


def dashboard_sale_quality(
    spark: SparkSession, location: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return line count, revenue and profit for unprofitable, low-margin, good and excellent sales."""
    return PANELS["quality"].load(open_star_schema(spark, location), selection)


def dashboard_top_products(
    spark: SparkSession, location: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the top 30 products by revenue."""
    return PANELS["products"].load(open_star_schema(spark, location), selection)


def dashboard_top_countries(
    spark: SparkSession, location: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return the top 25 (market, country) pairs by revenue."""
    return PANELS["regions"].load(open_star_schema(spark, location), selection)


def dashboard_discount_bands(
    spark: SparkSession, location: str, selection: Selection = EVERYTHING
) -> DataFrame:
    """Return line count, revenue, profit and margin per discount band. Null discounts fall in the last band."""
    return PANELS["discounts"].load(open_star_schema(spark, location), selection)


def dashboard_load(
    spark: SparkSession,
    location: str,
    selection: Selection = PAGE_SELECTION,
    destination: str | None = None,
) -> DataFrame:
    """Compute a page's six panels from stored gold tables, write them to ``destination``, and list their rows."""
    star = open_stored_star_schema(
        spark, location, ("fct_sales", "dim_product", "dim_region")
    )
    return page_overview(
        store_page(load_page(star, selection), Warehouse.at(spark, destination))
    )
