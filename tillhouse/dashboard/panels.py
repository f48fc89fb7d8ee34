"""The six dashboard panels, each a single aggregation over the filtered sales lines."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.dashboard.selection import Selection
from tillhouse.functions import measures as M
from tillhouse.functions.dates import month_start
from tillhouse.models.core import PRODUCTS
from tillhouse.models.star import StarSchema
from tillhouse.operators.frames import run_concurrently, union_all
from tillhouse.sources.warehouse import Warehouse

TOP_PRODUCTS = 30
TOP_COUNTRIES = 25

# Discount bands in display order, and the inclusive upper bounds of the middle three.
DISCOUNT_BANDS = ("No discount", "1-10%", "11-20%", "21-40%", "Over 40%")
BAND_UPPER_BOUNDS = (Decimal("0.10"), Decimal("0.20"), Decimal("0.40"))


def _aggregate_kpis(star: StarSchema, selection: Selection) -> DataFrame:
    counts = (M.order_count().alias("orders"), M.customer_count().alias("customers"))
    return selection.lines(star).agg(
        *_financial_measures(), *counts, M.profitable_sales_percentage()
    )


def _aggregate_by_month(star: StarSchema, selection: Selection) -> DataFrame:
    return (
        selection.lines(star)
        .groupBy(month_start("order_date").alias("month"))
        .agg(*_financial_measures())
    )


def _aggregate_by_quality(star: StarSchema, selection: Selection) -> DataFrame:
    margin = F.col("profit_margin")
    quality = (
        F.when(F.col("profit") <= 0, "Unprofitable")
        .when(margin >= M.EXCELLENT_MARGIN, "Excellent")
        .when(margin >= M.GOOD_MARGIN, "Good")
        .otherwise("Low margin")
    )
    by_quality = selection.lines(star).groupBy(quality.alias("sale_quality"))
    return by_quality.agg(M.line_count().alias("sales_count"), M.revenue(), M.profit())


def _aggregate_by_product(star: StarSchema, selection: Selection) -> DataFrame:
    """Return the top products by revenue. Names are joined after the limit to avoid a full fact-dimension join."""
    product_sales = (
        selection.lines(star, "product_code")
        .groupBy("product_code")
        .agg(M.units_sold(), *_financial_measures())
    )
    top_products = product_sales.orderBy(
        F.desc_nulls_last("revenue"), "product_code"
    ).limit(TOP_PRODUCTS)
    product_names = star.read(PRODUCTS.name).select(
        "product_code", "product_name", "category"
    )
    return product_names.join(F.broadcast(top_products), "product_code")


def _aggregate_by_country(star: StarSchema, selection: Selection) -> DataFrame:
    by_country = selection.lines(star, "market", "country").groupBy("market", "country")
    return by_country.agg(M.order_count().alias("orders"), *_financial_measures())


def _aggregate_by_discount_band(star: StarSchema, selection: Selection) -> DataFrame:
    band = F.when(F.col("discount") == 0, 1)
    for band_order, upper_bound in enumerate(BAND_UPPER_BOUNDS, start=2):
        band = band.when(F.col("discount") <= upper_bound, band_order)
    by_band = selection.lines(star).groupBy(
        band.otherwise(len(DISCOUNT_BANDS)).alias("band_order")
    )
    label = F.element_at(F.lit(list(DISCOUNT_BANDS)), F.col("band_order"))
    return by_band.agg(
        M.line_count().alias("sales_count"), *_financial_measures()
    ).select(label.alias("discount_band"), "*")


def _financial_measures() -> list[Column]:
    return [M.revenue(), M.profit(), M.profit_margin().alias("margin")]


@dataclass(frozen=True)
class Panel:
    """A panel's aggregation, label column and sort order. Nulls sort last in both directions."""

    compute: Callable[[StarSchema, Selection], DataFrame]
    label: str | None = None
    descending: tuple[str, ...] = ()
    then_ascending: tuple[str, ...] = ()
    limit: int | None = None

    def load(self, star: StarSchema, selection: Selection) -> DataFrame:
        """Return the panel's rows in display order."""
        sorted_df = self.compute(star, selection).orderBy(*self.order())
        return sorted_df.limit(self.limit) if self.limit else sorted_df

    def order(self) -> list[Column]:
        return [
            *map(F.desc_nulls_last, self.descending),
            *map(F.asc_nulls_last, self.then_ascending),
        ]


PANELS = {
    "kpis": Panel(_aggregate_kpis, descending=("revenue",)),
    "monthly": Panel(_aggregate_by_month, "month", then_ascending=("month",)),
    "quality": Panel(
        _aggregate_by_quality, "sale_quality", ("sales_count",), ("sale_quality",)
    ),
    "products": Panel(
        _aggregate_by_product,
        "product_code",
        ("revenue",),
        ("product_code",),
        TOP_PRODUCTS,
    ),
    "regions": Panel(
        _aggregate_by_country,
        "country",
        ("revenue",),
        ("market", "country"),
        TOP_COUNTRIES,
    ),
    "discounts": Panel(
        _aggregate_by_discount_band, "discount_band", then_ascending=("band_order",)
    ),
}


def load_page(star: StarSchema, selection: Selection) -> dict[str, DataFrame]:
    """Return all six panels by name. On a warehouse, each scans only the columns and month partitions it needs."""
    return {name: panel.load(star, selection) for name, panel in PANELS.items()}


def store_page(
    page: Mapping[str, DataFrame], destination: Warehouse
) -> dict[str, DataFrame]:
    """Compute the panels concurrently and write each to ``report_panel_<name>`` with a ``position`` column."""

    def write_panel(name: str) -> DataFrame:
        # The unpartitioned window is safe: it covers only one panel's rows.
        position = F.row_number().over(Window.orderBy(*PANELS[name].order()))
        return destination.replace(
            f"report_panel_{name}", page[name].withColumn("position", position)
        )

    return dict(
        zip(page, run_concurrently(destination.spark, write_panel, page), strict=True)
    )


def page_overview(stored_page: Mapping[str, DataFrame]) -> DataFrame:
    """Union the stored panels into one DataFrame of ``panel``, ``position``, ``label``, ``revenue`` and ``profit``."""

    def select_overview_columns(name: str) -> DataFrame:
        label = F.col(PANELS[name].label) if PANELS[name].label else F.lit(None)
        return stored_page[name].select(
            F.lit(name).alias("panel"),
            "position",
            label.cast("string").alias("label"),
            "revenue",
            "profit",
        )

    return union_all(map(select_overview_columns, stored_page))
