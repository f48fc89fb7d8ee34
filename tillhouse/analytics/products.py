"""Product rankings by revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, ratio
from tillhouse.models.core import PRODUCTS
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.running import add_running_totals

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def top_products_per_market(
    lines: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` known products by revenue for each market and year."""
    product_sales = (
        PRODUCTS.known(lines)
        .filter(F.isnotnull("order_date"))
        .groupBy("market", F.year("order_date").alias("order_year"), "product_code")
        .agg(M.revenue(), M.profit())
    )
    top_products = get_top_n_per_key(
        product_sales,
        ["market", "order_year"],
        [F.desc_nulls_last("revenue"), "product_code"],
        top_n,
    )
    return top_products.join(dim_product, "product_code").select(
        "market",
        "order_year",
        "position",
        "product_code",
        "product_name",
        "revenue",
        "profit",
    )


def abc_classes(lines: DataFrame) -> DataFrame:
    """Rank known products with positive revenue into classes A (first 80% of revenue), B (next 15%) and C."""
    product_sales = (
        PRODUCTS.known(lines)
        .groupBy("product_code")
        .agg(M.revenue())
        .filter(F.col("revenue") > 0)
    )
    ranked = add_running_totals(
        product_sales,
        [],
        [F.desc("revenue"), "product_code"],
        {"products": F.lit(1), "revenue": "revenue"},
    )
    preceding_revenue = F.col("running_revenue") - F.col("revenue")
    class_exprs = (
        F.when(preceding_revenue * 100 < F.col("total_revenue") * pct, label)
        for label, pct in ABC_PERCENTAGES.items()
    )
    return ranked.select(
        "product_code",
        "revenue",
        F.col("running_products").alias("position"),
        F.col("running_revenue").cast(MONEY_TOTAL_TYPE).alias("cumulative_revenue"),
        ratio("running_revenue", "total_revenue").alias("cumulative_share"),
        F.coalesce(*class_exprs).alias("abc_class"),
    )
