"""Analytics report jobs. ``location`` is a warehouse or a folder of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import copurchases, customers, estimates, products, sales
from tillhouse.analytics.demographics import demographic_performance
from tillhouse.analytics.identity import identity_clusters
from tillhouse.analytics.rfm import rfm_scores, rfm_values
from tillhouse.models.star import open_star_schema
from tillhouse.operators.baskets import Baskets
from tillhouse.sources.warehouse import Warehouse

SKETCH_TABLE = "daily_sketches"
SAMPLE_TABLE = "sales_sample"


def order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per order, flagging orders with inconsistent lines."""
    return sales.order_summary(open_star_schema(spark, location).lines("product_code"))


def daily_calendar_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute revenue per market for every calendar day, with rolling totals and spike flags."""
    return sales.daily_trend(open_star_schema(spark, location).lines("market"))


def category_year_over_year(spark: SparkSession, location: str) -> DataFrame:
    """Compute monthly revenue and year-over-year growth per subcategory."""
    return sales.year_over_year(
        open_star_schema(spark, location).lines("category", "subcategory")
    )


def margin_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact line margin percentiles, used to assess the good and excellent margin thresholds."""
    return sales.margin_percentiles(open_star_schema(spark, location).lines("category"))


def top_products_per_market(spark: SparkSession, location: str) -> DataFrame:
    """Return the top ten products by revenue for each market and year."""
    star = open_star_schema(spark, location)
    return products.top_products_per_market(
        star.lines("product_code", "market"), star.read("dim_product")
    )


def product_abc_classes(spark: SparkSession, location: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes."""
    return products.abc_classes(open_star_schema(spark, location).lines("product_code"))


def product_pair_affinity(spark: SparkSession, location: str) -> DataFrame:
    """Compute confidence and lift for pairs of products bought together."""
    return copurchases.pair_affinity(_load_baskets(spark, location))


def product_copurchase_rank(spark: SparkSession, location: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return copurchases.copurchase_rank(_load_baskets(spark, location))


def frequent_product_sets(spark: SparkSession, location: str) -> DataFrame:
    """Find frequent itemsets of up to four products as bundle candidates."""
    return copurchases.frequent_product_sets(_load_baskets(spark, location))


def customer_rfm_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    star = open_star_schema(spark, location)
    return rfm_scores(rfm_values(star.lines(), star.read("dim_customer")))


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute retention and value for each monthly cohort of new customers."""
    return customers.cohort_retention(open_star_schema(spark, location).lines())


def customer_purchase_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Compute each customer's purchase intervals and flag lapsed customers."""
    return customers.purchase_gaps(open_star_schema(spark, location).lines())


def customer_rolling_active(spark: SparkSession, location: str) -> DataFrame:
    """Count new customers per day and active customers over rolling 1, 30 and 90-day windows."""
    return customers.rolling_active_customers(open_star_schema(spark, location).lines())


def customer_demographic_performance(spark: SparkSession, location: str) -> DataFrame:
    """Compare customer segments across six demographic attributes."""
    star = open_star_schema(spark, location)
    return demographic_performance(star.lines(), star.read("dim_customer"))


def customer_identity_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Cluster accounts that belong to the same person and compute their combined revenue."""
    star = open_star_schema(spark, location)
    return identity_clusters(star.lines(), star.read("dim_customer"))


def approx_distinct_rollup(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write daily sketches and roll them up to estimate distinct customers and orders over longer periods."""
    sketches = estimates.daily_sketches(open_star_schema(spark, location).lines())
    return estimates.roll_up_sketches(
        Warehouse.at(spark, destination).replace(SKETCH_TABLE, sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    return estimates.order_value_quantiles(open_star_schema(spark, location).lines())


def approx_heavy_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy-hitter keys in raw sales without counting every key."""
    return estimates.find_heavy_hitters(
        open_star_schema(spark, location).read("bronze_sales")
    )


def approx_sampled_kpis(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """Write a fact table sample stratified by market, and estimate revenue and profit from it."""
    sample = estimates.sample_by_market(
        open_star_schema(spark, location).lines("market")
    )
    return estimates.estimate_from_sample(
        Warehouse.at(spark, destination).replace(SAMPLE_TABLE, sample)
    )


def _load_baskets(spark: SparkSession, location: str) -> Baskets:
    return copurchases.build_order_baskets(
        open_star_schema(spark, location).lines("product_code")
    )
