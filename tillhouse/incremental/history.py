"""Point-in-time queries over the full version history in bronze.

Versions are deduplicated to one per key and load, day or month before any window function is applied,
so the row count per key is bounded by the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.dates import month_start, utc_date
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum_or_zero
from tillhouse.incremental.loads import filter_completed_loads
from tillhouse.models.core import CUSTOMERS, PRODUCTS, UNKNOWN_LABEL
from tillhouse.models.silver import VERSION_COLUMNS, clean_customers, clean_products
from tillhouse.operators.frames import union_all
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.sources.schemas import LOAD_METADATA_COLUMNS


def customer_history(bronze_customer: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history, with validity ranges expressed as load ids.

    Records that are unchanged after cleaning do not create a new version; reverting to earlier values does.
    """
    attributes = [name for name in CUSTOMERS.attributes if name != "full_name"]
    state = F.struct(*attributes)
    customer_window = Window.partitionBy("customer_id").orderBy("load_id")
    records = CUSTOMERS.known(clean_customers(bronze_customer))
    return (
        get_latest_per_key(records, ["customer_id", "load_id"], ["_row_id"])
        .withColumn("is_resend", state.eqNullSafe(F.lag(state).over(customer_window)))
        .filter(~F.col("is_resend"))
        .select(
            "customer_id",
            F.row_number().over(customer_window).alias("version"),
            *attributes,
            F.col("load_id").alias("valid_from_load"),
            F.lead("load_id").over(customer_window).alias("valid_to_load"),
        )
        .withColumn("is_current", F.isnull("valid_to_load"))
    )


def category_as_of_order(
    lines: DataFrame, bronze_product: DataFrame, loads: DataFrame
) -> DataFrame:
    """Aggregate sales by the product category known on the order date and by the current category.

    The as-of join unions each product's daily sales and daily versions, then forward-fills
    the latest version.
    """
    versions = PRODUCTS.known(
        clean_products(filter_completed_loads(bronze_product, loads))
    )
    daily_versions = get_latest_per_key(
        versions.withColumn("day", utc_date("inserted_at")),
        ["product_code", "day"],
        ["inserted_at", *VERSION_COLUMNS],
    )
    # The struct distinguishes a version with a null category from a missing version.
    category_versions = daily_versions.select(
        "product_code", "day", F.struct("category").alias("version")
    )
    daily_sales = (
        lines.withColumnsRenamed({"order_date": "day", "category": "category_now"})
        .groupBy("product_code", "day", "category_now")
        .agg(M.line_count(), M.revenue(), M.profit())
    )

    is_sale = F.isnull("version")
    product_window = Window.partitionBy("product_code").orderBy(
        F.asc_nulls_first("day"), is_sale
    )
    last_known = F.last("version", ignorenulls=True).over(
        product_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    category_at_order = F.when(F.isnull("last_known"), UNKNOWN_LABEL).otherwise(
        F.col("last_known.category")
    )
    return (
        union_all([category_versions, daily_sales])
        .withColumn("last_known", last_known)
        .filter(is_sale)
        .groupBy(category_at_order.alias("category_then"), "category_now")
        .agg(F.sum("line_count").alias("line_count"), M.revenue(), M.profit())
    )


def revenue_restatement(bronze_sales: DataFrame, loads: DataFrame) -> DataFrame:
    """Compare each month's revenue at month-end close (the 2nd of the next month) with its current value.

    A version is visible to every close from its arrival until it is superseded. Comparing that
    interval with the version's order month avoids a separate deduplication for each close.
    """
    first_open_month = month_start(F.date_sub(utc_date("inserted_at"), 1))
    loaded_sales = filter_completed_loads(bronze_sales, loads).withColumn(
        "seen_from", first_open_month
    )
    later_versions_window = (
        Window.partitionBy("row_id")
        .orderBy(*map(F.desc, LOAD_METADATA_COLUMNS))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = get_latest_per_key(
        loaded_sales, ["row_id", "seen_from"], LOAD_METADATA_COLUMNS
    ).withColumns(
        {
            "seen_until": F.min("seen_from").over(later_versions_window),
            "month_start": month_start("order_date"),
        }
    )

    month = F.col("month_start")
    is_final = F.isnull("seen_until")
    is_reported = (F.col("seen_from") <= month) & (
        is_final | (month < F.col("seen_until"))
    )
    return (
        versions.filter(month.isNotNull() & (is_reported | is_final))
        .groupBy("month_start")
        .agg(
            F.count_if(is_reported).alias("reported_lines"),
            F.count_if(is_final).alias("final_lines"),
            money_sum_or_zero(F.when(is_reported, F.col("sales"))).alias(
                "reported_revenue"
            ),
            money_sum_or_zero(F.when(is_final, F.col("sales"))).alias("final_revenue"),
        )
        .withColumn(
            "revenue_change",
            (F.col("final_revenue") - F.col("reported_revenue")).cast(MONEY_TOTAL_TYPE),
        )
    )
