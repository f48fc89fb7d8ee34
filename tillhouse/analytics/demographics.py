"""Sales performance by customer demographic segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.models.core import CUSTOMERS
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

ATTRIBUTES = (
    "gender",
    "marital_status",
    "education_level",
    "occupation",
    "is_home_owner",
    "birth_decade",
)


def demographic_performance(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate customers, buyers, orders, revenue, profit and margin by demographic attribute and value.

    Order counts are additive across customers, except for orders with multiple customers. Only those
    orders are checked per attribute, to correct for double counting.
    """
    customers = (
        CUSTOMERS.known(dim_customer)
        .withColumn("birth_decade", F.floor(F.year("birth_date") / 10) * 10)
        .select("customer_id", *(F.col(name).cast("string") for name in ATTRIBUTES))
    )
    purchases = (
        lines.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", "order_id")
        .agg(M.revenue(), M.profit())
    )
    customers = materialize(customers, "members")
    purchases = materialize(purchases, "purchases")

    customer_totals = purchases.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"), M.revenue(), M.profit()
    )
    unpivoted_totals = _unpivot_attributes(
        customers.join(customer_totals, "customer_id", "left"), *customer_totals.columns
    )
    return (
        union_all([unpivoted_totals, _count_duplicate_orders(purchases, customers)])
        .groupBy("attribute", "value")
        .agg(
            F.count("customer_id").alias("customers"),
            F.count("orders").alias("buyers"),
            (sum_or_zero("orders") - sum_or_zero("repeats")).alias("order_count"),
            M.revenue(),
            M.profit(),
            M.profit_margin().alias("margin"),
        )
    )


def _count_duplicate_orders(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the duplicates (``repeats``) of each multi-customer order within each demographic segment."""
    shared_orders = (
        purchases.groupBy("order_id")
        .count()
        .filter(F.col("count") > 1)
        .select("order_id")
    )
    order_buyers = lookup(
        purchases.select("order_id", "customer_id"),
        materialize(shared_orders, "shared"),
        ["order_id"],
        "semi",
    )
    return (
        _unpivot_attributes(
            lookup(order_buyers, customers, ["customer_id"], "inner"), "order_id"
        )
        .groupBy("attribute", "value", "order_id")
        .agg((F.count("*") - 1).alias("repeats"))
    )


def _unpivot_attributes(df: DataFrame, *id_columns: str) -> DataFrame:
    return df.unpivot(list(id_columns), list(ATTRIBUTES), "attribute", "value")
