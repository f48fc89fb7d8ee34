"""Identity resolution: cluster the customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import measures as M
from tillhouse.functions.numbers import MONEY_TOTAL_TYPE
from tillhouse.models.core import CUSTOMERS
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize


def identity_clusters(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return each account with its cluster's ID (the minimum ``customer_id``), size and total revenue.

    A cluster contains all accounts transitively linked by email address, or by name and birth date.
    """
    accounts = CUSTOMERS.known(dim_customer).select(
        "customer_id", _match_keys().alias("identifiers")
    )
    accounts = materialize(accounts, "accounts")
    components = connected_components(_build_edges(accounts)).withColumnRenamed(
        "node", "customer_id"
    )
    customer_revenue = lines.groupBy("customer_id").agg(M.revenue())
    members = (
        accounts.select("customer_id")
        .join(customer_revenue, "customer_id", "left")
        .join(components, "customer_id", "left")
    )
    members = materialize(members, "members")

    # Most accounts have no edges and therefore no component; they become singleton clusters.
    clusters = (
        members.filter(F.isnotnull("component"))
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("least_id"),
            F.count("*").alias("size"),
            M.revenue().alias("total"),
        )
    )
    return lookup(members, clusters, ["component"]).select(
        "customer_id",
        F.coalesce("least_id", "customer_id").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
        F.coalesce("total", "revenue", F.lit(0))
        .cast(MONEY_TOTAL_TYPE)
        .alias("cluster_revenue"),
    )


def _match_keys() -> Column:
    """Build the array of match keys used to link accounts. A key is null if any of its fields is null."""
    name_dob = F.array(
        F.lower("first_name"), F.lower("last_name"), F.col("birth_date").cast("string")
    )
    is_complete = (
        F.isnotnull("first_name") & F.isnotnull("last_name") & F.isnotnull("birth_date")
    )
    return F.array(
        F.concat(F.lit("email "), "email_address"),
        F.when(is_complete, F.to_json(name_dob)),
    )


def _build_edges(accounts: DataFrame) -> DataFrame:
    """Link accounts that share a match key to the one with the minimum ID, giving O(n) edges instead of O(n^2)."""
    account_keys = accounts.select(
        F.col("customer_id").alias("a"), F.explode("identifiers").alias("identifier")
    ).dropna()
    key_stats = account_keys.groupBy("identifier").agg(
        F.min("a").alias("b"), F.count("*").alias("holders")
    )
    return lookup(
        account_keys,
        key_stats.filter(F.col("holders") > 1).drop("holders"),
        ["identifier"],
        "inner",
    ).select("a", "b")
