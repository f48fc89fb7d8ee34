"""The star schema: three dimensions with an unknown member each, a date dimension and the sales fact table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_name, month_name
from tillhouse.models.silver import VERSION_COLUMNS
from tillhouse.operators.calendar import build_date_spine
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.lookup import fits_broadcast, lookup
from tillhouse.operators.screening import bloom_filtered_lookup
from tillhouse.sources.schemas import CUSTOMER, PRODUCT, REGION, SALES, Entity
from tillhouse.sources.scratch import materialize

UNKNOWN_KEY = "UNKNOWN"
UNKNOWN_LABEL = "Unknown"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension definition: its attributes in column order, mapped to their values for the unknown member."""

    entity: Entity
    attributes: Mapping[str, str | None]

    @property
    def name(self) -> str:
        return f"dim_{self.entity.name}"

    @property
    def key(self) -> str:
        return self.entity.key

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes]

    def known(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose key is null or ``UNKNOWN_KEY``."""
        return df.filter(F.col(self.key) != UNKNOWN_KEY)

    @property
    def unknown_values(self) -> dict[str, str]:
        """The unknown member's non-null values, by column name."""
        return {self.key: UNKNOWN_KEY} | {
            name: value for name, value in self.attributes.items() if value
        }

    def unknown_member(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with only the unknown member's non-null columns."""
        values = (
            F.lit(value).alias(name) for name, value in self.unknown_values.items()
        )
        return spark.range(1, numPartitions=1).select(*values)


CUSTOMERS = Dimension(
    CUSTOMER,
    {
        "first_name": UNKNOWN_LABEL,
        "last_name": UNKNOWN_LABEL,
        "full_name": UNKNOWN_LABEL,
        "birth_date": None,
        "marital_status": None,
        "gender": None,
        "email_address": None,
        "annual_income": None,
        "education_level": None,
        "occupation": None,
        "is_home_owner": None,
    },
)
PRODUCTS = Dimension(
    PRODUCT,
    {
        "product_name": "Unknown product",
        "category": UNKNOWN_LABEL,
        "subcategory": UNKNOWN_LABEL,
    },
)
REGIONS = Dimension(
    REGION,
    {
        "city": UNKNOWN_LABEL,
        "state": UNKNOWN_LABEL,
        "country": UNKNOWN_LABEL,
        "country_latitude": None,
        "country_longitude": None,
        "region": UNKNOWN_LABEL,
        "market": UNKNOWN_LABEL,
    },
)
DIMENSIONS = (CUSTOMERS, PRODUCTS, REGIONS)

FACT_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_code",
    "region_code",
    "segment",
    "quantity",
    "revenue",
    "discount",
    "profit",
    "estimated_cost",
    "profit_margin",
)


def with_full_name(customers: DataFrame) -> DataFrame:
    """Add ``full_name``, which is null if either the first or last name is null."""
    return customers.withColumn(
        "full_name", F.concat("first_name", F.lit(" "), "last_name")
    )


def dim_customer(silver_customer: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per customer, with ``full_name``, plus the unknown member."""
    return _build_dimension_members(with_full_name(silver_customer), CUSTOMERS)


def dim_product(silver_product: DataFrame) -> DataFrame:
    """Build the product dimension: one row per product, plus the unknown member."""
    return _build_dimension_members(silver_product, PRODUCTS)


def dim_region(silver_region: DataFrame) -> DataFrame:
    """Build the region dimension: one row per region code, plus the unknown member."""
    return _build_dimension_members(silver_region, REGIONS)


def dim_date(sales: DataFrame) -> DataFrame:
    """Build the date dimension from the first ``order_date`` to the last, including days without sales."""
    date_spine = build_date_spine(sales, "order_date").toDF("date_day")
    return date_spine.withColumns(
        {
            "year": F.year("date_day"),
            "quarter": F.quarter("date_day"),
            "month_number": F.month("date_day"),
            "month_name": month_name("date_day"),
            "week_number": F.weekofyear("date_day"),
            "day_of_month": F.dayofmonth("date_day"),
            "day_name": day_name("date_day"),
            "is_weekend": F.weekday("date_day") >= 5,
        }
    )


def fct_sales(
    silver_sales: DataFrame, silver_product: DataFrame, silver_region: DataFrame
) -> DataFrame:
    """Build the sales fact table: one row per sales line. Dimension lookups never drop or duplicate rows."""
    return build_conformed_lines(silver_sales, silver_product, silver_region).select(
        *FACT_COLUMNS
    )


def build_conformed_lines(
    silver_sales: DataFrame, silver_product: DataFrame, silver_region: DataFrame
) -> DataFrame:
    """Build the fact rows, retaining all other columns of ``silver_sales``."""
    lines = _replace_unmatched_codes(
        to_fact_lines(silver_sales), silver_sales, silver_product, PRODUCTS
    )
    return _replace_unmatched_codes(lines, silver_sales, silver_region, REGIONS)


def to_fact_lines(silver_sales: DataFrame) -> DataFrame:
    """Rename ``sales`` to ``revenue`` to match the fact table schema."""
    return silver_sales.withColumnRenamed("sales", "revenue")


def select_distinct_keys(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct dimension keys in ``df``, which may contain duplicates."""
    return df.select(dimension.key).distinct()


def join_dimension(
    lines: DataFrame,
    dim_df: DataFrame,
    dimension: Dimension,
    skew_source: DataFrame | None = None,
    having: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join ``dim_df`` to sales ``lines``, mapping unmatched rows to the unknown member.

    With ``having``, only rows whose dimension member has those values are kept. The dimension is filtered
    before its size is checked, so one category of a large dimension can still be broadcast.
    """
    having = having or {}
    predicate = reduce(
        and_,
        (F.col(name) == F.lit(value) for name, value in having.items()),
        F.lit(True),
    )
    if any(
        value != dimension.unknown_values.get(name) for name, value in having.items()
    ):
        return lookup(
            lines,
            dim_df.filter(predicate),
            [dimension.key],
            "inner",
            skew_source,
            SALES.key,
        )
    joined = lookup(
        lines,
        dim_df.withColumn("_matched", F.lit(True)),
        [dimension.key],
        "left",
        skew_source,
        SALES.key,
    )
    fallbacks = {
        name: F.when(F.col("_matched"), F.col(name)).otherwise(value)
        for name, value in dimension.unknown_values.items()
        if name in dim_df.columns
    }
    return joined.withColumns(fallbacks).drop("_matched").filter(predicate)


def _replace_unmatched_codes(
    lines: DataFrame, sales: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace foreign keys in ``lines`` that are missing from ``dim_df`` with ``UNKNOWN_KEY``.

    ``lines`` must be derived from ``sales``. If the dimension keys are too large to broadcast, only distinct keys
    are shuffled for an anti join. ``lines`` is then joined to the unmatched keys, which are usually few.
    """
    key = dimension.key
    dim_keys = select_distinct_keys(dim_df, dimension)
    if fits_broadcast(dim_keys):
        lines = lines.join(
            F.broadcast(dim_keys.withColumn("_listed", F.lit(True))), key, "left"
        )
        is_matched = F.isnotnull("_listed")
    else:
        unmatched_keys = materialize(
            select_distinct_keys(sales, dimension).join(dim_keys, key, "anti"),
            "unmatched",
        )
        lines = bloom_filtered_lookup(
            lines, unmatched_keys.withColumn("_listed", F.lit(True)), [key]
        )
        is_matched = F.isnull("_listed") & F.isnotnull(key)
    return lines.withColumn(
        key, F.when(is_matched, F.col(key)).otherwise(UNKNOWN_KEY)
    ).drop("_listed")


def _build_dimension_members(silver: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate keys that collide after trimming and append the unknown member, whose key is reserved."""
    members = get_latest_per_key(
        dimension.known(silver), [dimension.key], VERSION_COLUMNS
    ).select(*dimension.columns)
    return members.unionByName(
        dimension.unknown_member(silver.sparkSession), allowMissingColumns=True
    )
