"""Data quality rules for each model: 19 checks on silver, 16 on the star schema and 23 on the marts."""

from __future__ import annotations

from tillhouse.models.core import DIMENSIONS, UNKNOWN_KEY, Dimension
from tillhouse.models.silver import CUSTOMER_CODES
from tillhouse.quality.checks import (
    ERROR,
    WARN,
    Check,
    ValueSource,
    accepted_values,
    no_rows_where,
    not_null,
    relationships,
    unique,
)

# Accepted customer segments.
SEGMENTS = ("Consumer", "Corporate", "Self-Employed")

REQUIRED_SALES_COLUMNS = ("row_id", "order_id", "order_date", "customer_id")

# Conditions that make a sales line invalid. Nulls do not violate these rules.
INVALID_VALUE_CONDITIONS = {
    "bad_quantity": "quantity <= 0",
    "bad_sales": "sales < 0",
    "bad_discount": "discount NOT BETWEEN 0 AND 1",
}
HAS_INVALID_VALUE = " OR ".join(INVALID_VALUE_CONDITIONS.values())

# The fact table falls back to an unknown member for products and regions, but not for customers.
ORPHAN_SEVERITY = {"customer_id": ERROR, "product_code": WARN, "region_code": WARN}


def _build_key_checks(model: str, key: str, *required_columns: str) -> list[Check]:
    return [
        unique(model, key),
        *(not_null(model, column) for column in (key, *required_columns)),
    ]


def _build_dimension_checks(dimension: Dimension) -> list[Check]:
    """Build key checks that also flag silver records excluded from the dimension for using the unknown member's key."""
    key = dimension.key
    reserved_keys = ValueSource(
        dimension.entity.silver, key, f"{key} = '{UNKNOWN_KEY}'"
    )
    return [unique(dimension.name, key, reserved_keys), not_null(dimension.name, key)]


def _build_mart_checks(
    dimension: str, mart: str, key: str, *required_columns: str
) -> list[Check]:
    return [
        *_build_key_checks(mart, key, *required_columns),
        relationships(mart, key, ValueSource(dimension, key)),
    ]


SILVER_CHECKS = (
    *_build_key_checks("silver_customer", "customer_id"),
    accepted_values(
        "silver_customer",
        "marital_status",
        [*CUSTOMER_CODES["marital_status"].values()],
    ),
    accepted_values("silver_customer", "gender", [*CUSTOMER_CODES["gender"].values()]),
    accepted_values(
        "silver_customer", "is_home_owner", [*CUSTOMER_CODES["home_owner"].values()]
    ),
    *_build_key_checks("silver_product", "product_code"),
    *_build_key_checks("silver_region", "region_code"),
    *_build_key_checks("silver_sales", *REQUIRED_SALES_COLUMNS),
    *(
        relationships(
            "silver_sales",
            dim.key,
            ValueSource(dim.entity.silver, dim.key),
            ORPHAN_SEVERITY[dim.key],
        )
        for dim in DIMENSIONS
    ),
    accepted_values("silver_sales", "segment", SEGMENTS),
    no_rows_where("silver_sales", "sales_values", INVALID_VALUE_CONDITIONS),
)

CORE_CHECKS = (
    *(
        check
        for dimension in DIMENSIONS
        for check in _build_dimension_checks(dimension)
    ),
    *_build_key_checks("dim_date", "date_day"),
    *_build_key_checks("fct_sales", "row_id", "order_id", "order_date"),
    relationships("fct_sales", "order_date", ValueSource("dim_date", "date_day")),
    *(
        relationships("fct_sales", dim.key, ValueSource(dim.name, dim.key))
        for dim in DIMENSIONS
    ),
)

MART_CHECKS = (
    *_build_key_checks("mart_sales_daily", "order_date", "order_count", "revenue"),
    *_build_key_checks("mart_sales_monthly", "month_start", "revenue", "profit"),
    *_build_mart_checks(
        "dim_customer",
        "mart_customer_360",
        "customer_id",
        "lifetime_revenue",
        "order_count",
    ),
    *_build_mart_checks(
        "dim_product",
        "mart_product_performance",
        "product_code",
        "revenue",
        "units_sold",
    ),
    *_build_mart_checks(
        "dim_region", "mart_region_performance", "region_code", "revenue", "order_count"
    ),
)

ALL_CHECKS = (*SILVER_CHECKS, *CORE_CHECKS, *MART_CHECKS)
