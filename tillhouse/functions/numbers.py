"""Exact arithmetic for monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(38,2)"

# Well above the relative error of double-precision division.
_DOUBLE_TOLERANCE = 1e-12
# Upper bound on the scaled quotient, so that its count of half-units fits in a 64-bit integer.
_MAX_UNITS = 1e18


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or 0 if there are no non-null values."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of ``value``, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if an operand is null or the denominator is zero."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, decimal_places: int
) -> Column:
    """Return the exact quotient of two decimals or integers, rounded half away from zero, as a double.

    Double division is fast and rounds correctly except near a tie such as 1.005. Those cases use integer
    division in half-units of the last decimal place, since dividing high-precision decimals would round twice.
    """
    scale = 10**decimal_places
    units = ratio(numerator, denominator) * scale
    is_near_tie = (
        0.5 - F.abs(units - F.rint(units)) <= F.abs(units) * _DOUBLE_TOLERANCE
    ) & (F.abs(units) < _MAX_UNITS)
    half_units = F.abs(
        F.call_function(
            "div", _to_column(numerator) * F.lit(Decimal(2 * scale)), denominator
        )
    )
    rounded = F.when(
        is_near_tie, F.signum(units) * F.shiftright(half_units + 1, 1)
    ).otherwise(F.rint(units))
    # Adding zero normalizes -0.0 to 0.0.
    return rounded / scale + 0.0


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
