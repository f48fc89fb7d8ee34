"""Date expressions that do not depend on the session's time zone or locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()

_SECONDS_PER_DAY = 86_400


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its month."""
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def month_name(day: Column | str) -> Column:
    """Return the English month name for ``day``."""
    return F.element_at(F.lit(MONTH_NAMES), F.month(day))


def day_name(day: Column | str) -> Column:
    """Return the English weekday name for ``day``."""
    return F.element_at(F.lit(DAY_NAMES), F.dayofweek(day))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def date_literal(day: date | None) -> Column:
    """Return ``day`` as a date literal, avoiding the JVM time zone and Julian calendar conversion of ``lit(day)``."""
    return F.lit(day and day.isoformat()).cast("date")


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month from the month of ``start_date`` to that of ``end_date``, inclusive."""
    indexes = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(index // 12, index % 12 + 1, 1) for index in indexes]
