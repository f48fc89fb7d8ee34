"""Column expressions for cleaning raw text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, (0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)


def trimmed(column: str) -> Column:
    """Trim leading and trailing space separators from ``column``, returning null if the result is empty.

    ASCII strings use a plain trim, which is several times faster than matching the full separator set.
    """
    is_ascii = f"length({column}) = octet_length({column})"
    return F.expr(
        f"nullif(IF({is_ascii}, trim({column}), btrim({column}, '{SPACE_SEPARATORS}')), '')"
    )


def is_code(column: str, *codes: str) -> Column:
    """Check whether ``column`` matches one of the single-letter ``codes``, ignoring case."""
    return F.lower(column).isin(*(code.lower() for code in codes))


def decode_code(column: str, mapping: Mapping[str, str | bool]) -> Column:
    """Map the single-letter code in ``column`` to its value, ignoring case. Unmapped input becomes null."""
    return F.coalesce(
        *(F.when(is_code(column, code), value) for code, value in mapping.items())
    )


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true ``conditions`` in the given order, or null if none is true."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))
