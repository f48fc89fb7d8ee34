"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_local_dataframe

# Intermediate column names used internally by the operators.
CONFLICTING_COLUMNS = (
    "row result doc_order doc_hash new_text kept_lines first_rows line number class key node group fingerprint "
    "weight gumbel path topic shard copy start length vector position _salt _range"
).split()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows of ``doc_id``, ``text`` and optional ``lang`` and ``source``, adding ``n_chars``."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    full_rows = [(*row, None if row[1] is None else len(row[1])) for row in padded_rows]
    return create_local_dataframe(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that may collide with the operators' own, each with its name as a literal value."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, "a.b", *extra_columns)}
    )


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne tu ra si po de vu"
) -> str:
    """Generate ``num_words`` seeded random words of one to four ``syllables`` each."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (None, generate_text("no id", 30)),
        (None, None),
        (4, generate_text("twice", 30)),
        (4, generate_text("twice", 30)),
        (5, generate_text("one", 30)),
        (5, generate_text("other", 30)),
        (-6, "naïve 東京 \U0001f642 a\x00b"),
        (2**63 - 1, generate_text("long", 150_000)),
    ]


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return ``rows`` as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(map(tuple, rows), key=repr)
