"""Tests that compare column expressions with plain Python equivalents."""

from __future__ import annotations

import itertools
import math
import random
import sys
import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_literal, month_range
from tillhouse.functions.numbers import money_sum, money_sum_or_zero, rounded_ratio
from tillhouse.functions.text import (
    SPACE_SEPARATORS,
    decode_code,
    true_condition_names,
    trimmed,
)
from tillhouse.operators.frames import create_local_dataframe

MAX_AMOUNT = Decimal("9999999999999999.99")


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode + 1))
    assert set(SPACE_SEPARATORS) == {
        char for char in characters if unicodedata.category(char) == "Zs"
    }


def test_trimming_strips_separators_but_not_tabs_or_line_breaks(spark):
    texts = [
        None,
        "",
        "  ",
        " a b ",
        "a\t ",
        "\na",
        " é ",
        SPACE_SEPARATORS,
        f"{SPACE_SEPARATORS}x{SPACE_SEPARATORS}",
    ]
    texts.append("\N{ZERO WIDTH SPACE}x")
    expected = [text and text.strip(SPACE_SEPARATORS) or None for text in texts]
    assert (
        evaluate(spark, trimmed("text"), [(text,) for text in texts], "text string")
        == expected
    )


def test_decode_code_ignores_case_and_returns_null_for_unknown_codes(spark):
    codes = [("Y",), ("n",), ("yes",), (None,)]
    assert evaluate(
        spark, decode_code("code", {"Y": True, "N": False}), codes, "code string"
    ) == [True, False, None, None]


def test_true_condition_names_preserves_order(spark):
    names = true_condition_names(
        {"positive": F.col("n") > 0, "even": F.col("n") % 2 == 0}
    )
    assert evaluate(spark, names, [(2,), (1,), (-1,), (None,)], "n int") == [
        "positive,even",
        "positive",
        None,
        None,
    ]


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_matches_exact_arithmetic(spark, places):
    rng, scale = random.Random(places), 10**places
    cents = [(rng.randint(-(10**7), 10**7), rng.randint(1, 10**6)) for _ in range(500)]
    for _ in range(500):
        # Add a rounding tie and its two nearest neighbours, which can be indistinguishable in double precision.
        factor, tie = (
            rng.choice([1, 7, 10**12 + 1]),
            2 * rng.randint(-(10**5), 10**5) + 1,
        )
        cents += [
            (tie * factor + offset, rng.choice([-2, 2]) * scale * factor)
            for offset in (-1, 0, 1)
        ]

    def compute_expected_ratio(numerator, denominator):
        quotient = Fraction(numerator, denominator)
        return (
            math.copysign(math.floor(abs(quotient) * scale + Fraction(1, 2)), quotient)
            / scale
        )

    amounts = [(Decimal(a) / 100, Decimal(b) / 100) for a, b in cents]
    actual = evaluate(
        spark,
        rounded_ratio("a", "b", places),
        amounts,
        "a decimal(38,2), b decimal(38,2)",
    )
    assert actual == list(itertools.starmap(compute_expected_ratio, cents))


def test_rounded_ratio_edge_cases(spark):
    cent, one = Decimal("0.01"), Decimal(1)
    amounts = [
        (one, Decimal(0)),
        (None, one),
        (one, None),
        (MAX_AMOUNT, cent),
        (-cent, MAX_AMOUNT),
    ]
    actual = evaluate(
        spark, rounded_ratio("a", "b", 4), amounts, "a decimal(18,2), b decimal(18,2)"
    )
    assert list(map(repr, actual)) == ["None", "None", "None", "1e+18", "0.0"]


def test_money_sums_are_exact_and_distinguish_null_from_zero(spark):
    amounts_df = create_local_dataframe(
        spark, [(MAX_AMOUNT, None)] * 1000, "large decimal(18,2), missing decimal(18,2)"
    )
    sums = amounts_df.agg(
        money_sum("large"), money_sum("missing"), money_sum_or_zero("missing")
    ).first()
    assert tuple(sums) == (MAX_AMOUNT * 1000, None, 0)


def test_date_literal_preserves_dates_in_julian_gregorian_gap(spark):
    dates = (
        spark.range(1)
        .select(date_literal(date(1582, 10, 10)), date_literal(None))
        .first()
    )
    assert tuple(dates) == (date(1582, 10, 10), None)


def test_month_range_crosses_year_boundary():
    assert month_range(date(2023, 12, 31), date(2024, 1, 1)) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    assert month_range(date(2024, 2, 1), date(2024, 1, 31)) == []
