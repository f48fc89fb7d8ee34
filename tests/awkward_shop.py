"""Synthetic shop data sampled from small pools of edge-case values to force every kind of conflict.

All columns except the load metadata are nullable. Keys may be duplicated, padded with whitespace or equal to the
unknown member key. The data also has duplicate rows, tied amounts, and loads that are missing from
``bronze_loads``, run on the same day or complete out of order.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from tests.support import write_inputs

_NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
_WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
_BLANK_STRINGS = ["", " ", _WIDE_SPACE]


def _generate_codes(prefix: str, count: int) -> list[str]:
    valid_codes = [f"{prefix}{number}" for number in range(1, count + 1)]
    edge_cases = [
        f" {prefix}1",
        f"{prefix}2{_NO_BREAK_SPACE}",
        f"{prefix}3\t",
        f"{prefix.lower()}1",
        "UNKNOWN",
        " UNKNOWN",
    ]
    return valid_codes * 5 + edge_cases + _BLANK_STRINGS


_DAYS = [date(2022, 11, 28) + timedelta(days=step * 19) for step in range(41)]
_DAYS += [
    date(2023, 1, 1),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 3, 31),
    date(2024, 12, 31),
]

_COLUMN_VALUES = {
    "sales": {
        "row_id": [*range(-2, 400), 2**63 - 1, -(2**63)],
        "order_id": _generate_codes("O", 45) + ["O1"] * 60,
        "order_date": _DAYS,
        "customer_id": _generate_codes("C", 24) + ["C1"] * 50,
        "segment": ["Consumer"] * 6
        + [
            "Corporate",
            " Self-Employed",
            "consumer",
            "Wholesale",
            "All",
            *_BLANK_STRINGS,
        ],
        "region_code": _generate_codes("R", 7),
        "product_code": _generate_codes("P", 12),
        "quantity": [1, 1, 2, 3, 0, -1, 2**31 - 1],
        "sales": [
            "100",
            "100",
            "200",
            "0.01",
            "33.33",
            "2000",
            "0",
            "-50",
            "9999999.99",
        ],
        "discount": [
            "0",
            "0",
            "0.10",
            "0.11",
            "0.20",
            "0.21",
            "0.40",
            "0.41",
            "1",
            "1.01",
            "-0.01",
        ],
        "profit": [
            "16.34",
            "16.35",
            "39.99",
            "40",
            "0.01",
            "0.10",
            "0",
            "-0.01",
            "-75",
        ],
    },
    "customer": {
        "customer_id": _generate_codes("C", 21),
        "first_name": ["Ada", " ada", "Émile", "ÉMILE", "Kim", *_BLANK_STRINGS],
        "last_name": ["Test", "TEST ", "Sample", ""],
        "birth_date": [date(1979, 12, 31), date(1980, 1, 1), date(2000, 2, 29)],
        "marital_status": ["M", " s ", "x", "Married", ""],
        "gender": ["m", f"F{_WIDE_SPACE}", "U", "F\t"],
        "email_address": [
            " A@SHOP.EXAMPLE ",
            "a@shop.example",
            "",
            *(f"Ä{n}@shop.example" for n in range(30)),
        ],
        "annual_income": ["0", "50000.50"],
        "education_level": ["College", "college", " "],
        "occupation": ["Clerk", "Cook " * 200],
        "home_owner": ["Y", "n", "?"],
    },
    "product": {
        "product_code": _generate_codes("P", 10),
        "product": ["Pan", ' Pot, "large"\nwith lid ', ""],
        "category": [
            "Kitchen",
            "Kitchen",
            " Kitchen",
            "kitchen",
            "Décor & Gifts",
            "Unknown",
            "🎁",
            "",
        ],
        "subcategory": ["Pans", "Pots", " "],
    },
    "region": {
        "region_code": _generate_codes("R", 6),
        "city": ["Ash", " Birch", ""],
        "state": ["Dale"],
        "country": ["Elm", "elm", "Fir", "Unknown"],
        "country_latitude": [0.0, -12.5],
        "country_longitude": [179.999],
        "region": ["North", ""],
        "market": ["Northreach", "Northreach", "Northreach ", "Westhollow", "O'Hare"],
    },
}
_ROW_COUNTS = {"sales": 900, "customer": 90, "product": 45, "region": 25}

_SELECTIONS = [
    ("2000-01-01", "2099-12-31", None, "", "All"),
    ("2023-01-01", "2023-12-31", "Kitchen", "Northreach", "Consumer"),
    ("2023-01-01", "2023-12-31", "Kitchen", "Northreach", "Consumer"),
    ("2023-12-31", "2024-02-29", "All", "O'Hare", None),
    ("2023-01-01", "2024-12-31", "Unknown", "Unknown", None),
    ("2023-01-01", "2024-12-31", " Kitchen", None, None),
    ("2024-02-29", "2024-02-29", None, None, None),
    ("2024-01-01", "2023-01-01", None, None, None),
]
_SELECTION_IDS = [0, 1, 63, 64, -1, 2**63 - 1, -(2**63), 7]


def write_edge_case_inputs(folder: Path, seed: int = 1) -> str:
    """Write all input tables to ``folder`` and return its path."""
    rng = random.Random(seed)
    start_times = [
        datetime(day.year, day.month, day.day, hour, tzinfo=UTC)
        for day in _DAYS
        for hour in (0, 23)
    ]
    load_ids = {start: f"{start.timestamp():.6f}" for start in start_times}

    def generate_rows(entity: str, count: int) -> list[dict]:
        columns = _COLUMN_VALUES[entity].items()
        return [
            {
                name: rng.choice(values)
                for name, values in columns
                if rng.random() > 0.08
            }
            for _ in range(count)
        ]

    def generate_load_metadata() -> dict:
        return {
            "_load_id": load_ids[rng.choice(start_times)],
            "_row_id": "".join(rng.choices("aZ09+/é", k=14)),
        }

    tables = {}
    for entity, count in _ROW_COUNTS.items():
        ingested = [
            row | generate_load_metadata() for row in generate_rows(entity, count)
        ]
        reingested = [
            row | generate_load_metadata() for row in rng.sample(ingested, count // 10)
        ]
        tables[f"bronze_{entity}"] = (
            ingested + reingested + rng.sample(ingested, count // 10)
        )
        snapshot = rng.sample(ingested, count // 4) + generate_rows(entity, count // 10)
        tables[f"source_{entity}"] = snapshot + snapshot[:3]

    tables["bronze_loads"] = [
        {
            "load_id": load_id,
            "inserted_at": start + timedelta(hours=rng.choice([0, 1, 25, 48, 1000])),
        }
        for start, load_id in load_ids.items()
        if rng.random() > 0.15
    ]
    columns = ("filter_id", "start_date", "end_date", "category", "market", "segment")
    tables["dashboard_filters"] = [
        dict(zip(columns, (filter_id, *values), strict=True))
        for filter_id, values in zip(_SELECTION_IDS, _SELECTIONS, strict=True)
    ]
    return write_inputs(folder, **tables)
