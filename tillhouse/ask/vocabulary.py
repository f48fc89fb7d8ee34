"""Vocabulary that maps phrases in business questions to the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.core import PRODUCTS, REGIONS
from tillhouse.models.star import StarSchema
from tillhouse.operators.frames import create_local_dataframe, union_all
from tillhouse.quality.rules import SEGMENTS

# Join condition between the fact table and each dimension.
JOIN_CONDITIONS = {
    "dim_product": "USING (product_code)",
    "dim_region": "USING (region_code)",
    "dim_date": "ON order_date = date_day",
}

# Output name: (SQL aggregate over the fact table, trigger phrases).
MEASURES = {
    "revenue": ("SUM(revenue)", "revenue, sales, turnover, spend, spends, spent"),
    "profit": ("SUM(profit)", "profit, profits, earnings, profitable"),
    "estimated_cost": ("SUM(estimated_cost)", "cost, costs"),
    "units": ("SUM(quantity)", "units, units sold, quantity, pieces"),
    "margin": (
        "SUM(profit) / NULLIF(SUM(revenue), 0)",
        "margin, margins, profit margin, average margin",
    ),
    "weighted_discount": (
        "SUM(discount * revenue) / NULLIF(SUM(revenue), 0)",
        "discount, discounts, average discount",
    ),
    "order_value": (
        "SUM(revenue) / NULLIF(COUNT(DISTINCT order_id), 0)",
        "order value, average order, average order value, mean order",
    ),
    "orders": ("COUNT(DISTINCT order_id)", "orders, busy, busier, quiet, quieter"),
    "customers": ("COUNT(DISTINCT customer_id)", "customers, buyers"),
    "lines": ("COUNT(*)", "line, lines, sales line, sales lines"),
}

# Row-level column for each measure that is defined at the sales line grain.
LINE_VALUES = {
    "revenue": "revenue",
    "profit": "profit",
    "estimated_cost": "estimated_cost",
    "units": "quantity",
    "margin": "profit_margin",
    "weighted_discount": "discount",
}

# Output name: (SQL grouping expression, source table, trigger phrases).
GROUPINGS = {
    "year": ("year", "dim_date", "year, years, yearly, annual"),
    "quarter": ("year, quarter", "dim_date", "quarter, quarters, quarterly"),
    "month": (
        "trunc(date_day, 'MM') AS month",
        "dim_date",
        "month, months, monthly, over time, trend, develop",
    ),
    "day": ("date_day", "dim_date", "day, days, daily"),
    "weekday": ("day_name", "dim_date", "weekday, weekdays, day of the week"),
    "weekend": ("is_weekend", "dim_date", "weekend, weekends"),
    "product": ("product_code, product_name", "dim_product", "product, products"),
    "category": ("category", "dim_product", "category, categories, product category"),
    "subcategory": ("subcategory", "dim_product", "subcategory, subcategories"),
    "market": ("market", "dim_region", "market, markets"),
    "region": ("region", "dim_region", "region, regions"),
    "country": ("country", "dim_region", "country, countries"),
    "city": (
        "city",
        "dim_region",
        "city, cities, place, places, where is, where are, where do",
    ),
    "segment": ("segment", "fct_sales", "segment, segments, customer segment"),
    "customer": ("customer_id", "fct_sales", "customer, who"),
    "order": ("order_id", "fct_sales", "order"),
}

DIRECTIONS = {
    "DESC": "top, best, most, highest, largest, biggest, strong, strongest, leads, leading, rank",
    "ASC": "bottom, worst, least, fewest, lowest, smallest, weak, weakest",
}

# Superlatives that imply a measure: (measure, sort direction).
SUPERLATIVES = {
    "busiest": ("orders", "DESC"),
    "quietest": ("orders", "ASC"),
    "fastest": ("units", "DESC"),
    "slowest": ("units", "ASC"),
}

# Phrases for numeric comparisons and date bounds, keyed by SQL operator.
COMPARISONS = {
    ">": ">, above, over, more than, greater than, higher than, better than, beat, beats, exceed, exceeds, exceeded",
    "<": "<, below, under, less than, fewer than, lower than, worse than",
    ">=": ">=, at least, no less than",
    "<=": "<=, at most, no more than",
}
BOUNDS = {
    "<": "before, prior to",
    "<=": "until, up to",
    ">": "after",
    ">=": "since, starting",
}

# Change type: (comparison operator for its sign, trigger phrases).
CHANGES = {
    "rise": (">", "grow, grew, rise, rose, increase, increased, go up, went up"),
    "fall": (
        "<",
        "shrink, shrank, fall, fell, decline, declined, decrease, decreased, a drop, dropped, go down",
    ),
    "either": (None, "change, changed, growth"),
}

# Phrases that indicate the query intent.
HINTS = {
    "average": "average, mean",
    "count": "count, how many, number of",
    "each": "each, every, within",
    "per": "per",
    "loss": "loss, losses, lost money, lose money, unprofitable",
    "unsold": "unsold, never sold, not sold, nothing sold, no sales, without sales",
}
NEGATIONS = "not, except, excluding, without, outside, other than, apart from, but not"
LINKS = {"and": "and, or", "to": "to, -", "through": "through", "between": "between"}

MONTHS = "january february march april may june july august september october november december".split()
NUMBER = r"-?\d+(?:,\d{3})*(?:\.\d+)?%?"
NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()

# Words that request a write operation rather than a query.
COMMANDS = "add copy create delete drop export forget hide insert remember remove rename truncate update".split()

# Words that carry no meaning for the query.
STOP_WORDS = """
a all an are at belong bought by did do does during earn earned earns find for from give go had has have how in into
is it list made make many me move moves much name of on ordered our out please roughly s saw see sell sells show sold
split sum tell that the there total us was we went were what when where which with
""".split()

# Columns whose values a question can reference. If a value occurs in several columns, the first takes precedence.
DIMENSION_VALUE_COLUMNS = {
    "dim_date": ("day_name",),
    "dim_product": ("category", "subcategory", "product_code"),
    "dim_region": ("market", "country", "region", "city"),
}


def tokenize_text(column: str) -> Column:
    """Tokenize ``column`` into numbers, lowercase words, comparison operators and dashes between digits."""
    pattern = rf"(?<=\d)-(?=\d)|(?<![\p{{L}}\p{{N}}]){NUMBER}(?![\p{{L}}\p{{N}}])|[\p{{L}}\p{{N}}]+|[<>!]=|[<>%]"
    return F.regexp_extract_all(
        F.translate(F.lower(column), "–", "-"), F.lit(pattern), 0
    )


def build_vocabulary(star: StarSchema) -> DataFrame:
    """Return one row per ``phrase``, with its ``role``, ``name``, ``sql`` and ``source`` table.

    Combines the static entries with values read from the dimension tables, such as categories and countries.
    """
    dimensions = {
        "dim_date": star.read("dim_date"),
        "dim_product": PRODUCTS.known(star.read("dim_product")),
        "dim_region": REGIONS.known(star.read("dim_region")),
    }
    column_priority = [
        column for columns in DIMENSION_VALUE_COLUMNS.values() for column in columns
    ]
    values_df = (
        union_all(_dimension_values(df, table) for table, df in dimensions.items())
        .groupBy("source", "name", "value")
        .agg((-F.count("*")).alias("rarity"))
        .select(
            F.array_join(tokenize_text("value"), " ").alias("phrase"),
            F.lit("value").alias("role"),
            "name",
            F.format_string("'%s'", F.regexp_replace("value", r"['\\]", r"\\$0")).alias(
                "sql"
            ),
            "source",
            F.array_position(F.lit(column_priority), F.col("name")).alias("rank"),
            "rarity",
        )
    )
    schema = "phrase string, role string, name string, sql string, source string"
    static_df = create_local_dataframe(
        values_df.sparkSession, _static_entries(), schema
    ).withColumn("rank", F.lit(0))
    best_entry = F.min_by(
        F.struct("role", "name", "sql", "source"), F.struct("rank", "rarity", "sql")
    ).alias("meaning")
    phrases_df = union_all([static_df, values_df]).filter(F.col("phrase") != "")
    return phrases_df.groupBy("phrase").agg(best_entry).select("phrase", "meaning.*")


def _dimension_values(df: DataFrame, table: str) -> DataFrame:
    columns = list(DIMENSION_VALUE_COLUMNS[table])
    strings_df = df.select(
        F.lit(table).alias("source"),
        *(F.col(column).cast("string") for column in columns),
    )
    return strings_df.unpivot("source", columns, "name", "value").filter(
        F.isnotnull("value")
    )


def _static_entries() -> list[tuple]:
    entries = [
        *(
            (phrases, "measure", name, sql, "fct_sales")
            for name, (sql, phrases) in MEASURES.items()
        ),
        *(
            (phrases, "grouping", name, sql, source)
            for name, (sql, source, phrases) in GROUPINGS.items()
        ),
        *(
            (
                name.lower().replace("-", " "),
                "value",
                "segment",
                f"'{name}'",
                "fct_sales",
            )
            for name in SEGMENTS
        ),
        *(
            (phrases, "direction", sql, sql, None)
            for sql, phrases in DIRECTIONS.items()
        ),
        *(
            (word, "number", word, str(number), None)
            for number, word in enumerate(NUMBER_WORDS, start=1)
        ),
        *(
            (word, "direction", measure, sql, None)
            for word, (measure, sql) in SUPERLATIVES.items()
        ),
        *(
            (month, "value", "month_name", f"'{month.title()}'", "dim_date")
            for month in MONTHS
        ),
        *(
            (phrases, "comparison", sql, sql, None)
            for sql, phrases in COMPARISONS.items()
        ),
        *((phrases, "bound", sql, sql, None) for sql, phrases in BOUNDS.items()),
        *(
            (phrases, "change", name, sign, None)
            for name, (sign, phrases) in CHANGES.items()
        ),
        *((phrases, "link", name, None, None) for name, phrases in LINKS.items()),
        (NEGATIONS, "negation", "not", None, None),
        *((phrases, "hint", name, None, None) for name, phrases in HINTS.items()),
        *((word, "command", word, None, None) for word in COMMANDS),
        *((word, "filler", word, None, None) for word in (*STOP_WORDS, "belong to")),
    ]
    return [
        (phrase, *meaning)
        for phrases, *meaning in entries
        for phrase in phrases.split(", ")
    ]
