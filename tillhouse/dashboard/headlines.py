"""Compute KPIs for many filter selections at once.

Additive measures can be rolled up from partial aggregates. Distinct order and customer counts cannot, and
duplicating each sales line per selection would multiply the largest shuffle. Both jobs therefore shuffle
the order and customer ids first, and only then explode them to their matching selections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.dashboard.selection import EVERYTHING, FILTERS, NO_FILTER
from tillhouse.functions import measures as M
from tillhouse.functions.numbers import rounded_ratio, sum_or_zero
from tillhouse.models.star import StarSchema
from tillhouse.operators.frames import run_concurrently, union_all
from tillhouse.operators.lookup import lookup, prepare_lookup
from tillhouse.operators.running import add_row_numbers
from tillhouse.sources.scratch import materialize

CUBE_COLUMNS = ("order_year", *FILTERS)

_KPI_INPUT_COLUMNS = ("order_id", "customer_id", "revenue", "profit")
_SELECTIONS_PER_MASK = 64


def kpis_by_selection(star: StarSchema, selections: DataFrame) -> DataFrame:
    """Return the KPIs for each row of ``selections``, keyed by its unique ``filter_id``.

    Distinct selections are numbered consecutively. Every 64 form a ``block``, with one bit of the block's
    ``mask`` per selection. A sales line's bitmask marks the selections it matches, and the bitwise OR of
    an order's masks marks the selections that count the order.
    """
    requests_df = selections.select(
        "filter_id", _normalized_selection().alias("selection")
    )
    builders = {
        "selections": lambda: add_row_numbers(
            requests_df.select("selection").distinct(), ["selection"], "number"
        ),
        "lines": lambda: EVERYTHING.lines(star, *FILTERS).select(
            "order_date", *FILTERS, *_KPI_INPUT_COLUMNS
        ),
    }
    numbered_df, sales_df = run_concurrently(
        selections.sparkSession,
        lambda name: materialize(builders[name](), name),
        builders,
    )
    lines = with_masks(sales_df, numbered_df.select("selection.*", "number"))
    sums_df = lines.groupBy("block", "mask").agg(*_additive_measures())
    distinct_counts_df = (
        _unpivot_ids(lines, "block", "mask")
        .groupBy("is_order", "id", "block")
        .agg(F.bit_or("mask").alias("mask"))
        .groupBy("block", "mask")
        .agg(*_id_counts())
    )
    exploded_df = (
        union_all([sums_df, distinct_counts_df])
        .withColumn("bit", _explode_range(_SELECTIONS_PER_MASK))
        .filter(F.bit_get("mask", "bit") == 1)
        .withColumn("number", F.col("block") + F.col("bit"))
    )
    kpis = union_all([numbered_df, exploded_df]).groupBy("number")
    kpis = kpis.agg(F.max("selection").alias("selection"), *_kpi_measures())
    return prepare_lookup(requests_df, numbered_df, ["selection"])(kpis).drop(
        "selection", "number"
    )


def kpi_cube(star: StarSchema) -> DataFrame:
    """Return the KPIs for all 16 grouping sets of year, category, market and segment.

    ``rolled_up`` is the grouping id: it adds 8, 4, 2 and 1 respectively for each column that is rolled up,
    which distinguishes a total from a group whose key is null.
    """
    sales_df = EVERYTHING.lines(star, *FILTERS).withColumn(
        "order_year", F.year("order_date")
    )
    lines = materialize(sales_df.select(*CUBE_COLUMNS, *_KPI_INPUT_COLUMNS), "lines")
    cell = F.struct(*CUBE_COLUMNS).alias("cell")
    level = F.struct("rolled_up", *CUBE_COLUMNS).alias("level")
    cells_df = lines.groupBy(*CUBE_COLUMNS).agg(*_additive_measures()).select("*", cell)
    sums_df = materialize(_expand_grouping_sets(cells_df).select("*", level), "sums")
    group_ids_df = add_row_numbers(
        sums_df.select("level").distinct(), ["level"], "group"
    )
    sums_df = materialize(sums_df.join(group_ids_df, "level"), "numbered")
    cell_groups_df = materialize(
        sums_df.groupBy("cell").agg(F.collect_list("group").alias("groups")), "groups"
    )

    # Each id appears at most once per cell, so repartitioning by id is safe. An id's group numbers
    # are deduplicated within one small array, so no task holds sixteen copies of all its ids.
    id_cells_df = (
        _unpivot_ids(lines, *CUBE_COLUMNS)
        .distinct()
        .repartition("is_order", "id")
        .select("is_order", "id", cell)
    )
    distinct_counts_df = (
        lookup(
            id_cells_df,
            cell_groups_df,
            ["cell"],
            "inner",
            skewed_like=lines.select(cell),
        )
        .groupBy("is_order", "id")
        .agg(F.array_distinct(F.flatten(F.collect_list("groups"))).alias("groups"))
        .select("is_order", F.explode_outer("groups").alias("group"))
        .groupBy("group")
        .agg(*_id_counts())
    )
    kpis = union_all([sums_df, distinct_counts_df]).groupBy("group")
    kpis = kpis.agg(
        F.max("level").alias("level"),
        F.sum("line_count").alias("sales_count"),
        *_kpi_measures(),
    )
    return kpis.select("level.*", *kpis.drop("group", "level").columns)


def with_masks(lines: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each sales line once per ``block`` with a matching selection, with a ``mask`` of the matches.

    Starts from the bitmask for the line's order date and clears the selections that filter on a different value.
    """
    selections = selections.withColumn(
        "bit", F.pmod("number", _SELECTIONS_PER_MASK).cast("int")
    ).withColumns(
        {"block": F.col("number") - F.col("bit"), "mask": F.expr("shiftleft(1L, bit)")}
    )
    day_masks_df = _masks_by_day(selections, lines.select("order_date").distinct())
    lines = lookup(lines, day_masks_df, ["order_date"], "inner").select(
        "*", F.inline("blocks")
    )
    mask = F.col("mask")
    for name in FILTERS:
        value_masks_df = selections.groupBy("block", name).agg(
            F.bit_or("mask").alias(f"this_{name}")
        )
        lines = lookup(lines, value_masks_df, ["block", name])
        mask = mask.bitwiseAND(
            F.col(f"any_{name}").bitwiseOR(F.zeroifnull(f"this_{name}"))
        )
    return lines.withColumn("mask", mask).filter(F.col("mask") != 0)


def _normalized_selection() -> Column:
    """Return a struct of the row's date range and filter values, with every "no filter" value normalized to null."""
    filter_values = (
        F.when(~F.col(name).isin(*NO_FILTER), F.col(name)).alias(name)
        for name in FILTERS
    )
    return F.struct("start_date", "end_date", *filter_values)


def _masks_by_day(selections: DataFrame, days: DataFrame) -> DataFrame:
    """Return bitmasks per day and block: the selections covering that day, and the subset leaving each filter unset.

    Only ``days`` with sales are included, however wide a selection's date range is. They are collected into
    one array per year to keep both the number and the size of the arrays small.
    """
    start = F.col("start_date")
    end = F.col("end_date")
    days_by_year_df = days.groupBy(F.year("order_date").alias("year")).agg(
        F.collect_list("order_date").alias("days")
    )
    calendar = days_by_year_df.toArrow()
    days_by_year_df = days.sparkSession.createDataFrame(
        calendar, days_by_year_df.schema
    )
    years = F.lit(calendar["year"].to_pylist()).cast("array<int>")
    years_in_range = F.filter(
        years, lambda year: year.between(F.year(start), F.year(end))
    )
    wildcard_masks = (
        F.bit_or(F.when(F.isnull(name), F.col("mask")).otherwise(0)).alias(
            f"any_{name}"
        )
        for name in FILTERS
    )
    masks_df = (
        lookup(
            selections.withColumn("year", F.explode(years_in_range)),
            days_by_year_df,
            ["year"],
            "inner",
        )
        .withColumn(
            "order_date",
            F.explode(F.filter("days", lambda day: day.between(start, end))),
        )
        .groupBy("order_date", "block")
        .agg(F.bit_or("mask").alias("mask"), *wildcard_masks)
    )
    blocks = F.collect_list(F.struct(*masks_df.drop("order_date").columns))
    return materialize(
        masks_df.groupBy("order_date").agg(blocks.alias("blocks")), "days"
    )


def _expand_grouping_sets(cells_df: DataFrame) -> DataFrame:
    grouping_columns = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(CUBE_COLUMNS))
    }
    return cells_df.withColumn(
        "rolled_up", _explode_range(2 ** len(CUBE_COLUMNS))
    ).withColumns(grouping_columns)


def _explode_range(end: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(end - 1)))


def _unpivot_ids(lines: DataFrame, *key_columns: str) -> DataFrame:
    """Unpivot each sales line's non-null order and customer ids into rows with the columns ``is_order`` and ``id``."""
    ids_df = lines.unpivot(
        list(key_columns), ["order_id", "customer_id"], "kind", "id"
    ).filter(F.isnotnull("id"))
    return ids_df.select(
        *key_columns, (F.col("kind") == "order_id").alias("is_order"), "id"
    )


def _id_counts() -> list[Column]:
    return [
        F.count_if("is_order").alias("orders"),
        F.count_if(~F.col("is_order")).alias("customers"),
    ]


def _additive_measures() -> list[Column]:
    return [
        M.line_count(),
        F.count_if(F.col("profit") > 0).alias("profitable_lines"),
        M.revenue(),
        M.profit(),
    ]


def _kpi_measures() -> list[Column]:
    return [
        M.revenue(),
        M.profit(),
        M.profit_margin().alias("margin"),
        sum_or_zero("orders").alias("orders"),
        sum_or_zero("customers").alias("customers"),
        rounded_ratio(F.sum("profitable_lines") * 100, F.sum("line_count"), 2).alias(
            "profitable_sales_percentage"
        ),
    ]
