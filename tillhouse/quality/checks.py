"""Data quality checks, and a runner that evaluates any number of them in one scan per model.

Each check defines candidate values and a failure condition. The runner counts the candidates of all
checks in a single aggregation. As a result, foreign keys are validated without a join, skewed values are
partially aggregated before the shuffle, and rows with no candidate values are never shuffled.

Materialized models (``stored``) are cheap to rescan, so each key column is aggregated separately in its
native type, and the remaining checks read only the rows that match at least one of their conditions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.models.lineage import TableReader
from tillhouse.operators.frames import create_local_dataframe, union_all

ERROR = "error"
WARN = "warn"

CHECK_COLUMNS = ("model", "column_name", "test", "severity")

_ALL_ROWS = "true"


class ValueSource(NamedTuple):
    """The non-null values of an SQL ``expression`` in the rows of ``model`` that match ``condition``."""

    model: str
    expression: str
    condition: str = _ALL_ROWS


@dataclass(frozen=True)
class Check:
    """Definition of a data quality check.

    A candidate value from ``suspects`` fails if it occurs in more than ``allowed_rows`` rows and is not in
    ``parent``. It counts as one failure, or as one failure per row if ``counts_rows`` is set.
    """

    model: str
    column_name: str
    test: str
    suspects: tuple[ValueSource, ...]
    parent: ValueSource | None = None
    allowed_rows: int = 0
    counts_rows: bool = True
    severity: str = ERROR

    @property
    def models(self) -> set[str]:
        """All models that must exist for the check to run."""
        return {source.model for source in (*self.suspects, self.parent) if source}


def not_null(model: str, column: str) -> Check:
    """Build a check that counts rows where ``column`` is null."""
    return Check(
        model,
        column,
        "not_null",
        (ValueSource(model, "'(null)'", f"{column} IS NULL"),),
    )


def unique(model: str, column: str, *extra_sources: ValueSource) -> Check:
    """Build a check that counts distinct non-null values duplicated in the union of ``column`` and ``extra_sources``."""
    return Check(
        model,
        column,
        "unique",
        (ValueSource(model, column), *extra_sources),
        allowed_rows=1,
        counts_rows=False,
    )


def accepted_values(model: str, column: str, accepted: Sequence[str | bool]) -> Check:
    """Build a check that counts distinct non-null values not in ``accepted``."""
    invalid_values = ValueSource(
        model, column, f"{column} NOT IN ({', '.join(map(repr, accepted))})"
    )
    return Check(model, column, "accepted_values", (invalid_values,), counts_rows=False)


def relationships(
    model: str, column: str, parent: ValueSource, severity: str = ERROR
) -> Check:
    """Build a referential integrity check that counts rows whose non-null value is missing from ``parent``."""
    return Check(
        model,
        column,
        "relationships",
        (ValueSource(model, column),),
        parent,
        severity=severity,
    )


def no_rows_where(model: str, test: str, conditions: dict[str, str]) -> Check:
    """Build a check that counts rows matching any of the named SQL ``conditions``."""
    violations = ", ".join(
        f"IF({condition}, {name!r}, NULL)" for name, condition in conditions.items()
    )
    return Check(
        model,
        "*",
        test,
        (
            ValueSource(
                model, f"concat_ws(',', {violations})", " OR ".join(conditions.values())
            ),
        ),
    )


def run_checks(
    read: TableReader, checks: Sequence[Check], stored: bool = False
) -> DataFrame:
    """Return one row per check: ``model``, ``column_name``, ``test``, ``severity`` and ``failures``."""
    failures_df = get_failing_values(read, checks, stored)
    return (
        union_all(
            [_build_check_metadata(failures_df.sparkSession, checks), failures_df]
        )
        .groupBy(*CHECK_COLUMNS)
        .agg(sum_or_zero("failures").alias("failures"))
    )


def get_failing_values(
    read: TableReader, checks: Sequence[Check], stored: bool = False
) -> DataFrame:
    """Return one row per check and failing ``value`` (cast to string), with its ``row_count`` and ``failures``."""
    candidate_count = F.sum(F.when(F.col("in_parent"), 0).otherwise(F.col("rows")))
    counts_df = (
        union_all(_iter_value_counts(read, checks, stored))
        .groupBy("check_number", "value")
        .agg(
            F.coalesce(candidate_count, F.lit(0)).alias("row_count"),
            F.bool_or("in_parent").alias("in_parent"),
        )
    )
    return (
        counts_df.join(
            F.broadcast(_build_check_metadata(counts_df.sparkSession, checks)),
            "check_number",
        )
        .filter((F.col("row_count") > F.col("allowed_rows")) & ~F.col("in_parent"))
        .withColumn(
            "failures", F.when(F.col("counts_rows"), F.col("row_count")).otherwise(1)
        )
        .select(*CHECK_COLUMNS, "value", "row_count", "failures")
    )


def verdicts(results_df: DataFrame) -> DataFrame:
    """Count passed, warned and failed checks per model, and flag whether the overall run passed."""
    has_failures = F.col("failures") > 0
    summary_df = results_df.groupBy("model").agg(
        F.count("*").cast("int").alias("checks"),
        F.count_if(~has_failures).cast("int").alias("passed"),
        F.count_if(has_failures & (F.col("severity") == WARN))
        .cast("int")
        .alias("warned"),
        F.count_if(has_failures & (F.col("severity") == ERROR))
        .cast("int")
        .alias("failed"),
        F.sum("failures").alias("failures"),
    )
    # The unpartitioned window is safe: there is only one row per model.
    return summary_df.withColumn(
        "run_ok", F.sum("failed").over(Window.partitionBy()) == 0
    )


def _build_check_metadata(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    return create_local_dataframe(
        spark,
        [
            (
                index,
                check.model,
                check.column_name,
                check.test,
                check.severity,
                check.allowed_rows,
                check.counts_rows,
            )
            for index, check in enumerate(checks)
        ],
        "check_number int, model string, column_name string, test string, severity string,"
        " allowed_rows int, counts_rows boolean",
    )


def _iter_value_counts(
    read: TableReader, checks: Sequence[Check], stored: bool
) -> Iterator[DataFrame]:
    """Yield partial counts of candidate and parent values: ``check_number``, ``in_parent``, ``value`` and ``rows``."""
    sources = []
    for index, check in enumerate(checks):
        if stored and [source.condition for source in check.suspects] == [_ALL_ROWS]:
            yield _count_candidate_values(read, index, check)
        else:
            sources += [(index, False, source) for source in check.suspects]
    sources += [
        (index, True, check.parent)
        for index, check in enumerate(checks)
        if check.parent
    ]
    for model in dict.fromkeys(source.model for _, _, source in sources):
        stack_exprs = [
            f"{index}, {in_parent}, IF({source.condition}, CAST({source.expression} AS STRING), NULL)"
            for index, in_parent, source in sources
            if source.model == model
        ]
        df = read(model)
        if stored:
            df = df.filter(
                " OR ".join(
                    f"({source.condition})"
                    for _, _, source in sources
                    if source.model == model
                )
            )
        stacked_df = df.selectExpr(
            f"stack({len(stack_exprs)}, {', '.join(stack_exprs)}) AS (check_number, in_parent, value)"
        )
        yield stacked_df.filter(F.isnotnull("value")).withColumn("rows", F.lit(1))


def _count_candidate_values(
    read: TableReader, check_number: int, check: Check
) -> DataFrame:
    """Count rows per value for a check on one unfiltered column, keeping only counts above ``allowed_rows``."""
    (source,) = check.suspects
    counts_df = (
        read(source.model)
        .selectExpr(f"{source.expression} AS value")
        .groupBy("value")
        .count()
    )
    candidates_df = counts_df.filter(
        F.isnotnull("value") & (F.col("count") > check.allowed_rows)
    )
    return candidates_df.selectExpr(
        f"{check_number} AS check_number",
        "false AS in_parent",
        "CAST(value AS STRING) AS value",
        "count AS rows",
    )
