"""Evaluate generated SQL by comparing query results, since different statements can be equally correct."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tillhouse.ask.answers import (
    APPROVAL_RESPONSES,
    QueryLimits,
    deadline,
    map_distinct_statements,
    with_numbered_columns,
)
from tillhouse.ask.guard import QueryGuard
from tillhouse.errors import (
    SPARK_ERRORS,
    QueryTimeoutError,
    RejectedStatementError,
    summarize_error,
)
from tillhouse.operators.frames import create_local_dataframe

# Values of all numeric types are rounded to this many decimal places before comparison.
_DECIMAL_PLACES = 4


def load_benchmark_questions(spark: SparkSession) -> DataFrame:
    """Load the versioned question sets bundled with the library, with the expected SQL for each question."""
    question_sets = json.loads(
        resources.files(__package__).joinpath("questions.json").read_text()
    )
    rows = [
        (version, question_id, entry["question"], entry["expected_sql"])
        for version, questions in question_sets.items()
        for question_id, entry in enumerate(questions, start=1)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "question_set string, question_id bigint, question string, expected_sql string",
    )


def approved_questions(requests: DataFrame) -> DataFrame:
    """Build a question set from approved user requests, using the approved SQL as ground truth."""
    approved = requests.filter(
        F.col("approval").rlike(rf"(?iU)^\s*({'|'.join(APPROVAL_RESPONSES)})\s*$")
    )
    return approved.select(
        F.lit("approved-requests").alias("question_set"),
        F.col("request_id").alias("question_id"),
        "question",
        F.col("proposed_sql").alias("expected_sql"),
    )


def score_generated_sql(
    guard: QueryGuard, drafts: DataFrame, limits: QueryLimits = QueryLimits()
) -> DataFrame:
    """Execute ``generated_sql`` and ``expected_sql`` without the row cap and score how well their results match.

    ``outcome`` is ``correct`` if some permutation of the generated columns gives exactly the expected rows,
    ``partly_correct`` if the results differ but some columns match by value, and otherwise ``wrong``,
    ``abstained``, ``rejected`` or ``failed``. ``column_recall`` is the fraction of expected columns matched.
    If the expected SQL is rejected or fails, the question is ``unscorable`` and ``problem`` gives the reason.
    """

    def compare_results(expected_sql: str, generated_sql: str) -> tuple:
        try:
            with deadline(guard.session, limits.seconds):
                expected = _ResultFingerprint(guard.uncapped(expected_sql))
        except (RejectedStatementError, QueryTimeoutError, *SPARK_ERRORS) as error:
            return "unscorable", None, None, None, summarize_error(error)
        try:
            with deadline(guard.session, limits.seconds):
                generated = _ResultFingerprint(guard.uncapped(generated_sql))
                is_correct = generated.has_rows_of(expected)
        except RejectedStatementError as error:
            return (
                "rejected" if generated_sql else "abstained",
                0.0,
                expected.row_count,
                None,
                summarize_error(error),
            )
        except (QueryTimeoutError, *SPARK_ERRORS) as error:
            return "failed", 0.0, expected.row_count, None, summarize_error(error)
        matched_count = (Counter(expected.columns) & Counter(generated.columns)).total()
        recall = (
            matched_count / len(expected.columns)
            if is_correct or expected.row_count
            else 0.0
        )
        outcome = "correct" if is_correct else "partly_correct" if recall else "wrong"
        return outcome, recall, expected.row_count, generated.row_count, None

    result_schema = "outcome string, column_recall double, expected_rows bigint, generated_rows bigint, problem string"
    return map_distinct_statements(
        drafts, ["expected_sql", "generated_sql"], compare_results, result_schema
    )


def compute_accuracy(scores: DataFrame) -> DataFrame:
    """Compute coverage (fraction answered) and accuracy per question set, excluding unscorable questions."""
    outcome = F.col("outcome")
    return (
        scores.filter(outcome != "unscorable")
        .groupBy("question_set")
        .agg(
            F.avg((outcome != "abstained").cast("double")).alias("set_coverage"),
            F.avg((outcome == "correct").cast("double")).alias("set_accuracy"),
        )
    )


class _ResultFingerprint:
    """Checksums (sums of hashes) of a query result, independent of row order and column names."""

    def __init__(self, result: DataFrame):
        self._result = with_numbered_columns(result)
        self._cells = [_cell_hash(field) for field in self._result.schema]
        col_indices = range(len(self._cells))
        column_sets = [
            *([i] for i in col_indices),
            *(col_indices[: i + 1] for i in col_indices),
        ]
        self.row_count, *checksums = self._result.agg(
            F.count("*"), *map(self._sum, column_sets)
        ).first()
        self.columns = checksums[: len(col_indices)]
        self._prefixes = checksums[len(col_indices) :]

    def has_rows_of(self, expected: _ResultFingerprint) -> bool:
        """Return whether a single column permutation, applied to all rows, gives the ``expected`` rows."""
        if self.row_count != expected.row_count or Counter(self.columns) != Counter(
            expected.columns
        ):
            return False
        return self._prefixes == expected._prefixes or self._extends_to_match(
            [], expected
        )

    def _extends_to_match(
        self, prefix: list[int], expected: _ResultFingerprint
    ) -> bool:
        """Return whether ``prefix`` can be extended to a column permutation that matches ``expected``.

        Backtracks over columns with equal checksums, pruning candidates whose prefix checksum does not match.
        """
        if len(prefix) == len(self.columns):
            return True
        target = expected.columns[len(prefix)]
        candidates = [
            [*prefix, i]
            for i, checksum in enumerate(self.columns)
            if checksum == target and i not in prefix
        ]
        if len(candidates) == 1 and len(candidates[0]) < len(self.columns):
            return self._extends_to_match(candidates[0], expected)
        checksums = self._result.agg(*map(self._sum, candidates)).first()
        matches = (
            candidate
            for candidate, checksum in zip(candidates, checksums, strict=True)
            if checksum == expected._prefixes[len(prefix)]
        )
        return any(self._extends_to_match(candidate, expected) for candidate in matches)

    def _sum(self, col_indices: Sequence[int]) -> Column:
        return F.sum(
            F.xxhash64(*(self._cells[i] for i in col_indices)).cast("decimal(28,0)")
        )


def _cell_hash(field: StructField) -> Column:
    value = F.col(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    return F.xxhash64(
        F.round(value.cast("double"), _DECIMAL_PLACES)
        if is_numeric
        else value.cast("string")
    )
