"""Validate and execute SQL requests, individually or in batches."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.ask.catalog import stored_approved_tables
from tillhouse.ask.guard import DEFAULT_MAX_ROWS, EMPTY_STATEMENT_MESSAGE, QueryGuard
from tillhouse.ask.rules import Verdict
from tillhouse.errors import (
    SPARK_ERRORS,
    QueryTimeoutError,
    RejectedStatementError,
    summarize_error,
)
from tillhouse.operators.frames import run_concurrently, create_local_dataframe
from tillhouse.operators.lookup import lookup
from tillhouse.sources.catalog import publish
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.shipping import ship_library
from tillhouse.sources.warehouse import Warehouse

# Responses that count as approval after trimming and lowercasing.
APPROVAL_RESPONSES = ("y", "yes")

# Leading keywords that identify a statement as a command rather than a query.
_COMMAND_PATTERN = (
    r"(?i)^\s*(add|alter|analyze|begin|cache|call|create|declare|delete|desc|describe|drop|execute|explain|grant"
    r"|insert|load|merge|refresh|replace|reset|set|show|truncate|uncache|update|use)\b"
)
_STATEMENT_BATCH_SIZE = 128
_VERDICT_SCHEMA = "accepted boolean, row_cap int, relations string, reason string"


@dataclass(frozen=True)
class QueryLimits:
    """Per-statement timeout and maximum result size as text. A statement fails if it exceeds either."""

    seconds: float = 600
    result_bytes: int = 1 << 20


@dataclass(frozen=True)
class Answer:
    """Outcome of a request. ``status`` is ``rejected``, ``declined``, ``failed`` or ``executed``.

    Only ``executed`` has a result. Values in ``rows`` are cast to strings for display.
    """

    status: str
    problem: str | None = None
    columns: list[str] | None = None
    rows: list[list[str | None]] | None = None


def create_guard(warehouse: Warehouse, max_rows: int = DEFAULT_MAX_ROWS) -> QueryGuard:
    """Publish the warehouse's approved tables to the ``gold`` schema and return a guard for them."""
    publish(warehouse, stored_approved_tables(warehouse))
    return QueryGuard(warehouse.spark, max_rows)


def execute_if_approved(
    guard: QueryGuard,
    statement: str | None,
    approval: str | None,
    limits: QueryLimits = QueryLimits(),
) -> Answer:
    """Execute ``statement`` if it passes validation and a user approved it. Approval never bypasses validation."""
    verdict = guard.judge(statement)
    if not verdict.accepted:
        return Answer("rejected", verdict.reason)
    if (approval or "").strip().lower() not in APPROVAL_RESPONSES:
        return Answer("declined")
    try:
        with deadline(guard.session, limits.seconds):
            result = guard.query(statement)
            rows = _collect_text_rows(result, limits.result_bytes)
    except (*SPARK_ERRORS, QueryTimeoutError) as error:
        return Answer("failed", summarize_error(error))
    if None in rows:
        return Answer(
            "failed", f"The result is larger than {limits.result_bytes} bytes"
        )
    return Answer("executed", None, result.columns, rows)


@contextmanager
def deadline(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel Spark jobs started by this thread inside the block after ``seconds``. Other jobs are unaffected."""
    sc = spark.sparkContext
    job_tag = f"statement-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Keep cancelling: a query runs as several jobs, and the timeout may fire between two of them.
        while not finished.wait(0.2 if timed_out.is_set() else seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except SPARK_ERRORS as error:
        if timed_out.is_set():
            raise QueryTimeoutError(
                f"The statement was cancelled after {seconds:g} seconds"
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)


def with_numbered_columns(df: DataFrame) -> DataFrame:
    """Rename columns by position so that those with arbitrary or duplicate names can be selected safely."""
    return df.toDF(*(f"column_{position}" for position in range(len(df.columns))))


def validate_requests(
    guard: QueryGuard, requests: DataFrame, sql_col: str = "proposed_sql"
) -> DataFrame:
    """Validate the statement in ``sql_col`` and add the verdict columns to each request.

    Blank statements and obvious commands are rejected on the executors without parsing. Each remaining
    distinct statement is parsed once on the driver; the rules are then applied to the parse trees on the executors.
    """
    rules = guard.rules
    sql_text = F.coalesce(sql_col, F.lit(""))
    ship_library(requests.sparkSession)

    def parse(statement: str) -> tuple:
        try:
            return guard.parser.tree(statement), None
        except RejectedStatementError as error:
            return None, str(error)

    @F.udf(_VERDICT_SCHEMA, useArrow=True)
    def validate_tree(tree: str | None, reason: str | None) -> tuple:
        verdict = rules.judge(tree) if tree else Verdict(reason=reason)
        return (
            verdict.accepted,
            verdict.row_cap,
            ",".join(verdict.relations) or None,
            verdict.reason,
        )

    rejection_reason = F.when(~sql_text.rlike(r"(?U)\S"), EMPTY_STATEMENT_MESSAGE).when(
        sql_text.rlike(_COMMAND_PATTERN), "Only queries are allowed"
    )
    keyed_df = requests.withColumns(
        {"refusal": rejection_reason, "digest": _hash_arguments([sql_col])}
    )
    trees = _apply_handler(
        keyed_df.filter(F.isnull("refusal")),
        [sql_col],
        parse,
        "tree string, reason string",
    )
    verdicts = trees.select(
        "digest", validate_tree("tree", "reason").alias("verdict")
    ).select("digest", "verdict.*")
    verdict_cols = {
        "accepted": F.coalesce("accepted", F.lit(False)),
        "reason": F.coalesce("refusal", "reason"),
    }
    return (
        lookup(keyed_df, materialize(verdicts, "verdicts"), ["digest"])
        .withColumns(verdict_cols)
        .drop("digest", "refusal")
    )


def execute_requests(
    guard: QueryGuard, requests: DataFrame, limits: QueryLimits = QueryLimits()
) -> DataFrame:
    """Execute requests and add their status, plus column names and capped rows for those run within ``limits``.

    Statements run sequentially so that a long-running query cannot cause the others to time out.
    """

    def execute(statement: str, approval: str) -> tuple:
        result = execute_if_approved(guard, statement, approval, limits)
        return result.status, result.problem, result.columns, result.rows

    result_schema = "status string, problem string, result_columns array<string>, result_rows array<array<string>>"
    return map_distinct_statements(
        requests, ["proposed_sql", "approval"], execute, result_schema, in_turn=True
    )


def map_distinct_statements(
    requests: DataFrame,
    input_cols: list[str],
    handler: Callable[..., tuple],
    result_schema: str,
    in_turn: bool = False,
) -> DataFrame:
    """Call ``handler`` once per distinct combination of ``input_cols`` and join the results back.

    Parsing SQL and submitting jobs require a SparkSession, which executors do not have. Distinct statements
    are therefore streamed to the driver in batches, and each batch is written before the next is fetched.
    Nulls are passed as empty strings. ``result_schema`` is the DDL schema of the tuple ``handler`` returns.
    Calls run concurrently unless ``in_turn`` is set.
    """
    results = _apply_handler(requests, input_cols, handler, result_schema, in_turn)
    return lookup(
        requests.withColumn("digest", _hash_arguments(input_cols)), results, ["digest"]
    ).drop("digest")


def _apply_handler(
    requests: DataFrame,
    input_cols: list[str],
    handler: Callable[..., tuple],
    result_schema: str,
    in_turn: bool = False,
) -> DataFrame:
    def process_row(row: Row) -> tuple:
        return row.digest, *handler(*row.arguments)

    spark = requests.sparkSession
    distinct_args = requests.select(
        _hash_arguments(input_cols).alias("digest"),
        _handler_arguments(input_cols).alias("arguments"),
    ).distinct()
    scratch_path = create_scratch_folder(spark, "statements")
    schema = f"digest string, {result_schema}"
    for batch in batched(distinct_args.toLocalIterator(), _STATEMENT_BATCH_SIZE):
        results = (
            map(process_row, batch)
            if in_turn
            else run_concurrently(spark, process_row, batch)
        )
        create_local_dataframe(spark, results, schema).write.mode("append").parquet(
            scratch_path
        )
    return spark.read.schema(schema).parquet(scratch_path)


def _handler_arguments(input_cols: list[str]) -> Column:
    return F.array(*(F.coalesce(name, F.lit("")) for name in input_cols))


def _hash_arguments(input_cols: list[str]) -> Column:
    return F.sha2(F.to_json(_handler_arguments(input_cols)), 256)


def _collect_text_rows(
    limited_df: DataFrame, max_bytes: int
) -> list[list[str | None] | None]:
    """Collect a row-limited result as strings.

    The total size is computed on an executor. If it exceeds ``max_bytes``, every row is returned as ``None``.
    """
    numbered_df = with_numbered_columns(limited_df)
    text_df = numbered_df.select(
        F.array(*(F.col(name).cast("string") for name in numbered_df.columns)).alias(
            "cells"
        )
    )
    total_bytes = F.sum(F.octet_length(F.array_join("cells", " "))).over(
        Window.partitionBy()
    )
    return [
        row[0]
        for row in text_df.select(
            F.when(total_bytes <= max_bytes, F.col("cells"))
        ).collect()
    ]
