"""Validate that untrusted SQL is a read-only query over approved tables.

Validation uses Spark's own parser, so comments, quoting and keywords inside literals cannot bypass it.
The statement is never analysed or executed during validation. Anything unrecognised is rejected.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.ask.catalog import APPROVED_TABLES
from tillhouse.ask.parsing import Parser
from tillhouse.ask.rules import Rules, Verdict
from tillhouse.errors import RejectedStatementError
from tillhouse.session import clone_session

DEFAULT_MAX_ROWS = 100
EMPTY_STATEMENT_MESSAGE = "The statement is empty"

# Spark requires LIMIT to fit in a signed 32-bit integer.
_MAX_LIMIT = 2**31 - 1

_LOCKED_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.caseSensitive": "false",
    # Substitution would let '${env:NAME}' read environment variables from inside a literal.
    "spark.sql.variable.substitute": "false",
    # A hint could broadcast the entire fact table or force it into a single partition.
    "spark.sql.optimizer.disableHints": "true",
    # Ad-hoc joins are not salted, so AQE must split skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


class QueryGuard:
    """Validates SQL statements and runs the accepted ones in an isolated session.

    That session shares the caller's catalog and tuning settings, but not its temporary views or functions.
    """

    def __init__(
        self,
        spark: SparkSession,
        max_rows: int = DEFAULT_MAX_ROWS,
        tables: Collection[str] = APPROVED_TABLES,
    ):
        if max_rows < 1:
            raise ValueError("max_rows must be at least 1")
        self.session = clone_session(spark, _LOCKED_SETTINGS)
        self.parser = Parser(self.session)
        self.rules = Rules(max_rows, frozenset(tables), self.parser.functions())

    def judge(self, statement: str | None) -> Verdict:
        """Validate ``statement`` without executing it. Referenced tables do not need to exist."""
        if not (statement or "").strip():
            return Verdict(reason=EMPTY_STATEMENT_MESSAGE)
        try:
            return self.rules.judge(self.parser.tree(statement))
        except RejectedStatementError as error:
            return Verdict(reason=str(error))

    def query(self, statement: str | None) -> DataFrame:
        """Return the query result with the row cap applied after any ordering. Raise if the statement is rejected."""
        return self._with_limit_lowered(statement, self.rules.max_rows).limit(
            self.rules.max_rows
        )

    def uncapped(self, statement: str | None) -> DataFrame:
        """Return the query result without the row cap, for jobs that aggregate it and never expose its rows."""
        return self._with_limit_lowered(statement, _MAX_LIMIT)

    def _with_limit_lowered(self, statement: str | None, max_limit: int) -> DataFrame:
        verdict = self.judge(statement)
        if not verdict.accepted:
            raise RejectedStatementError(verdict.reason)
        if verdict.limit is not None:
            statement = self.parser.with_limit(statement, min(verdict.limit, max_limit))
        return self.session.sql(statement)
