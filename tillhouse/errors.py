"""Exceptions that callers are expected to handle."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised by a failed Spark action. PySpark converts only some JVM exceptions.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


class TillhouseError(Exception):
    """Base class for this library's exceptions."""


class MissingSettingError(TillhouseError, ValueError):
    """A required setting is missing or empty."""


class InvalidSettingError(TillhouseError, ValueError):
    """A setting is not recognized by the job, or its value cannot be parsed."""


class MissingTableError(TillhouseError, LookupError):
    """A required table cannot be opened or is missing a declared column."""


class ConcurrentWriteError(TillhouseError):
    """Another run is writing to the same table or warehouse."""


class CatalogConflictError(TillhouseError):
    """A table cannot be published because its name conflicts with an unrelated catalog entry."""


class RejectedStatementError(TillhouseError, ValueError):
    """An ad-hoc statement is not a read-only query over approved tables."""


class QueryTimeoutError(TillhouseError, TimeoutError):
    """An ad-hoc statement was cancelled because it exceeded the timeout."""


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, omitting Spark's stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
