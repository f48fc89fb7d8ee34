"""Parse SQL statements with Spark's parser and serialize the parse tree to JSON that any task can inspect.

Spark's ``toJSON`` is not sufficient for validation: it omits window definitions and table options, and
renders quoted identifiers ambiguously. The tree is therefore serialized field by field, regardless of type.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tillhouse.ask.rules import ABOVE_THE_LIMIT
from tillhouse.errors import SPARK_ERRORS, RejectedStatementError, summarize_error

# Fields of these types hold node metadata (source position, tags and caches), not statement content.
_IGNORED_JVM_TYPES = (
    "org.apache.spark.sql.catalyst.trees.Origin",
    "org.apache.spark.util.BestEffortLazyVal",
    "org.apache.spark.util.TransientBestEffortLazyVal",
    "org.apache.spark.util.collection.BitSet",
    "scala.collection.mutable.Map",
)
# Values of these types cannot contain expressions, so they are serialized as strings.
_LEAF_JVM_TYPES = (
    "scala.Enumeration$Value",
    "scala.runtime.BoxedUnit",
    "org.apache.spark.sql.types.DataType",
    "org.apache.spark.sql.types.Decimal",
    "org.apache.spark.unsafe.types.UTF8String",
)


class Parser:
    """Parses SQL using the configuration of ``session``, without analysing or executing it."""

    def __init__(self, session: SparkSession):
        self._session = session
        self._state = session._jsparkSession.sessionState()
        self._parser = self._state.sqlParser()
        self._writer = _create_plan_serializer(session)

    def functions(self) -> frozenset[str]:
        """Return the names of the functions registered in the session."""
        return frozenset(
            self._state.functionRegistry()
            .listFunction()
            .mkString(" ")
            .replace("`", "")
            .split()
        )

    def tree(self, statement: str) -> str:
        """Return the parse tree of ``statement`` as JSON, with each node's class name in ``@class``."""
        try:
            return self._writer.writeValueAsString(self._plan(statement))
        except SPARK_ERRORS as error:
            raise RejectedStatementError(
                "The statement is too deeply nested or too unusual to be judged"
            ) from error

    def with_limit(self, statement: str, limit: int) -> str:
        """Return ``statement`` with its outermost LIMIT set to ``limit``. The clause must already exist."""
        plan = self._plan(statement)
        while plan.nodeName() in ABOVE_THE_LIMIT:
            plan = plan.child()
        origin = plan.limitExpr().origin()
        return f"{statement[: origin.startIndex().get()]} {limit} {statement[origin.stopIndex().get() + 1 :]}"

    def _plan(self, statement: str) -> JavaObject:
        try:
            with _use_active_session(self._session):
                return self._parser.parsePlan(statement)
        except SPARK_ERRORS as error:
            raise RejectedStatementError(
                f"Not one well-formed statement: {summarize_error(error)}"
            ) from error


def _create_plan_serializer(session: SparkSession) -> JavaObject:
    def jackson(name: str) -> JavaObject:
        return getattr(session._jvm, f"com.fasterxml.jackson.{name}")

    java_class = getattr(session._jvm, "java.lang.Class").forName
    accessor = jackson("annotation.PropertyAccessor")
    visibility = jackson("annotation.JsonAutoDetect$Visibility")
    mapper = jackson("databind.ObjectMapper")()
    leaf_module = jackson("databind.module.SimpleModule")()
    mapper.setVisibility(accessor.ALL, visibility.NONE).setVisibility(
        accessor.FIELD, visibility.ANY
    )
    mapper.configure(jackson("databind.MapperFeature").USE_ANNOTATIONS, False)
    # Shared constants such as FALSE hold a self-reference once any query has used them.
    feature = jackson("databind.SerializationFeature")
    mapper.disable(feature.FAIL_ON_SELF_REFERENCES).enable(
        feature.WRITE_SELF_REFERENCES_AS_NULL
    )
    mapper.disable(feature.FAIL_ON_EMPTY_BEANS)
    mapper.activateDefaultTypingAsProperty(
        mapper.getPolymorphicTypeValidator(),
        jackson("databind.ObjectMapper$DefaultTyping").EVERYTHING,
        "@class",
    )
    for name in _IGNORED_JVM_TYPES:
        mapper.configOverride(java_class(name)).setIsIgnoredType(True)
    for name in _LEAF_JVM_TYPES:
        leaf_module.addSerializer(
            java_class(name), jackson("databind.ser.std.ToStringSerializer").instance
        )
    for container in ("Iterable", "Map", "Option"):
        mapper.registerModule(
            getattr(jackson(f"module.scala.{container}Module$"), "MODULE$")
        )
    return mapper.registerModule(leaf_module)


@contextmanager
def _use_active_session(session: SparkSession) -> Iterator[None]:
    """Temporarily activate ``session``, since the parser always reads its config from the thread's active session."""
    session_class = getattr(session._jvm, "org.apache.spark.sql.SparkSession")
    previous = session_class.getActiveSession()
    session_class.setActiveSession(session._jsparkSession)
    try:
        yield
    finally:
        if previous.isDefined():
            session_class.setActiveSession(previous.get())
        else:
            session_class.clearActiveSession()
