"""Ad-hoc SQL jobs. If ``location`` is a folder of bronze tables, the gold tables are materialized first.

Requests are read from the ``ask_requests`` table in ``requests_folder``, which defaults to ``location``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ask.answers import (
    QueryLimits,
    execute_requests,
    create_guard,
    validate_requests,
)
from tillhouse.ask.catalog import APPROVED_TABLES, SchemaDescription
from tillhouse.ask.drafting import LanguageModel, generate_sql
from tillhouse.ask.evaluation import (
    compute_accuracy,
    approved_questions,
    score_generated_sql,
    load_benchmark_questions,
)
from tillhouse.ask.guard import DEFAULT_MAX_ROWS, QueryGuard
from tillhouse.models.lineage import CORE, MARTS, get_model_names
from tillhouse.models.star import open_stored_star_schema
from tillhouse.operators.lookup import lookup
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.warehouse import Warehouse

ANSWER_TABLE = "audit_answers"
SCHEMA_TEXT_TABLE = "report_schema_text"

QUARTERLY_BREAKDOWN_SQL = """
    SELECT year, quarter, market, category,
           count(DISTINCT order_id) AS order_count,
           CAST(sum(revenue) AS DECIMAL(38, 2)) AS revenue,
           CAST(sum(profit) AS DECIMAL(38, 2)) AS profit,
           try_divide(double(sum(profit)), double(sum(revenue))) AS margin
    FROM gold.fct_sales
    JOIN gold.dim_date ON order_date = date_day
    JOIN gold.dim_region USING (region_code)
    JOIN gold.dim_product USING (product_code)
    GROUP BY year, quarter, market, category
    ORDER BY revenue DESC NULLS LAST, year, quarter, market NULLS LAST, category NULLS LAST
    LIMIT 500
"""

WORST_LOSSES_SQL = """
    WITH losses AS (SELECT * FROM gold.fct_sales WHERE profit < 0)
    SELECT row_id, order_id, order_date, product_name, country, revenue, profit
    FROM losses
    JOIN gold.dim_region USING (region_code)
    JOIN gold.dim_product USING (product_code)
    ORDER BY profit, row_id NULLS LAST
"""

_GOLD_TABLES = get_model_names(CORE, MARTS)


def gold_schema_description(
    spark: SparkSession, location: str, destination: str | None = None
) -> DataFrame:
    """List the columns of the stored tables available to ad-hoc SQL.

    Also writes one line of text per table to ``report_schema_text``, in the same warehouse or at ``destination``.
    """
    warehouse = open_stored_star_schema(spark, location, _GOLD_TABLES).warehouse
    description = SchemaDescription(warehouse)
    (Warehouse(spark, destination) if destination else warehouse).replace(
        SCHEMA_TEXT_TABLE, description.to_lines()
    )
    return description.to_frame()


def governed_sql_verdicts(
    spark: SparkSession, requests_folder: str, max_rows: int = DEFAULT_MAX_ROWS
) -> DataFrame:
    """Validate each proposed statement and return its row cap and referenced tables, or the rejection reason."""
    validated = validate_requests(
        QueryGuard(spark, max_rows), _read_requests(spark, requests_folder)
    )
    return validated.select("request_id", "accepted", "row_cap", "relations", "reason")


def governed_star_query(spark: SparkSession, location: str) -> DataFrame:
    """Return the top quarter, market and category groups by revenue. The guard lowers ``LIMIT 500`` to its row cap."""
    star = open_stored_star_schema(
        spark, location, ("fct_sales", "dim_date", "dim_product", "dim_region")
    )
    return create_guard(star.warehouse).query(QUARTERLY_BREAKDOWN_SQL)


def governed_detail_cap(spark: SparkSession, location: str) -> DataFrame:
    """Return the order lines with the largest losses. The query has no ``LIMIT``, so the guard adds one."""
    star = open_stored_star_schema(
        spark, location, ("fct_sales", "dim_product", "dim_region")
    )
    return create_guard(star.warehouse).query(WORST_LOSSES_SQL)


def ask_data_run(
    spark: SparkSession,
    location: str,
    requests_folder: str | None = None,
    max_seconds: int = QueryLimits.seconds,
    max_result_bytes: int = QueryLimits.result_bytes,
) -> DataFrame:
    """Execute accepted and approved requests, write the results to ``audit_answers``, and return all statuses.

    A statement that exceeds the timeout or result size limit fails with that reason; the others still run.
    """
    warehouse = open_stored_star_schema(spark, location, _GOLD_TABLES).warehouse
    requests = _read_requests(spark, requests_folder or location)
    answers = execute_requests(
        create_guard(warehouse), requests, QueryLimits(max_seconds, max_result_bytes)
    )
    count_cols = (
        F.array_size("result_columns").alias("column_count"),
        F.array_size("result_rows").alias("row_count"),
    )
    return warehouse.replace(ANSWER_TABLE, answers).select(
        "request_id", "status", *count_cols
    )


def ask_data_generate_sql(
    spark: SparkSession,
    location: str,
    requests_folder: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Generate SQL, an explanation and assumptions for each question, then validate the SQL."""
    questions = _read_requests(spark, requests_folder or location).select(
        "request_id", "question"
    )
    validated = validate_requests(
        QueryGuard(spark), generate_sql(questions, location, model), "generated_sql"
    )
    draft_cols = ("generated_sql", "explanation", "assumptions")
    return validated.select(
        "request_id", "question", *draft_cols, "accepted", "relations"
    )


def ask_data_quality_eval(
    spark: SparkSession,
    location: str,
    requests_folder: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Evaluate generated SQL on the benchmark questions and approved requests by comparing query results.

    Every question is returned. Those whose expected SQL cannot run are ``unscorable`` and excluded from set metrics.
    """
    warehouse = open_stored_star_schema(spark, location, APPROVED_TABLES).warehouse
    user_questions = approved_questions(
        _read_requests(spark, requests_folder or location)
    )
    drafts = generate_sql(
        load_benchmark_questions(spark).unionByName(user_questions),
        warehouse.path,
        model,
    )
    scores = score_generated_sql(create_guard(warehouse), drafts)
    return lookup(scores, compute_accuracy(scores), ["question_set"]).drop(
        "explanation", "assumptions"
    )


def _read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return InputFolder(spark, folder).read("ask_requests")
