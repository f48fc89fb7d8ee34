"""Tests for ad-hoc SQL validation. The malicious statements, including their paths and hosts, are fictitious."""

from __future__ import annotations

import pytest

from tillhouse.ask.answers import validate_requests
from tillhouse.ask.guard import QueryGuard
from tillhouse.errors import RejectedStatementError
from tillhouse.operators.frames import create_local_dataframe


@pytest.fixture(scope="module")
def guard(spark):
    return QueryGuard(spark)


@pytest.mark.parametrize(
    ("statement", "row_cap"),
    [
        ("SELECT date_day FROM gold.dim_date", 100),
        ("select * from `GOLD` . Dim_Date limit 1000;", 100),
        ("SELECT * FROM gold.dim_date LIMIT 0", 0),
        ("SELECT * FROM gold.dim_date LIMIT 7 OFFSET 2", 7),
        ("SELECT * FROM (SELECT * FROM gold.dim_date LIMIT 2 + 3)", 100),
        (
            "WITH days AS (SELECT * FROM gold.dim_date LIMIT 3) SELECT * FROM days LIMIT 5",
            5,
        ),
        (
            "WITH dim_customer AS (TABLE gold.dim_date), b AS (TABLE dim_customer) SELECT * FROM B",
            100,
        ),
        (
            "WITH RECURSIVE r AS (SELECT year FROM gold.dim_date UNION ALL SELECT * FROM r WHERE false) TABLE r",
            100,
        ),
        (
            "SELECT replace(day_name, 'drop; table', 'gold.dim_customer') FROM gold.dim_date -- DELETE",
            100,
        ),
        ("SELECT no_such_column FROM gold.dim_date /* gold.dim_customer */", 100),
        (
            "SELECT year, count(*) FROM gold.dim_date GROUP BY ROLLUP (year) HAVING count(*) > 1",
            100,
        ),
        (
            "SELECT rank() OVER w FROM gold.dim_date WINDOW w AS (ORDER BY year) LIMIT 4",
            4,
        ),
        (
            "SELECT extract(YEAR FROM date_day), CASE WHEN year BETWEEN 1 AND 2 THEN 1 END FROM gold.dim_date",
            100,
        ),
        ("SELECT n FROM gold.dim_date LATERAL VIEW explode(array(1, 2)) AS n", 100),
        ("FROM gold.dim_date |> WHERE is_weekend |> LIMIT 9", 9),
        ("TABLE gold.dim_date LIMIT 3000000000", 100),
        (
            "SELECT 1.5, 2Y, 1e3, X'00', DATE '2024-01-01' + INTERVAL 1 DAY, NULL FROM gold.dim_date LIMIT 5L",
            5,
        ),
        (
            "SELECT CAST(year AS DECIMAL(9, 2)) % 2, day_name LIKE 'M%' || 'y', 'a' RLIKE 'b' FROM gold.dim_date",
            100,
        ),
        (
            "SELECT sum(year) OVER (ORDER BY 1 ROWS 2 PRECEDING), filter(array(1), x -> x > 0) FROM gold.dim_date",
            100,
        ),
        (
            "SELECT * FROM gold.dim_date PIVOT (count(*) FOR year IN (2023)) JOIN gold.dim_date USING (date_day)",
            100,
        ),
        (
            "SELECT * FROM gold.dim_date TABLESAMPLE (5 PERCENT) UNPIVOT (n FOR part IN (year, quarter))",
            100,
        ),
        pytest.param(
            f"SELECT 1 FROM gold.dim_date WHERE year IN {tuple(range(5000))}",
            100,
            id="long list",
        ),
    ],
)
def test_queries_over_approved_tables_are_accepted_and_capped(
    guard, statement, row_cap
):
    result = guard.judge(statement)
    assert (result.reason, result.row_cap, result.relations) == (
        None,
        row_cap,
        ("dim_date",),
    )


def test_each_referenced_table_is_listed_once(guard):
    statement = """WITH unused AS (TABLE gold.dim_region)
                   SELECT * FROM gold.fct_sales WHERE EXISTS (SELECT 1 FROM gold.dim_product, gold.FCT_SALES)"""
    assert guard.judge(statement).relations == (
        "dim_product",
        "dim_region",
        "fct_sales",
    )


NOT_SINGLE_STATEMENTS = [
    None,
    " \n",
    "-- SELECT 1",
    "SELECT (year FROM gold.dim_date",
    "TABLE gold.dim_date; SELECT 1",
]

WRITES_AND_COMMANDS = [
    "DELETE FROM gold.dim_date",
    "INSERT INTO gold.dim_date TABLE gold.dim_date",
    "WITH d AS (TABLE gold.dim_date) INSERT INTO gold.dim_date TABLE d",
    "FROM gold.dim_date INSERT INTO gold.dim_date SELECT * INSERT INTO gold.dim_date SELECT *",
    "INSERT OVERWRITE DIRECTORY '/made/up' USING csv TABLE gold.dim_date",
    "CREATE TABLE gold.copy AS TABLE gold.dim_date",
    "CACHE TABLE gold.dim_date",
    "EXPLAIN TABLE gold.dim_date",
    "SET spark.sql.runSQLOnFiles = true",
    "EXECUTE IMMEDIATE 'TABLE gold.dim_date'",
    "BEGIN SELECT * FROM gold.dim_date; END",
]

UNAPPROVED_TABLE_QUERIES = [
    "SELECT 1",
    "TABLE dim_date",
    "TABLE bronze.bronze_sales",
    "TABLE gold.mart_customer_360",
    "TABLE spark_catalog.gold.dim_date",
    "TABLE `gold.dim_date`",
    "TABLE `gold, dim_date`",
    "WITH unused AS (TABLE gold.dim_customer) TABLE gold.dim_date",
    "WITH a AS (TABLE b), b AS (TABLE gold.dim_date) TABLE a",
    "WITH secret AS (TABLE secret) SELECT * FROM secret, gold.dim_date",
    "SELECT * FROM (WITH secret AS (TABLE gold.dim_date) TABLE secret), secret",
    "TABLE gold.dim_date UNION TABLE gold.dim_customer",
    "SELECT * FROM gold.dim_date ORDER BY (SELECT max(1) FROM gold.dim_customer)",
    "SELECT count(*) FILTER (WHERE year IN (TABLE gold.dim_customer)) FROM gold.dim_date",
    "SELECT * FROM gold.dim_date, VALUES ((SELECT max(1) FROM gold.dim_customer))",
    "SELECT * FROM gold.dim_date, IDENTIFIER('gold.dim_customer')",
    "SELECT * FROM gold.dim_date, IDENTIFIER('gold.dim_' || 'customer')",
]

FILE_AND_CODE_ACCESS_QUERIES = [
    "SELECT * FROM gold.dim_date, parquet.`/made/up`",
    "SELECT * FROM gold.dim_date, read_csv('https://made-up.example/x.csv')",
    "SELECT * FROM gold.dim_date, range(3)",
    "SELECT * FROM gold.dim_date WITH ('path' = '/made/up')",
    "SELECT TRANSFORM(year) USING 'cat' FROM gold.dim_date",
    "SELECT upper(`REFLECT`('java.lang.System', 'getenv')) FROM gold.dim_date",
    "SELECT transform(array(1), x -> java_method('java.lang.System', 'getenv')) FROM gold.dim_date",
    "SELECT rank() OVER w FROM gold.dim_date WINDOW w AS (ORDER BY try_reflect('java.lang.System', 'getenv'))",
    "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getenv') FROM gold.dim_date",
    "SELECT default.someones_function(year) FROM gold.dim_date",
    "SELECT n FROM gold.dim_date LATERAL VIEW someones_generator(year) AS n",
    "SELECT input_file_name() FROM gold.dim_date",
    "SELECT _metadata.file_path FROM gold.dim_date",
]

# Clauses where the parser stores an expression outside the child nodes of a plan or of another expression.
NESTED_EXPRESSION_TEMPLATES = [
    "SELECT CASE WHEN true THEN 1 ELSE {} END FROM gold.dim_date",
    "SELECT CASE WHEN true THEN {} END FROM gold.dim_date",
    "SELECT count(*) FROM gold.dim_date GROUP BY GROUPING SETS ((year), ({}))",
    "SELECT * FROM gold.dim_date a JOIN gold.dim_date b ON a.year = {}",
    "SELECT * FROM gold.dim_date, LATERAL (SELECT {})",
    "SELECT * FROM gold.dim_date PIVOT (max({}) FOR year IN (1))",
    "SELECT * FROM gold.dim_date PIVOT (count(*) FOR year IN ({}))",
    "SELECT listagg(day_name) WITHIN GROUP (ORDER BY {}) FROM gold.dim_date",
    "SELECT 1 FROM gold.dim_date WINDOW a AS (), b AS (), c AS (), d AS (), e AS (ORDER BY {})",
    "SELECT /*+ REPARTITION({}) */ 1 FROM gold.dim_date",
    "SELECT * FROM gold.dim_date TABLESAMPLE ({} ROWS)",
    "SELECT * FROM gold.dim_date DISTRIBUTE BY {}",
    "FROM gold.dim_date |> SET year = {}",
    "FROM gold.dim_date |> EXTEND {} AS extra",
]

NON_LITERAL_LIMIT_QUERIES = [
    "TABLE gold.dim_date LIMIT 6 + 6",
    "TABLE gold.dim_date LIMIT '5'",
    "TABLE gold.dim_date LIMIT ALL",
]


@pytest.mark.parametrize(
    "statement",
    [
        *NOT_SINGLE_STATEMENTS,
        *WRITES_AND_COMMANDS,
        *UNAPPROVED_TABLE_QUERIES,
        *FILE_AND_CODE_ACCESS_QUERIES,
        *NON_LITERAL_LIMIT_QUERIES,
    ],
)
def test_disallowed_statements_are_rejected_and_cannot_be_executed(guard, statement):
    result = guard.judge(statement)
    assert (result.accepted, result.row_cap, result.relations) == (False, None, ())
    assert "well-formed" not in result.reason or statement in NOT_SINGLE_STATEMENTS
    with pytest.raises(RejectedStatementError):
        guard.query(statement)


@pytest.mark.parametrize("place", NESTED_EXPRESSION_TEMPLATES)
def test_nested_expressions_are_validated(guard, place):
    assert guard.judge(place.format("abs(1)")).reason is None
    assert (
        "not a safe"
        in guard.judge(place.format("reflect('java.lang.System', 'getenv')")).reason
    )
    assert (
        "not an approved"
        in guard.judge(place.format("(SELECT max(1) FROM gold.dim_customer)")).reason
    )


def test_validation_is_independent_of_previously_executed_queries(spark, guard):
    statement = """SELECT true, NULL, rank() OVER (ORDER BY id), sum(id) OVER (ORDER BY id ROWS UNBOUNDED PRECEDING)
                   FROM {} WHERE (id > 1) <=> false"""
    spark.sql(statement.format("range(3)")).semanticHash()
    spark.sql(statement.format("range(3)")).collect()
    assert guard.judge(statement.format("gold.dim_date")).reason is None


def test_max_rows_is_configurable_and_must_be_positive(spark):
    assert (
        QueryGuard(spark, max_rows=3).judge("TABLE gold.dim_date LIMIT 5").row_cap == 3
    )
    with pytest.raises(ValueError, match="at least 1"):
        QueryGuard(spark, max_rows=0)


def test_batch_validation_matches_single_statement_validation(spark, guard):
    statements = [
        *NOT_SINGLE_STATEMENTS,
        *WRITES_AND_COMMANDS,
        *UNAPPROVED_TABLE_QUERIES,
        *FILE_AND_CODE_ACCESS_QUERIES,
        *NON_LITERAL_LIMIT_QUERIES,
    ]
    statements += ["TABLE gold.dim_date LIMIT 7", "/* DROP */ TABLE gold.fct_sales"] * 2
    results = validate_requests(
        guard, create_local_dataframe(spark, zip(statements), "proposed_sql string")
    ).collect()
    assert len(results) == len(statements)
    for row in results:
        expected = guard.judge(row.proposed_sql)
        assert (row.accepted, row.reason is None, row.row_cap) == (
            expected.accepted,
            expected.accepted,
            expected.row_cap,
        )
