"""Tests for text-to-SQL schema descriptions, generation, execution and scoring. All requests are synthetic."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from tests.support import (
    NO_BROADCASTS,
    index_by_key,
    get_file_mtimes,
    get_query_plan,
    product,
    region,
    make_sale,
    settings,
)
from tillhouse.ask import jobs
from tillhouse.ask.answers import execute_if_approved, create_guard
from tillhouse.ask.catalog import APPROVED_TABLES, SchemaDescription
from tillhouse.ask.drafting import generate_sql
from tillhouse.ask.evaluation import score_generated_sql
from tillhouse.errors import MissingTableError
from tillhouse.models.star import derive_star_schema
from tillhouse.operators.frames import create_local_dataframe

DIM_DATE_QUERY = "SELECT date_day, year FROM gold.dim_date"


def make_requests(*rows):
    columns = ("question", "proposed_sql", "approval")
    return [
        {"request_id": request_id, **dict(zip(columns, row, strict=True))}
        for request_id, row in enumerate(rows)
    ]


def test_schema_description_covers_approved_tables_and_excludes_pii(
    spark, small_warehouse
):
    columns = jobs.gold_schema_description(spark, small_warehouse.path).collect()
    assert len(columns) == 99
    assert {row.table_name for row in columns} == {
        f"gold.{name}" for name in APPROVED_TABLES
    }
    assert ("gold.fct_sales", 9, "revenue", "decimal(18,2)") in map(tuple, columns)
    lines = [
        row.line
        for row in small_warehouse.read(jobs.SCHEMA_TEXT_TABLE)
        .orderBy("position")
        .collect()
    ]
    assert (
        len(lines) == 8
        and lines == sorted(lines)
        and lines[0].startswith("gold.dim_date: date_day date, year int")
    )


def test_schema_description_reflects_stored_tables(spark, warehouse):
    warehouse.replace("dim_customer", spark.range(1))
    with pytest.raises(MissingTableError, match="no approved gold table"):
        SchemaDescription(warehouse)
    warehouse.replace("dim_date", spark.sql("SELECT 1 AS year, 'x' AS note"))
    assert (
        SchemaDescription(warehouse).to_text() == "gold.dim_date: year int, note string"
    )


def test_returns_sql_validation_verdict_per_request(spark, shop):
    folder = shop(
        ask_requests=make_requests(
            ("?", f"{DIM_DATE_QUERY} LIMIT 9", "n"),
            ("?", None, "y"),
            ("?", DIM_DATE_QUERY, None),
        )
    )
    verdicts = index_by_key(
        jobs.governed_sql_verdicts(spark, folder, 20),
        "request_id",
        "accepted",
        "row_cap",
        "relations",
    )
    assert verdicts == {
        0: (True, 9, "dim_date"),
        1: (False, None, None),
        2: (True, 20, "dim_date"),
    }


def test_executes_only_valid_approved_requests_without_modifying_gold(
    spark, shop, small_warehouse
):
    cases = {
        ("DROP TABLE gold.dim_date", "yes"): ("rejected", None, None),
        (None, "y"): ("rejected", None, None),
        (DIM_DATE_QUERY, "yep"): ("declined", None, None),
        (DIM_DATE_QUERY, None): ("declined", None, None),
        ("SELECT no_such_column FROM gold.dim_date", "y"): ("failed", None, None),
        ("SELECT raise_error(day_name) FROM gold.dim_date", "y"): (
            "failed",
            None,
            None,
        ),
        (DIM_DATE_QUERY, " YES\n"): ("executed", 2, 100),
        (f"{DIM_DATE_QUERY} LIMIT 0", "y"): ("executed", 2, 0),
        ("SELECT min(year) AS `a.b`, NULL AS `a.b` FROM gold.dim_date", "Y"): (
            "executed",
            2,
            1,
        ),
    }
    folder = shop(ask_requests=make_requests(*(("?", *request) for request in cases)))
    gold_mtimes = get_file_mtimes(f"{small_warehouse.path}/gold")
    outcomes_df = jobs.ask_data_run(spark, small_warehouse.path, folder)

    assert index_by_key(
        outcomes_df, "request_id", "status", "column_count", "row_count"
    ) == dict(enumerate(cases.values()))
    answers = index_by_key(
        small_warehouse.read(jobs.ANSWER_TABLE),
        "request_id",
        "result_columns",
        "result_rows",
    )
    assert answers[8] == (["a.b", "a.b"], [["2021", None]])
    assert get_file_mtimes(f"{small_warehouse.path}/gold") == gold_mtimes


def test_row_cap_applies_after_ordering_and_env_variables_are_not_substituted(
    small_warehouse,
):
    statement = (
        "SELECT DISTINCT year, '${env:PATH}' FROM gold.dim_date ORDER BY year DESC"
    )
    rows = execute_if_approved(
        create_guard(small_warehouse, max_rows=2), statement, "y"
    ).rows
    assert rows == [["2024", "${env:PATH}"], ["2023", "${env:PATH}"]]


@pytest.mark.parametrize(
    ("limit", "rows"),
    [("3000000000", 100), ("5L", 5), ("(7Y) OFFSET 1; -- LIMIT 9", 7)],
)
def test_limit_of_any_integer_type_is_clamped_to_row_cap(small_warehouse, limit, rows):
    statement = f"WITH days AS ({DIM_DATE_QUERY} LIMIT 500) SELECT '\U0001f381', * FROM days LIMIT {limit}"
    assert (
        len(execute_if_approved(create_guard(small_warehouse), statement, "y").rows)
        == rows
    )


def test_oversized_result_and_timeout_do_not_affect_other_requests(
    spark, shop, small_warehouse
):
    cross_join_sql = (
        "SELECT max(sha2(concat(a.order_id, b.order_id, c.order_id), 512))"
        " FROM gold.fct_sales a, gold.fct_sales b, gold.fct_sales c"
    )
    statements = [
        "SELECT collect_list(struct(*)) FROM gold.fct_sales",
        cross_join_sql,
        DIM_DATE_QUERY,
    ]
    folder = shop(
        ask_requests=make_requests(*(("?", statement, "y") for statement in statements))
    )
    with settings(spark, NO_BROADCASTS):
        jobs.ask_data_run(
            spark, small_warehouse.path, folder, max_seconds=8, max_result_bytes=10_000
        )
    assert index_by_key(
        small_warehouse.read(jobs.ANSWER_TABLE), "request_id", "status", "problem"
    ) == {
        0: ("failed", "The result is larger than 10000 bytes"),
        1: ("failed", "The statement was cancelled after 8 seconds"),
        2: ("executed", None),
    }


def test_repartition_hint_is_ignored(small_warehouse):
    sales_df = create_guard(small_warehouse).uncapped(
        "SELECT /*+ REPARTITION(1) */ * FROM gold.fct_sales"
    )
    assert "Exchange" not in get_query_plan(sales_df)


def test_generator_lists_assumptions_and_abstains_on_unclear_questions(
    spark, shop, small_warehouse
):
    questions = [
        "Top three markets for kitchen in 2023, roughly?",
        "Will it rain tomorrow?",
        "Delete all orders.",
        "",
    ]
    questions.append("Count the days and the cities.")
    folder = shop(
        ask_requests=make_requests(*((question, None, None) for question in questions))
    )
    drafts = index_by_key(
        jobs.ask_data_generate_sql(spark, small_warehouse.path, folder), "request_id"
    )

    assert (drafts[0].accepted, drafts[0].relations) == (
        True,
        "dim_date,dim_product,dim_region,fct_sales",
    )
    assert "'Kitchen'" in drafts[0].generated_sql and drafts[0].generated_sql.endswith(
        "LIMIT 3"
    )
    assert drafts[0].assumptions == [
        "No measure was named, so revenue is used.",
        "Undated lines are left out.",
    ]
    assert [(drafts[n].generated_sql, drafts[n].accepted) for n in (1, 2, 3, 4)] == [
        (None, False)
    ] * 4
    assert all(draft.explanation for draft in drafts.values())


def test_each_template_answers_its_question_type(spark, shop, warehouse):
    sales = [
        make_sale(1, order_date="2023-03-01", sales="10", profit="-4"),
        make_sale(
            2, order_date="2023-03-01", sales="30", profit="5", product_code="P2"
        ),
        make_sale(
            3, order_date="2023-03-03", sales="25", profit="-1", region_code="R2"
        ),
    ]
    folder = shop(
        bronze_sales=sales,
        bronze_product=[
            product("P1"),
            product("P2", product="Pot"),
            product("P3", category="Kid's Room"),
        ],
        bronze_region=[region("R1"), region("R2", city="Birch", market="Westhollow")],
    )
    expected = {
        "What is the revenue in Westhollow?": [["25.00"]],
        "How many lines were sold at a loss?": [["2"]],
        "How many self-employed buyers are there?": [["0"]],
        "Units per month": [["2023-03-01", "3"]],
        "Which days made a loss?": [["2023-03-03", "-1.00"]],
        "Which product has the most revenue?": [["P1", "Pan", "35.00"]],
        "Best product in each market": [
            ["P1", "Pan", "Westhollow", "25.00"],
            ["P2", "Pot", "Northreach", "30.00"],
        ],
        "List the cities of Westhollow.": [["Birch"]],
        "How many products are in Kid's Room?": [["1"]],
        "Show the lines in Birch.": [["3", "O3", "2023-03-03", "P1", "25.00", "-1.00"]],
        "Which days had no sales?": [["2023-03-02"]],
    }
    derive_star_schema(spark, folder).store(
        warehouse, ["fct_sales", "dim_date", "dim_product", "dim_region"]
    )
    drafts_df = generate_sql(
        create_local_dataframe(
            spark, [(question,) for question in expected], "question string"
        ),
        warehouse.path,
    )
    guard = create_guard(warehouse)
    answers = {
        draft.question: execute_if_approved(guard, draft.generated_sql, "y")
        for draft in drafts_df.collect()
    }
    assert {
        question: answer.problem or sorted(answer.rows)
        for question, answer in answers.items()
    } == expected


def test_generator_handles_ranges_negations_averages_and_changes_or_abstains(
    spark, shop, warehouse
):
    sales = [
        make_sale(1, order_date="2021-01-04", sales="10", profit="-1", quantity=9),
        make_sale(
            2, order_date="2022-01-03", sales="40", product_code="P2", discount="0.5"
        ),
        make_sale(3, order_date="2023-01-02", sales="20", region_code="R2"),
        make_sale(4, order_date="2024-01-06", sales="90", product_code="P3"),
    ]
    products = [
        product("P1"),
        product("P2", category="Garden"),
        product("P3", category=None),
    ]
    regions = [region("R1"), region("R2", market="Westhollow")]
    product_revenue = [
        ["P1", "Pan", "30.00"],
        ["P2", "Pan", "40.00"],
        ["P3", "Pan", "90.00"],
    ]
    expected = {
        "Total revenue excluding Kitchen": [["130.00"]],
        "Revenue without Kitchen and Garden in Northreach": [["90.00"]],
        "Revenue from 2021 to 2024": [["160.00"]],
        "Revenue 2022-2023": [["60.00"]],
        "Revenue 2021 through 2023": [["70.00"]],
        "How did revenue develop through 2022?": [["2022-01-01", "40.00"]],
        "Which countries belong to Westhollow?": [["Elm"]],
        "Revenue in 2021 and 2024": [["100.00"]],
        "Revenue before 2023": [["50.00"]],
        "Revenue since February 2022": [["110.00"]],
        "By how much did revenue grow from 2023 to 2024?": [["70.00"]],
        "Average revenue per market": [["80.000000"]],
        "Average revenue by market": [
            ["Northreach", "46.666667"],
            ["Westhollow", "20.000000"],
        ],
        "Top 150 products by revenue": product_revenue,
        "Top products by revenue": product_revenue,
        "Products with revenue over 35.5": product_revenue[1:],
        "How many lines have a discount of at least 50%?": [["1"]],
        "Which months beat the average?": [["2024-01-01", "90.00"]],
        "Which days saw a drop into loss?": [["2021-01-04", "-1.00"]],
        "Are weekends quieter?": [["false", "3"], ["true", "1"]],
        "When did revenue shrink?": [["2023-01-01", "-20.00"]],
        "Which product moves fastest?": [["P1", "Pan", "10"]],
    }
    unsupported = [
        "Median revenue",
        "Revenue before Kitchen",
        "Revenue except",
        "Highest revenue",
        "Revenue of 7",
    ]
    unsupported += [
        "Revenue not from 2021 to 2023",
        "Which market grew the most?",
        "Which day had the biggest loss?",
    ]
    unsupported += [
        "Revenue from January to March",
        "Revenue January through March",
        "Revenue from May to June 2022",
    ]
    folder = shop(bronze_sales=sales, bronze_product=products, bronze_region=regions)
    derive_star_schema(spark, folder).store(
        warehouse, ["fct_sales", "dim_date", "dim_product", "dim_region"]
    )
    questions_df = create_local_dataframe(
        spark, zip([*expected, *unsupported]), "question string"
    )
    drafts = index_by_key(
        generate_sql(questions_df, warehouse.path), "question", "generated_sql"
    )
    guard = create_guard(warehouse)

    answers = {
        question: execute_if_approved(guard, drafts[question], "y")
        for question in expected
    }
    assert {
        question: answer.problem or sorted(answer.rows)
        for question, answer in answers.items()
    } == expected
    assert drafts["Top 150 products by revenue"].endswith("LIMIT 150")
    assert {question: drafts[question] for question in unsupported} == dict.fromkeys(
        unsupported
    )


def test_llm_receives_only_approved_schema_and_malformed_responses_are_tolerated(
    spark, small_warehouse
):
    def fake_llm(prompt):
        assert (
            "gold.fct_sales: row_id bigint" in prompt and "email_address" not in prompt
        )
        response = {
            "sql": "TABLE gold.dim_date",
            "explanation": "All days.",
            "assumptions": [],
        }
        return (
            f"```json\n{json.dumps(response)}\n```"
            if prompt.endswith("Which days?")
            else "Sorry."
        )

    questions_df = create_local_dataframe(
        spark, [("Which days?",), ("Hello?",), (" ",)], "question string"
    )
    drafts = index_by_key(
        generate_sql(questions_df, small_warehouse.path, fake_llm),
        "question",
        "generated_sql",
    )
    assert drafts == {"Which days?": "TABLE gold.dim_date", "Hello?": None, " ": None}


def test_scoring_compares_full_result_sets(spark, small_warehouse):
    expected = {
        "SELECT double(year) AS y, date_day FROM gold.dim_date ORDER BY 2 DESC": "correct",
        "SELECT date_day, quarter FROM gold.dim_date": "partly_correct",
        f"{DIM_DATE_QUERY} WHERE date_day <> DATE '2024-06-01'": "wrong",
        "SELECT no_such_column FROM gold.dim_date": "failed",
        "TABLE gold.dim_customer": "rejected",
        None: "abstained",
    }
    sql_pairs = [(DIM_DATE_QUERY, generated_sql) for generated_sql in expected] + [
        ("nonsense", DIM_DATE_QUERY)
    ]
    drafts_df = create_local_dataframe(
        spark, sql_pairs, "expected_sql string, generated_sql string"
    )
    scores_df = score_generated_sql(create_guard(small_warehouse), drafts_df)
    assert index_by_key(scores_df, "generated_sql", "outcome") == expected | {
        DIM_DATE_QUERY: "unscorable"
    }


def test_scoring_requires_consistent_column_mapping_even_for_empty_results(
    spark, small_warehouse
):
    def build_date_query(columns: str, condition: str = "true") -> str:
        return f"SELECT DISTINCT {columns} FROM gold.dim_date WHERE {condition}"

    sorted_within_rows = (
        "date_day, least(quarter, day_of_month), greatest(quarter, day_of_month)"
    )
    expected = {
        (
            build_date_query("date_day, quarter, day_of_month"),
            build_date_query(sorted_within_rows),
        ): "partly_correct",
        (
            build_date_query("year, quarter", "false"),
            build_date_query("year", "false"),
        ): "wrong",
        (
            build_date_query("quarter, quarter % 4 + 1"),
            build_date_query("quarter % 4 + 1, quarter"),
        ): "correct",
        (
            build_date_query("quarter, quarter % 4 + 1"),
            build_date_query("quarter, 5 - quarter"),
        ): "partly_correct",
    }
    drafts_df = create_local_dataframe(
        spark, expected, "expected_sql string, generated_sql string"
    )
    scores = score_generated_sql(create_guard(small_warehouse), drafts_df).collect()
    assert {
        (row.expected_sql, row.generated_sql): row.problem or row.outcome
        for row in scores
    } == expected


def test_evaluation_reports_all_questions_with_no_wrong_benchmark_answers(
    spark, shop, small_warehouse
):
    units_sql = "SELECT sum(units_sold) FROM gold.mart_sales_daily"
    requests = [
        ("How many units?", units_sql, "y"),
        ("How many units?", units_sql, "no"),
        ("Units?", "nonsense", "y"),
    ]
    scores_df = jobs.ask_data_quality_eval(
        spark, small_warehouse.path, shop(ask_requests=make_requests(*requests))
    )
    outcome_counts = Counter(
        (row.question_set, row.outcome, row.set_accuracy) for row in scores_df.collect()
    )
    assert outcome_counts == {
        ("approved-requests", "correct", 1): 1,
        ("approved-requests", "unscorable", 1): 1,
        ("sales-questions-1", "correct", 1): 12,
        ("sales-questions-2", "correct", 0.75): 12,
        ("sales-questions-2", "abstained", 0.75): 4,
    }
