"""Generate SQL for business questions using a language model or rule-based templates.

Both methods add ``generated_sql``, ``explanation`` and ``assumptions`` to each question. Generated SQL is
untrusted like any other statement: it still requires validation and approval.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.ask.catalog import APPROVED_TABLES, SchemaDescription
from tillhouse.ask.reading import Term
from tillhouse.ask.templates import draft
from tillhouse.ask.vocabulary import (
    JOIN_CONDITIONS,
    MEASURES,
    NUMBER,
    build_vocabulary,
    tokenize_text,
)
from tillhouse.models.star import open_star_schema, open_stored_star_schema
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_library

type LanguageModel = Callable[[str], str]

_RESPONSE_SCHEMA = "sql string, explanation string, assumptions array<string>"


def generate_sql(
    questions: DataFrame, location: str, model: LanguageModel | None = None
) -> DataFrame:
    """Generate SQL for each ``question`` about the data at ``location``, using ``model`` if provided."""
    spark = questions.sparkSession
    if model is None:
        return generate_from_vocabulary(
            questions, build_vocabulary(open_star_schema(spark, location))
        )
    schema = SchemaDescription(
        open_stored_star_schema(spark, location, APPROVED_TABLES).warehouse
    )
    return generate_with_model(questions, schema.to_text(), model)


def generate_from_vocabulary(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Generate SQL by matching the phrases in each question against the vocabulary.

    A word that is unknown or unused by any template could reverse the meaning. In that case no SQL
    is generated, and the explanation identifies the word.
    """
    ship_library(questions.sparkSession)

    @F.udf(f"generated_{_RESPONSE_SCHEMA}")
    def generate_draft(terms):
        return draft([Term(*term[1:]) for term in terms if term.phrase])

    terms = _terms(
        questions.select("question").distinct(), materialize(vocabulary, "vocabulary")
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("start", *Term._fields)))
    drafts = (
        terms.groupBy("question")
        .agg(generate_draft(sorted_terms).alias("draft"))
        .select("question", "draft.*")
    )
    return lookup(questions, materialize(drafts, "drafts"), ["question"])


def build_system_prompt(schema_text: str) -> str:
    """Build the prompt that precedes each question. It contains no row data or credentials."""
    return "\n".join(
        [
            "Answer the question at the end with a single read-only Spark SQL query.",
            'Reply with one JSON object: {"sql": "...", "explanation": "...", "assumptions": ["..."]}.',
            "These are the only tables and columns; write table names exactly as shown:",
            schema_text,
            "From gold.fct_sales, reach the dimensions like this:",
            *(
                f"JOIN gold.{table} {condition}"
                for table, condition in JOIN_CONDITIONS.items()
            ),
            "Compute measures over gold.fct_sales like this, and never average the lines' own ratios:",
            *(f"{name} = {sql}" for name, (sql, _) in MEASURES.items()),
            "Commands, table functions and anything that opens a file or URL will be refused.",
            "Question: ",
        ]
    )


def generate_with_model(
    questions: DataFrame, schema_text: str, model: LanguageModel
) -> DataFrame:
    """Generate SQL with ``model``, a callable that takes a prompt and returns a response.

    The model is called on the executors, once per distinct question. Responses are materialized so that
    reusing the result does not repeat paid calls. Blank questions and unparseable responses produce no SQL.
    """

    def call_model(prompts: pd.Series) -> pd.Series:
        return prompts.map(model)

    prompt = F.concat(F.lit(build_system_prompt(schema_text)), F.trim("question"))
    distinct_questions = (
        questions.select("question").where(F.col("question").rlike(r"\S")).distinct()
    )
    # The data is small but model calls are slow, so repartition across all cores regardless of size.
    distinct_questions = distinct_questions.repartition(
        questions.sparkSession.sparkContext.defaultParallelism, "question"
    )
    responses = materialize(
        distinct_questions.withColumn(
            "reply", F.pandas_udf(call_model, "string")(prompt)
        ),
        "replies",
    )
    parsed_response = F.from_json(
        F.regexp_extract("reply", r"(?s)\{.*\}", 0), _RESPONSE_SCHEMA
    )
    drafts = responses.select("question", parsed_response.alias("draft")).select(
        "question", "draft.*"
    )
    return lookup(
        questions, drafts.withColumnRenamed("sql", "generated_sql"), ["question"]
    )


def _terms(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Extract each question's longest vocabulary matches, numbers and unknown words, with their ``start`` offsets."""
    max_phrase_length = vocabulary.agg(F.max(F.size(F.split("phrase", " ")))).first()[0]
    start = F.col("start")
    length = F.col("length")
    phrase = F.col("phrase")
    ngrams = (
        questions.withColumn("words", tokenize_text("question"))
        .select("*", F.posexplode_outer("words").alias("start", "word"))
        .withColumn(
            "length",
            F.explode(
                F.sequence(
                    F.lit(1), F.least(F.lit(max_phrase_length), F.size("words") - start)
                )
            ),
        )
        .select(
            "question",
            start,
            length,
            F.array_join(F.slice("words", start + 1, length), " ").alias("phrase"),
        )
    )
    window = Window.partitionBy("question").orderBy(start, length.desc())
    # Use the preceding term to distinguish a count ("top 2000") from a year ("in 2000").
    is_year = phrase.rlike(r"^(19|20)\d\d$") & ~F.lag("role").over(window).eqNullSafe(
        "direction"
    )
    fallback_role = (
        F.when(is_year, "year")
        .when(phrase.rlike(f"^{NUMBER}$"), "number")
        .otherwise("unknown")
    )
    number_sql = F.replace(F.translate(phrase, ",", ""), F.lit("%"), F.lit(" / 100"))
    return (
        lookup(ngrams, vocabulary, ["phrase"])
        .where(F.isnotnull("role") | (length == 1))
        .withColumn(
            "covered_to",
            F.max(start + length).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where(F.isnull("covered_to") | (start + length > F.col("covered_to")))
        .withColumns(
            {
                "role": F.coalesce("role", fallback_role),
                "sql": F.nvl2("role", "sql", number_sql),
            }
        )
    )
