"""Pipeline that turns raw documents into packed training sequences.

Each stage processes the full output of the previous stage. Results are checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.dedup.lines import drop_repeated_lines
from tillhouse.llm.dedup.simhash import drop_near_duplicates
from tillhouse.llm.jobs import build_packing_plan, read_table
from tillhouse.llm.language import filter_by_language_score, train_language_model
from tillhouse.llm.secrets.scan import fit_secret_model, redact_secrets
from tillhouse.sources.scratch import materialize

# Documents still contain boilerplate in other languages at this stage, so the main language may be under 50%.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents with a low language score."""
    return filter_by_language_score(
        docs, train_language_model(docs), MIN_LANGUAGE_SCORE
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each duplicate or near-duplicate line, and drop documents this leaves empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash over 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker, leaving the rest of the document unchanged."""
    return redact_secrets(docs, fit_secret_model(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack related ones into sequences of 2,048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed document chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
