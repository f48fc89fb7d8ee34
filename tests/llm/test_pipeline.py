"""Tests for the corpus pipeline, per stage and end to end."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed
from tests.support import NO_BROADCASTS, index_by_key, settings
from tillhouse.sources.scratch import materialize

# Fake credential, used only for testing.
TOKEN = "3fa94c07be215d68a0c4e97b1d52f8360ab7e41c"


def stage_results(spark, docs):
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, "unused"), name)
        yield docs


def test_each_stage_applies_and_clean_documents_are_unchanged(spark):
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(10)}
    dirty = {
        10: "12345 !!!",
        11: clean[1],
        12: f"{generate_text(12, 50)}\n{clean[2][:-1]}",
        13: clean[3].upper().replace(" ", "\n", 1),
        14: f'{generate_text(14, 50)} token = "{TOKEN}"',
    }
    docs = documents(
        spark, [(doc_id, text, "aa", "web") for doc_id, text in (clean | dirty).items()]
    )
    *filtered_dfs, packed_df = stage_results(spark, docs)
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)

    texts = [index_by_key(df, "doc_id", "text") for df in filtered_dfs]
    assert [sorted(by_id.keys() & dirty) for by_id in texts] == [
        [11, 12, 13, 14],
        [12, 13, 14],
        [12, 14],
        [12, 14],
    ]
    assert texts[-1] == clean | {
        12: generate_text(12, 50),
        14: dirty[14].replace(TOKEN, "[REDACTED]"),
    }
    assert_packed(packed_df.collect(), texts[-1].items(), 2048)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (7, generate_text(7, 50), "aa")]),
        "score",
        "removed_lines",
    )
    *filtered_dfs, packed_df = stage_results(spark, docs)
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    assert filtered_dfs[-1].filter("doc_id IN (4, 5) OR doc_id IS NULL").count() == 4
    assert_packed(
        packed_df.collect(), filtered_dfs[-1].select("doc_id", "text").collect(), 2048
    )


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.remove_repeated_lines, corpus_pipeline.remove_near_duplicates],
)
def test_deduplication_gives_same_result_without_broadcast_joins(spark, stage):
    duplicates = [
        (doc_id, generate_text("copied", 40)) for doc_id in (None, 10, *range(10, 30))
    ]
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), *duplicates]), "bits", "word"
    )
    expected = stage(spark, docs, "unused").collect()
    assert {
        row.doc_id for row in expected if row.text == generate_text("copied", 40)
    } == {10}
    with settings(spark, NO_BROADCASTS):
        assert sorted_rows(stage(spark, docs, "unused").collect()) == sorted_rows(
            expected
        )


def test_all_stages_tolerate_invalid_utf8(spark):
    # These texts are corrupted on purpose.
    docs = documents(
        spark,
        [
            (doc_id, generate_text("same", 50) + "!" * doc_id, "aa")
            for doc_id in range(2)
        ],
    )
    *_, packed_df = stage_results(
        spark, docs.withColumn("text", F.expr("concat(text, string(X'FFC3'))"))
    )
    assert_packed(
        packed_df.collect(), [(0, generate_text("same", 50) + "\ufffd\ufffd")], 2048
    )


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
