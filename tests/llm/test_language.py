"""Tests for language identification: held-out accuracy, mixed-language documents and edge cases."""

from __future__ import annotations

import zlib

import pytest

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key
from tillhouse.llm import jobs
from tillhouse.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi ne tu ra si po de vu",
    "bb": "sch ung ber ein tz ge",
    "cc": "да не по ко ми ра",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (0, generate_text(lang, 3000, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    return train_language_model(
        documents(
            spark, [*rows, (1, "no label", None), (2, None, "dd"), (3, "123", "ee")]
        )
    )


def test_identifies_language_of_held_out_documents(spark, corpus):
    predictions = index_by_key(jobs.language_id(spark, corpus), "doc_id")
    labels = index_by_key(jobs.read_table(spark, corpus, "documents"), "doc_id", "lang")
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == set(
        held_out
    )
    assert sum(
        predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            n,
            generate_text(n, 20),
            "hidden" if zlib.crc32(str(n).encode()) % 4 == 2 else "aa",
        )
        for n in range(20)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.lang_pred for row in jobs.language_id(spark, str(tmp_path)).collect()
    } == {"aa"}


def test_language_proportions_match_mixture_and_ignore_single_foreign_word(
    spark, model
):
    aa_text = generate_text(1, 400, SYLLABLES["aa"])[:600]
    bb_text = generate_text(2, 400, SYLLABLES["bb"])[:1400]
    rows = [
        (1, f"{aa_text} {bb_text}"),
        (2, f"{aa_text} ein {aa_text}"),
        (3, generate_text(3, 50, SYLLABLES["cc"]).upper()),
    ]
    predictions = index_by_key(
        identify_languages(documents(spark, rows), model), "doc_id"
    )
    assert dict(predictions[1].languages) == pytest.approx(
        {"bb": 0.7, "aa": 0.3}, abs=0.02
    )
    assert (predictions[1].lang_pred, predictions[1].score) == (
        "bb",
        pytest.approx(0.7, abs=0.02),
    )
    assert (dict(predictions[2].languages), dict(predictions[3].languages)) == (
        {"aa": 1},
        {"cc": 1},
    )


def test_unseen_script_scores_low_and_is_filtered_out(spark, model):
    docs = documents(
        spark,
        [
            (1, "東京は日本の首都"),
            (2, generate_text(2, 20)),
            (3, "12 + 34"),
            (4, generate_text(4, 20), "zz"),
        ],
    )
    filtered_docs = filter_by_language_score(
        with_conflicting_columns(docs, "score"), model, 0.6
    )
    assert index_by_key(filtered_docs, "doc_id", "lang", "score") == {
        2: ("aa", "score"),
        4: ("zz", "score"),
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (7, "42 € !?")]), "SCORE"
    )
    predictions = identify_languages(docs, model)
    assert predictions.columns == [
        *docs.columns[:-1],
        "lang_pred",
        "score",
        "languages",
    ]
    for row in (rows := predictions.collect()):
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred == "aa" or row.doc_id == -6
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0, [])
    assert len(rows) == docs.count()


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(documents(spark, []))
    assert index_by_key(
        identify_languages(documents(spark, [(1, "kalo")]), empty_model),
        "doc_id",
        "lang_pred",
    ) == {1: "und"}
    assert identify_languages(documents(spark, []), model).isEmpty()
    assert index_by_key(
        filter_by_language_score(
            documents(spark, [(1, "kalo"), (2, "42")]), empty_model, 0.5
        ),
        "doc_id",
    ).keys() == {1}
