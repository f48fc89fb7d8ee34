"""Tests for importance resampling: hand-computed weights, the sampling distribution and held-out labels."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import documents, edge_case_rows, with_conflicting_columns
from tests.support import index_by_key
from tillhouse.llm import jobs
from tillhouse.llm.importance import (
    BUCKETS,
    PASSAGE_FEATURES,
    compute_backoff_log_ratios,
    fit_log_ratios,
    extract_hashed_features,
    importance_resample,
)


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    raw_docs = documents(spark, [(1, "good text"), (2, "bad!!"), (3, "good")] * 70)
    log_ratios = fit_log_ratios(raw_docs.filter("doc_id = 1"), raw_docs)

    # The target has 3/7 of all features, so its expected count is 30 for every 70 raw occurrences.
    shared = math.log(70.5 / 60.5)
    target_only = math.log(70.5 / 30.5)
    raw_only = math.log(0.5 / 30.5)
    sums = {1: shared + 2 * target_only, 2: 3 * raw_only, 3: shared}
    for passage_features, expected in (
        (None, sums),
        (6, {1: 2 * sums[1], 2: 2 * sums[2], 3: 6 * sums[3]}),
    ):
        weighted_docs = importance_resample(
            raw_docs.distinct(), log_ratios, 1, passage_features=passage_features
        )
        assert index_by_key(weighted_docs, "doc_id", "log_weight") == pytest.approx(
            expected
        )


def test_ratios_back_off_unless_difference_is_large_and_significant():
    target_counts = np.array([5500, 4500, 0, 0])
    raw_counts = np.array([9950, 9950, 2, 98])
    weak_a, weak_b, rare, significant = ratios = np.exp(
        compute_backoff_log_ratios(target_counts, raw_counts)
    )
    assert weak_a == weak_b == rare > 1 and significant == pytest.approx(0.5 / 49.5)
    assert ratios @ raw_counts / raw_counts.sum() == pytest.approx(1, abs=1e-3)


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    log_ratios = np.zeros(BUCKETS)
    log_ratios[extract_hashed_features(pa.array(["heavy"]))[0]] = (
        math.log(3) / PASSAGE_FEATURES
    )
    docs = documents(
        spark,
        [(doc_id, "heavy" if doc_id % 2 else "light") for doc_id in range(40_000)],
    )

    def sample_doc_ids(df, seed):
        return {
            row.doc_id
            for row in importance_resample(df, log_ratios, 1000, seed)
            .filter("selected")
            .collect()
        }

    sample = sample_doc_ids(docs, 1)
    assert len(sample) == 1000 and sum(
        doc_id % 2 for doc_id in sample
    ) == pytest.approx(750, abs=45)
    assert sample_doc_ids(docs.repartition(3), 1) == sample != sample_doc_ids(docs, 2)


def test_selection_matches_held_out_labels(spark, samples, tmp_path):
    labels = jobs.read_table(spark, str(samples / "sf0.1"), "labels")
    labels.filter("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(samples / "sf0.1/documents.parquet")
    selected = index_by_key(
        jobs.quality_resampling(spark, str(tmp_path)), "doc_id", "selected"
    )
    held_out = labels.filter("doc_id % 2 = 1").collect()
    assert (
        np.mean(
            [selected[row.doc_id] for row in held_out if row.quality and not row.toxic]
        )
        > 0.95
    )
    assert (
        np.mean([selected[row.doc_id] for row in held_out if row.quality and row.toxic])
        < 0.25
    )
    assert np.mean([selected[row.doc_id] for row in held_out if not row.quality]) < 0.05


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "log_weight")
    rows = (
        importance_resample(docs, fit_log_ratios(docs.filter("doc_id = 4"), docs), 2)
        .orderBy("sample_rank")
        .collect()
    )
    assert [row.sample_rank for row in rows] == list(range(1, 12))
    assert [row.doc_id for row in rows if row.selected] == [4, 4]
    assert [(row.features, row.log_weight) for row in rows[-4:]] == [(0, 0)] * 4


def test_handles_empty_input(spark):
    empty_docs = documents(spark, [])
    log_ratios = fit_log_ratios(empty_docs, documents(spark, [(1, "text")]))
    assert (
        not log_ratios.any()
        and importance_resample(empty_docs, log_ratios, 5).isEmpty()
    )
