"""Tests for line deduplication, checked against brute-force reference implementations."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import support
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.dedup import segment_index
from tillhouse.llm.dedup.edit_distance import pairs_within_edits, within_edits
from tillhouse.llm.dedup.edit_join import (
    EditThreshold,
    compute_segment_keys,
    find_similar_line_edges,
)
from tillhouse.llm.dedup.length_bands import find_long_line_edges
from tillhouse.llm.dedup.lines import deduplicate_lines, drop_repeated_lines
from tillhouse.operators.frames import create_local_dataframe


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def apply_random_edits(line: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "\U0001f642"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def matching_pairs(lines: set[str], threshold: EditThreshold) -> list[tuple[str, str]]:
    def is_match(a: str, b: str) -> bool:
        max_edits = threshold.edits(min(len(a), len(b)))
        return abs(len(a) - len(b)) <= max_edits and edit_distance(a, b) <= max_edits

    return [pair for pair in combinations(lines, 2) if is_match(*pair)]


def within_edit_rate(a: str, b: str) -> bool:
    return within_edits(a, b, min(len(a), len(b)) // 16)


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(a, b, limit):
    assert within_edits(a, b, limit) == (edit_distance(a, b) <= limit)


def test_batched_edit_distance_matches_full_matrix():
    rng = random.Random(3)
    for _ in range(150):
        lines = ["".join(rng.choices("abé", k=rng.randrange(40))) for _ in range(6)]
        pairs = [
            sorted((line, apply_random_edits(line, rng.randrange(20), rng)), key=len)
            for line in lines
        ]
        limits = [
            max(len(b) - len(a), edit_distance(a, b) - rng.randrange(2))
            for a, b in pairs
        ]
        matches = pairs_within_edits(
            [b for _, b in pairs], [a for a, _ in pairs], np.array(limits)
        )
        assert matches.tolist() == [
            edit_distance(*pair) <= limit
            for pair, limit in zip(pairs, limits, strict=True)
        ]


@pytest.mark.parametrize(
    "threshold",
    [EditThreshold(), EditThreshold(2), EditThreshold(1, 2), EditThreshold(4, 3)],
)
def test_matching_lines_always_share_a_segment_key(threshold):
    rng = random.Random(0)
    for seed in range(1500):
        line = generate_text(seed, rng.randint(1, 8))
        for pair in matching_pairs(
            {
                line,
                apply_random_edits(line, rng.randint(1, threshold.max_edits or 4), rng),
            },
            threshold,
        ):
            shorter_keys, longer_keys = (
                compute_segment_keys([text], threshold)[0].tolist()
                for text in sorted(pair, key=len)
            )
            assert {key >> 1 for key in shorter_keys if key & 1} & {
                key >> 1 for key in longer_keys
            }


@pytest.mark.parametrize(
    ("slice_weight", "session"), [(4096, {}), (8, support.NO_BROADCASTS)]
)
def test_keeps_first_line_of_each_duplicate_cluster(spark, slice_weight, session):
    rng = random.Random(1)
    base_lines = [generate_text(seed, rng.randint(1, 8)) for seed in range(12)]
    texts = [
        [
            apply_random_edits(rng.choice(base_lines), rng.randrange(4), rng)
            for _ in range(4)
        ]
        for _ in range(60)
    ]
    clusters = support.brute_force_components(
        matching_pairs({line for lines in texts for line in lines}, EditThreshold())
    )
    seen, expected = set(), {}
    for doc_id, lines in enumerate(texts):
        retained_lines = []
        for line in lines:
            if line not in seen or not line.strip():
                retained_lines.append(line)
                seen |= next(
                    (cluster for cluster in clusters if line in cluster), {line}
                )
        expected[doc_id] = "\n".join(retained_lines)

    docs = documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in enumerate(texts)]
    )
    with support.settings(spark, session):
        assert (
            support.index_by_key(
                deduplicate_lines(docs, slice_weight=slice_weight), "doc_id", "text"
            )
            == expected
        )


def test_edit_threshold_scales_with_line_length(spark):
    # Each synthetic line has two deliberately corrupted copies: one at the edit threshold and one just over it.
    rows = []
    for length in (47, 48, 63, 160, 919, 5000):
        line = generate_text(length, length)[:length]
        at_limit, over_limit = list(line), list(line)
        for i in range(length // 16):
            at_limit[16 * i + 7] += "#"
            over_limit[16 * i + 9] = "%"
        rows.append(
            (length, "\n".join([line, "".join(at_limit), "".join(over_limit) + "%"]))
        )
    removed_lines = support.index_by_key(
        deduplicate_lines(documents(spark, rows)), "doc_id", "removed_lines"
    )
    assert removed_lines == {length: [1] for length, _ in rows}


@pytest.mark.parametrize("slice_weight", [4096, 1])
def test_clusters_match_brute_force_across_line_lengths(spark, slice_weight):
    # Synthetic lines, deliberately corrupted to land near the edit threshold.
    rng, texts = random.Random(2), []
    for seed, length in enumerate([*range(40, 140), *range(600, 720, 4)]):
        line = generate_text(seed, length)[:length]
        texts += [
            line,
            line,
            *(
                apply_random_edits(line, length // 16 + rng.randint(-1, 4), rng)
                for _ in range(3)
            ),
        ]
        texts += [line + "#" * (length // 16), "%" * (length // 16) + line]
    lines_df = create_local_dataframe(spark, zip(texts), "line string").selectExpr(
        "line", "line AS line_id"
    )
    edges = find_similar_line_edges(
        lines_df, len(texts), EditThreshold(), slice_weight
    ).collect()
    expected = {pair for pair in combinations(set(texts), 2) if within_edit_rate(*pair)}
    assert support.brute_force_components(set(edges)) == support.brute_force_components(
        expected
    )


def test_large_cluster_is_connected_across_partitions_with_few_edges(spark):
    cluster = [
        f"You are reading page {page:03d} of this rather long archive"
        for page in range(1000)
    ]
    near_duplicate = "You are reading page 777 of this rather long archive!"
    unrelated = generate_text("stranger", 10)
    partitions = (
        create_local_dataframe(spark, zip(texts), "line string").coalesce(1)
        for texts in (cluster, [near_duplicate, unrelated])
    )
    lines_df = (
        next(partitions).union(next(partitions)).selectExpr("line", "line AS line_id")
    )
    edges = find_similar_line_edges(
        lines_df, 1002, EditThreshold(), slice_weight=400
    ).collect()
    assert support.brute_force_components(set(edges)) == {
        frozenset([*cluster, near_duplicate])
    }
    assert len(edges) < 20 * len(cluster)


@pytest.mark.parametrize("length", [30, 200, 900])
def test_bit_parallel_batch_matches_per_pair_edit_distance(length):
    # Synthetic lines, deliberately corrupted to land near the edit threshold.
    rng, limit = random.Random(length), length // 16
    lines = [
        "".join(rng.choices("ab \0é", k=length - rng.randrange(9))) for _ in range(900)
    ]
    pairs = [
        sorted(
            (line, apply_random_edits(line, rng.randint(limit, 2 * limit), rng)),
            key=len,
        )
        for line in lines
    ]
    shorter, longer = zip(
        *((a, b) for a, b in pairs if len(b) - len(a) <= limit), strict=True
    )
    matches = pairs_within_edits(
        list(longer), list(shorter), np.full(len(shorter), limit)
    )
    assert matches.tolist() == [
        within_edits(a, b, limit) for a, b in zip(shorter, longer, strict=True)
    ]
    assert len(matches) > 400 and matches.any() and not matches.all()


@pytest.mark.parametrize(
    "threshold",
    [EditThreshold(), EditThreshold(3), EditThreshold(9, 2), EditThreshold(None, 7)],
)
def test_segment_index_matches_brute_force_on_repetitive_and_non_ascii_lines(
    threshold, monkeypatch
):
    for name in ("_PAIRS_AT_ONCE", "_PENDING_PAIRS", "_HASHED_AT_ONCE"):
        monkeypatch.setattr(segment_index, name, 500)
    # Synthetic lines, deliberately corrupted with random edits.
    rng = random.Random(4)
    base_lines = [
        "ab " * 40,
        "a" * 90,
        "жук и ёж 字 " * 9,
        generate_text(1, 200)[:110],
        generate_text(2, 200)[:60],
    ]
    limits = [int(threshold.edits(len(base))) for base in base_lines]
    lines = {
        apply_random_edits(base, rng.randrange(3 * limit), rng)
        for base, limit in zip(base_lines * 50, limits * 50, strict=True)
    }
    lines = sorted(lines, key=lambda line: (len(line), line))
    batch = pa.record_batch({"node": lines, "line": lines})
    split_at = 2 * len(lines) // 3
    short_index, long_index = (
        segment_index.SegmentIndex(part, threshold)
        for part in (batch[:split_at], batch[split_at:])
    )
    short_index.join_own_lines()
    long_index.join_own_lines()
    edges = pa.concat_batches(
        [
            short_index.links_of(batch[split_at:]),
            short_index.own_links(),
            long_index.own_links(),
        ]
    ).to_pylist()
    expected = [
        (a, b)
        for a, b in combinations(lines, 2)
        if within_edits(a, b, int(threshold.edits(len(a))))
    ]
    assert support.brute_force_components(
        tuple(edge.values()) for edge in edges
    ) == support.brute_force_components(expected)


def test_avoids_all_pairs_comparison_when_copies_match_only_the_original(monkeypatch):
    # A synthetic line, plus copies deliberately corrupted with exactly the maximum allowed number of edits.
    rng = random.Random(5)
    original = generate_text(5, 400)[:320]
    batch_sizes = []
    edit_offsets = [set(rng.sample(range(0, 320, 5), 4)) for _ in range(500)]
    copies = {
        "".join(
            "#" if pos - pos % 5 in offsets else char
            for pos, char in enumerate(original)
        )
        for offsets in edit_offsets
    }
    lines = [*sorted(copies), original]

    def count_comparisons(longer, shorter, limits):
        batch_sizes.append(len(limits))
        return pairs_within_edits(longer, shorter, limits)

    monkeypatch.setattr(segment_index, "pairs_within_edits", count_comparisons)
    index = segment_index.SegmentIndex(
        pa.record_batch({"node": lines, "line": lines}), EditThreshold()
    )
    index.join_own_lines()
    assert len(index.own_links()) == len(copies) and sum(batch_sizes) < 40 * len(lines)


def test_original_in_last_row_connects_cluster_when_pending_pair_limit_is_exceeded(
    monkeypatch,
):
    # A synthetic line, plus copies deliberately corrupted with exactly the maximum allowed number of edits.
    rng = random.Random(6)
    original = generate_text(6, 400)[:320]
    batch_sizes = []
    edit_offsets = [set(rng.sample(range(0, 320, 5), 4)) for _ in range(1000)]
    copies = {
        "".join(
            "#" if pos - pos % 5 in offsets else char
            for pos, char in enumerate(original)
        )
        for offsets in edit_offsets
    }
    lines = [
        "".join(rng.choice("0123456789") if char == "#" else char for char in copy)
        for copy in sorted(copies)
    ]
    lines.append(original)

    def count_comparisons(longer, shorter, limits):
        batch_sizes.append(len(limits))
        return pairs_within_edits(longer, shorter, limits)

    monkeypatch.setattr(segment_index, "pairs_within_edits", count_comparisons)
    monkeypatch.setattr(segment_index, "_PENDING_PAIRS", 1000)
    index = segment_index.SegmentIndex(
        pa.record_batch({"node": lines, "line": lines}), EditThreshold()
    )
    index.join_own_lines()
    assert support.brute_force_components(
        tuple(edge.values()) for edge in index.own_links().to_pylist()
    ) == {frozenset(lines)}
    assert sum(batch_sizes) < 10 * len(lines)


@pytest.mark.parametrize("length", [30, 200, 900])
def test_batch_with_repeated_lines_matches_per_pair_edit_distance(length):
    # Copies of a synthetic line, deliberately corrupted so that about half of the pairs match.
    rng, limit = random.Random(length), length // 16
    original = "".join(rng.choices("ab \0é字", k=length))
    lines = [
        apply_random_edits(original, rng.randint(0, limit + 2), rng) for _ in range(50)
    ]
    lines += [
        original,
        original[limit:],
        original[:-limit],
        original[limit // 2 :] + "\U0010ffff" * (limit // 2),
    ]
    pairs = [(a, b) for b in lines for a in lines if 0 <= len(b) - len(a) <= limit]
    matches = pairs_within_edits(
        [b for _, b in pairs], [a for a, _ in pairs], np.full(len(pairs), limit)
    )
    assert matches.tolist() == [within_edits(a, b, limit) for a, b in pairs]
    assert len(matches) > 400 and matches.any() and not matches.all()


def test_multi_slice_length_band_is_shuffled_once_and_joined_in_parallel(spark):
    # Synthetic lines of equal length, each paired with a deliberately corrupted copy.
    originals = [generate_text(seed, 400)[:400] for seed in range(250)]
    pairs = [(line, f"#{line[1:]}") for line in originals]
    texts = [line for pair in pairs for line in pair]
    lines_df = create_local_dataframe(
        spark, enumerate(texts), "line_id long, line string"
    ).coalesce(1)
    with support.stages_run(spark) as stages:
        edges = find_long_line_edges(
            lines_df, EditThreshold(), slice_weight=1
        ).collect()
    assert support.brute_force_components(
        (texts[a], texts[b]) for a, b in edges
    ) == support.brute_force_components(pairs)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < sum(map(len, texts))
    assert max(stage.numTasks() for stage in stages) > 12


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    notice = "All rights reserved by the authors"
    rows = [
        *edge_case_rows(),
        (7, f"{notice}\n\nown\n{notice}."),
        (8, f"{notice}\n"),
        (None, f"new\n{notice}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed_lines")
    deduped_rows = deduplicate_lines(docs).collect()
    expected = [(*row, []) for row in edge_case_rows()] + [
        (7, f"{notice}\n\nown", [3]),
        (8, "", [0]),
        (None, "new", [1]),
    ]
    assert sorted_rows(
        (row.doc_id, row.text, row.removed_lines) for row in deduped_rows
    ) == sorted_rows(expected)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in deduped_rows
    )
    assert all(
        row[name] == name for row in deduped_rows for name in CONFLICTING_COLUMNS
    )

    filtered_docs = drop_repeated_lines(docs)
    assert filtered_docs.columns == docs.columns
    assert sorted_rows(filtered_docs.select("doc_id").collect()) == sorted_rows(
        row[:1] for row in rows if row[0] != 8
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()


def test_corpus_has_no_duplicate_lines_and_retains_one_line_per_cluster(
    spark, corpus, corpus_texts
):
    deduped_texts = support.index_by_key(
        jobs.line_dedup(spark, corpus), "doc_id", "text"
    )
    retained_lines = [
        line for text in deduped_texts.values() for line in text.split("\n") if line
    ]
    assert deduped_texts.keys() == corpus_texts.keys() and len(retained_lines) == len(
        set(retained_lines)
    )
    lines = {
        line for text in corpus_texts.values() for line in text.split("\n") if line
    }
    for removed_line in lines - set(retained_lines):
        cluster = [removed_line]
        for line in cluster:
            cluster += [
                other
                for other in lines.difference(cluster)
                if within_edit_rate(line, other)
            ]
        assert len(set(cluster) & set(retained_lines)) == 1
