"""Tests for SimHash near-duplicate grouping against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    documents,
    sorted_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_BROADCASTS, index_by_key, brute_force_components, settings
from tillhouse.llm import jobs
from tillhouse.llm.dedup.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_fingerprint_edges,
    find_near_duplicate_groups,
    build_signature_masks,
)
from tillhouse.operators.frames import create_local_dataframe


def near_duplicate_pairs(fingerprints: set[int]) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


@pytest.mark.parametrize("size", [1, 3, 4, 5, 6, 258, 259, 900])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(size):
    words = generate_text(size, size).split()
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in range(max(size - 3, 1))
    ]
    expected = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )
    assert fingerprint(" ".join(words).encode()) == expected


def test_fingerprint_normalises_only_ascii_case_and_whitespace():
    assert fingerprint(b" One\ttwo\x0b\x0cTHREE\r\n") == fingerprint(b"one two three")
    assert fingerprint("É".encode()) != fingerprint("é".encode())
    assert fingerprint("a b".encode()) != fingerprint(b"a b") != fingerprint(b"a\x1cb")
    assert fingerprint(None) == fingerprint(b" \n") == 0
    assert fingerprint(b"same " * 100_000) == xxh64_intdigest(
        b"same same same same", 42
    )


@pytest.mark.parametrize("fingerprints", [10**6, 10**12])
@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_near_duplicates_share_a_signature_at_any_corpus_size(distance, fingerprints):
    masks = build_signature_masks(distance, fingerprints)
    rng = random.Random(0)
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(not flipped_bits & mask for mask in masks)


@pytest.mark.parametrize("slice_weight", [4096, 16])
def test_edge_components_match_brute_force_at_hamming_distance_four(
    spark, slice_weight
):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(6)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(500)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    edges_df = find_fingerprint_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        4,
        slice_weight,
    )
    assert brute_force_components(
        edges_df.distinct().collect()
    ) == brute_force_components(near_duplicate_pairs(fingerprints))


def test_corpus_groups_match_brute_force(spark, corpus, corpus_texts):
    hashes = {
        doc_id: fingerprint(text.encode()) for doc_id, text in corpus_texts.items()
    }
    groups = {
        value: group
        for group in brute_force_components(near_duplicate_pairs(set(hashes.values())))
        for value in group
    }
    expected = {
        doc_id: (
            f"{value:016x}",
            min(
                other_id
                for other_id in hashes
                if hashes[other_id] in groups.get(value, [value])
            ),
        )
        for doc_id, value in hashes.items()
    }
    assert groups
    with settings(spark, NO_BROADCASTS):
        assert (
            index_by_key(
                jobs.simhash_groups(spark, corpus),
                "doc_id",
                "fingerprint",
                "component_id",
            )
            == expected
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "component_id")
    groups = (
        find_near_duplicate_groups(docs)
        .select("doc_id", "component_id", "group_size")
        .collect()
    )
    blank_group = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    singletons = [(doc_id, doc_id, 1) for doc_id in (None, 5, 5, -6, 2**63 - 1)]
    assert sorted_rows(groups) == sorted_rows(
        [*blank_group, *singletons, (4, 4, 2), (4, 4, 2)]
    )

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.select("doc_id").collect()) == sorted_rows(
        zip([1, None, 4, 5, 5, -6, 2**63 - 1])
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
