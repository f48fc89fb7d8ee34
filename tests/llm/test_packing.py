"""Tests for sequence packing: each token is packed once, windows are full and related documents are grouped."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import jobs
from tillhouse.llm.common.arrays import lengths_to_offsets
from tillhouse.llm.tokens.bm25 import (
    TERM_BITS,
    Bm25Index,
    CorpusStatistics,
    build_postings,
)
from tillhouse.llm.tokens.files import resolve_tokenizer_path
from tillhouse.llm.tokens.packing import (
    PackingSettings,
    assemble_sequences,
    pack_documents,
)
from tillhouse.llm.tokens.word_tokenizer import WordTokenizer

FRAGMENTS = [
    "the",
    "It",
    "aaa",
    "'s",
    "'ll",
    "12",
    "<|endoftext|>",
    *"' \n\x1c\xa0.€\u0301ΣİéÉßÿЙ×",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@cache
def both_tokenizers(
    name: str = jobs.PACKING_TOKENIZER,
) -> tuple[WordTokenizer, Tokenizer]:
    return WordTokenizer(
        Path(resolve_tokenizer_path(name)).read_bytes()
    ), Tokenizer.from_file(resolve_tokenizer_path(name))


def assert_packed(chunks, rows, window_size):
    """Assert that each token of ``rows`` is packed exactly once, with no gaps. Return lengths by sequence ID."""
    reference = both_tokenizers()[1]
    encoded_docs = [
        (doc_id, [*reference.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        ids = np.frombuffer(chunk.ids, "<u4").tolist()
        actual.update(
            (chunk.doc_id, chunk.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, chunk.start)
        )
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and 0 < chunk.length == len(ids)
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert actual == expected and max(sequence_lengths.values()) <= window_size
    return sequence_lengths


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_word_tokenizer_matches_reference_tokenizer(name, texts):
    word_tokenizer, reference = both_tokenizers(name)
    assert word_tokenizer.works_by_word == (name == jobs.PACKING_TOKENIZER)
    ids, offsets = word_tokenizer.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_scores_match_bm25_formula():
    passages = [[1, 2, 2, 3], [2, 3, 3, 3, 4, 4], [4, 5], [1], *[[3, 6]] * 60]
    lengths = np.array([len(passage) for passage in passages])
    postings = build_postings(
        np.concatenate(passages).astype(np.uint16),
        lengths_to_offsets(lengths),
        np.ones(9, bool),
    )
    corpus_stats = CorpusStatistics.of(
        np.bincount(postings.term, minlength=1 << TERM_BITS), 64, lengths.sum()
    )

    def score_term(term: int, passage: list[int]) -> float:
        doc_freq = sum(term in doc for doc in passages)
        term_freq = passage.count(term)
        idf = math.log(1 + (64 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(passage) / lengths.mean()))
        )

    expected = [
        sum(score_term(term, passage) for term in {1, 2, 3}) for passage in passages
    ]
    assert Bm25Index(postings, lengths, corpus_stats).scores(0) == pytest.approx(
        expected
    )


def test_corpus_packing_pads_only_last_window_of_each_shard(
    spark, corpus, corpus_texts
):
    chunks = jobs.build_packing_plan(
        jobs.read_table(spark, corpus, "documents")
    ).collect()
    sequence_lengths = assert_packed(chunks, corpus_texts.items(), 2048)
    assert all(
        size == 2048 or sequence_id + 1 not in sequence_lengths
        for sequence_id, size in sequence_lengths.items()
    )
    assert sum(sequence_lengths.values()) > 0.995 * 2048 * len(sequence_lengths)
    assert all(chunk.ids_crc32 == zlib.crc32(chunk.ids) for chunk in chunks)
    assert sorted(jobs.retrieval_packing(spark, corpus).collect()) == sorted(
        chunk[:-1] for chunk in chunks
    )


def test_documents_on_same_topic_share_a_window(spark):
    topics = [
        "cat dog bird",
        "red green blue",
        "oak elm pine",
        "sun moon star",
        "tea milk juice",
    ]
    docs = documents(
        spark, [(doc_id, f"the {topics[doc_id % 5]}") for doc_id in range(20)]
    )
    chunks = pack_documents(
        docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), PackingSettings(window=20)
    )
    assert (
        len({(chunk.sequence_id, chunk.doc_id % 5) for chunk in chunks.collect()}) == 5
    )
    assert [
        (row.offsets, len(row.ids)) for row in assemble_sequences(chunks).collect()
    ] == [([0, 5, 10, 15], 80)] * 5


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = [(1, generate_text("same", 10))] * 1000 + [
        (doc_id, generate_text(doc_id, 10)) for doc_id in range(2, 1000)
    ]
    packing_settings = PackingSettings(window=64, shard_tokens=5000)
    chunks = pack_documents(
        documents(spark, rows),
        resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        packing_settings,
    )
    sequence_lengths = assert_packed(chunks.collect(), rows, 64)
    windows_by_shard = Counter(sequence_id >> 32 for sequence_id in sequence_lengths)
    assert max(windows_by_shard.values()) * 64 < 1.5 * packing_settings.shard_tokens


def test_empty_documents_do_not_skew_shards(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "string(NULL) AS text")
    shards = pack_documents(
        docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    ).selectExpr("sequence_id >> 32 AS shard")
    shard_sizes = [row["count"] for row in shards.groupBy("shard").count().collect()]
    assert sum(shard_sizes) == 60_000 and max(shard_sizes) < 10_000


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    tokenizer_path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "ids")
    assert_packed(
        pack_documents(docs, tokenizer_path).collect(), edge_case_rows(), 2048
    )
    assert pack_documents(documents(spark, []), tokenizer_path).isEmpty()
