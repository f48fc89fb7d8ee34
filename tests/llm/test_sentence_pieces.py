"""Tests that the transducer produces the same token IDs and text as the SentencePiece library."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.support import documents, edge_case_rows, with_conflicting_columns
from tests.support import index_by_key
from tillhouse.llm import jobs
from tillhouse.llm.tokens.files import resolve_tokenizer_path
from tillhouse.llm.tokens.sentence_pieces import (
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from tillhouse.operators.frames import create_local_dataframe

FRAGMENTS = [
    "the",
    "ing",
    "aa",
    "  ",
    "--",
    "e\u0301",
    "東京",
    "<s>",
    *"a \n\t=éﬁＡ\u25817",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@cache
def both_codecs(kind: str) -> tuple[PieceCodec, SentencePieceProcessor]:
    """Return a ``PieceCodec`` and the reference processor for the same model.

    The BPE model is used unchanged unless ``kind`` is "unigram", which converts its vocabulary
    to a unigram model with random scores and full normalisation.
    """
    model = ModelProto.FromString(
        Path(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)).read_bytes()
    )
    if kind == "unigram":
        rng = random.Random(0)
        del model.pieces[3:259]
        for piece in model.pieces[3:]:
            piece.score = -rng.uniform(2, 12)
        model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
            TrainerSpec.UNIGRAM,
            False,
        )
        rules = ModelProto.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        )
        model.normalizer_spec.precompiled_charsmap = (
            rules.normalizer_spec.precompiled_charsmap
        )
        model.normalizer_spec.remove_extra_whitespaces = True
    return PieceCodec(model.SerializeToString()), SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_bpe_encoding_matches_reference(texts):
    codec, reference = both_codecs("bpe")
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_unigram_encoding_matches_reference_up_to_tie_breaking(texts):
    codec, reference = both_codecs("unigram")
    for actual, expected in zip(
        codec.encode(pa.array(texts)).to_pylist(), reference.encode(texts), strict=True
    ):
        # Segmentations such as ["a", "aa"] and ["aa", "a"] score the same; the library's rounding breaks the tie.
        assert sorted(actual) == sorted(expected) and reference.decode(
            actual
        ) == reference.decode(expected)


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_decoding_arbitrary_ids_matches_reference(kind):
    codec, reference = both_codecs(kind)
    rng = random.Random(0)
    space_id = reference.piece_to_id("▁")
    candidate_ids = [
        0,
        1,
        2,
        *[space_id] * 20,
        *range(3, 400),
        *rng.sample(range(len(reference)), 200),
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randint(1, 6)) for _ in range(3000)]
    assert codec.decode(pa.array(id_lists)).to_pylist() == reference.decode(id_lists)


def test_bpe_encoding_matches_reference_on_long_character_runs():
    codec, reference = both_codecs("bpe")
    texts = [
        "a" * 3001,
        " " * 1000,
        "=" * 777,
        "".join(random.Random(0).choices("etaoin", k=20_000)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_corpus_encoding_matches_reference_and_round_trips(spark, corpus, corpus_texts):
    reference = both_codecs("bpe")[1]
    encoded_df = jobs.sentence_pieces(spark, corpus)
    rows = index_by_key(
        decode_pieces(encoded_df, resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)),
        "doc_id",
        "ids",
        "text",
        "lossless",
    )
    assert rows == {
        doc_id: (reference.encode(text), text, True)
        for doc_id, text in corpus_texts.items()
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    reference = both_codecs("bpe")[1]
    path = Path(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)).as_uri()
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (7, "a▁b")]), "ids"
    )
    rows = encode_pieces(docs, path).collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = (
            (None, None)
            if row.text is None
            else (reference.encode(row.text), row.doc_id != 7)
        )
        assert (row.ids, row.lossless, row.row) == (*expected, "row")

    ids_df = create_local_dataframe(
        spark, [(1, None), (2, []), (3, [None, 10**6])], "doc_id long, ids array<long>"
    )
    assert index_by_key(decode_pieces(ids_df, path), "doc_id", "text") == {
        1: None,
        2: "",
        3: reference.decode([0, 0]),
    }
    assert decode_pieces(encode_pieces(documents(spark, []), path), path).isEmpty()
