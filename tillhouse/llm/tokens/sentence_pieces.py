"""Encode text with a SentencePiece model and decode token ids back into text."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tillhouse.llm.common.arrays import lengths_to_offsets, ranges
from tillhouse.llm.common.batches import (
    binary_array,
    list_array,
    slices,
    struct_array,
    get_bytes_and_offsets,
    make_text_udf,
)
from tillhouse.llm.common.documents import with_struct_fields
from tillhouse.llm.tokens.files import read_vocabulary
from tillhouse.llm.tokens.normaliser import SPACE_MARK, Normaliser
from tillhouse.llm.tokens.transducer import Piece, PieceTransducer
from tillhouse.sources.shipping import ship_library

# Each distinct word is transduced once per chunk, so larger chunks repeat less work.
_CHUNK_BYTES = 1 << 21
_SPACE_MARK_BYTES = SPACE_MARK.encode()

# SentencePiece emits one replacement character per invalid UTF-8 byte.
_BYTEWISE_ERROR_HANDLER = "tillhouse.bytewise"
codecs.register_error(
    _BYTEWISE_ERROR_HANDLER, lambda error: ("\ufffd", error.start + 1)
)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add the token ``ids`` of each full ``text`` and a ``lossless`` flag for whether they decode back to it.

    The ids match SentencePiece's output, without BOS or EOS ids. Null text gives null in both columns, and
    empty text gives no ids. Rows are encoded independently, including duplicates. Input columns are preserved,
    but existing ``ids`` and ``lossless`` columns are replaced. Empty input returns an empty DataFrame.
    """
    model = _broadcast_model(docs.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = codec_of(model.value).encode(texts)
        return struct_array(
            ids=ids, lossless=pc.equal(codec_of(model.value).decode(ids), texts)
        )

    encode_udf = make_text_udf(
        docs.sparkSession,
        encode_batch,
        "ids array<int>, lossless boolean",
        _CHUNK_BYTES,
    )
    return with_struct_fields(docs, encode_udf("text"))


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing column of that name.

    A null array decodes to null. Control ids produce no output, and null or out-of-vocabulary ids
    decode as the unknown piece.
    """
    model = _broadcast_model(df.sparkSession, model_path)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk_slice in slices(ids.offsets.to_numpy(), _CHUNK_BYTES):
                yield codec_of(model.value).decode(ids[chunk_slice])

    return df.withColumn("text", decode_udf(F.col("ids").cast("array<long>")))


class PieceCodec:
    """Encodes arrays of texts and decodes arrays of id lists using a serialised SentencePiece model."""

    def __init__(self, serialised: bytes):
        model = ModelProto.FromString(serialised)
        spec = model.normalizer_spec
        if model.trainer_spec.treat_whitespace_as_suffix or not spec.escape_whitespaces:
            raise ValueError(
                "Only models that mark white space at the start of a piece are supported"
            )
        self._normalise = Normaliser(spec)
        self._transducer = PieceTransducer(model)
        self._pieces_end_with_words = not any(
            SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in model.pieces
        )
        self._unknown_id = [piece.type for piece in model.pieces].index(Piece.UNKNOWN)
        self._surfaces = pa.array(
            [
                _piece_to_bytes(piece, model.trainer_spec.unk_surface)
                for piece in model.pieces
            ]
        )
        self._is_marked = [
            piece.type == Piece.NORMAL and piece.piece[0] == SPACE_MARK
            for piece in model.pieces
        ]
        self._skips_spaces = spec.remove_extra_whitespaces
        self._has_prefix = spec.add_dummy_prefix or spec.remove_extra_whitespaces

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids. Each distinct word is transduced only once."""
        data, offsets = get_bytes_and_offsets(
            pa.array([self._normalise(text) for text in texts.to_pylist()], pa.string())
        )
        word_bounds = self._word_bounds(data, offsets)
        words = binary_array(data, word_bounds).view(pa.string()).dictionary_encode()
        word_ids, word_offsets = self._transducer.transduce(
            words.dictionary.to_pylist()
        )
        lengths = np.diff(word_offsets)[words.indices]
        ids = word_ids[ranges(word_offsets[words.indices], lengths)]
        id_offsets = lengths_to_offsets(lengths)[np.searchsorted(word_bounds, offsets)]

        # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
        unknown_indices = np.flatnonzero(ids == self._unknown_id)
        duplicates = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], id_offsets
        )
        return list_array(
            np.delete(ids, duplicates),
            id_offsets - np.searchsorted(duplicates, id_offsets),
            texts.is_null(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, byte_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        texts, start = [], 0
        for length in id_lists.value_lengths().to_pylist():
            end = start + (length or 0)
            byte_start = self._after_prefix(ids, byte_offsets, start, end)
            texts.append(
                None
                if length is None
                else data[byte_start : byte_offsets[end]]
                .tobytes()
                .decode(errors=_BYTEWISE_ERROR_HANDLER)
            )
            start = end
        return pa.array(texts, pa.string())

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets no piece can span: text boundaries and, in most models, the start of each space-mark run."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._pieces_end_with_words:
            mark_offsets = np.flatnonzero(
                (data[:-2] == _SPACE_MARK_BYTES[0])
                & (data[1:-1] == _SPACE_MARK_BYTES[1])
                & (data[2:] == _SPACE_MARK_BYTES[2])
            )
            is_boundary[mark_offsets] = True
            is_boundary[mark_offsets + len(_SPACE_MARK_BYTES)] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _after_prefix(
        self, ids: np.ndarray, byte_offsets: np.ndarray, start: int, end: int
    ) -> int:
        """Return the byte offset where the text of ``ids[start:end]`` begins, skipping the normaliser's prefix space."""
        for position in range(start, end):
            size = byte_offsets[position + 1] - byte_offsets[position]
            has_space_prefix = self._has_prefix and self._is_marked[ids[position]]
            if size > (has_space_prefix and self._skips_spaces):
                return byte_offsets[position] + has_space_prefix
        return byte_offsets[end]


@lru_cache(maxsize=1)
def codec_of(serialised: bytes) -> PieceCodec:
    """Return the compiled codec, cached for reuse across tasks."""
    return PieceCodec(serialised)


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast:
    ship_library(spark)
    return spark.sparkContext.broadcast(read_vocabulary(spark, path))


def _piece_to_bytes(piece: Piece, unk_surface: str) -> bytes:
    if piece.type == Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    special_surfaces = {Piece.CONTROL: "", Piece.UNKNOWN: unk_surface}
    return special_surfaces.get(
        piece.type, piece.piece.replace(SPACE_MARK, " ")
    ).encode()
