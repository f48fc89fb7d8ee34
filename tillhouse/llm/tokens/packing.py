"""Pack related documents into the same training sequence using lexical retrieval.

A model only learns to use its full context if that context is relevant to what follows (Staniszewski
et al., 2023). Documents are therefore sharded by word overlap, each shard builds a BM25 index, and a seed
document's window is filled greedily with its highest-scoring unused neighbours. A neighbour that overflows
is split, and its remainder seeds the next window. Only the last window of a shard has padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.arrays import (
    assign_hash_buckets,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from tillhouse.llm.common.batches import (
    Batches,
    binary_array,
    split_batches,
    map_batches,
    release_memory,
    get_bytes_and_offsets,
)
from tillhouse.llm.common.counts import Tallies, aggregate_counts
from tillhouse.llm.tokens.bm25 import (
    TERM_BITS,
    Bm25Index,
    CorpusStatistics,
    build_postings,
    extract_terms,
)
from tillhouse.llm.tokens.files import read_vocabulary
from tillhouse.llm.tokens.word_tokenizer import WordTokenizer, tokenizer_of
from tillhouse.sources.scratch import materialize

_TOPIC_BITS = 14
# Approximate cap on the number of passages per shard, regardless of how short they are.
_PASSAGES_PER_SHARD = 1 << 13
_TEXT_BATCH_BYTES = 1 << 20
_PASSAGE_SCHEMA = (
    "doc_id long, copy long, start long, doc_tokens long, topic long, ids binary"
)
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingSettings:
    """The sequence length, end-of-document token id, and target shard size in tokens."""

    window: int = 2048
    end_id: int = 1
    shard_tokens: int = 1 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack documents into training sequences, returning one row per document piece.

    Every token of every ``text``, including its end id, belongs to exactly one piece. A piece covers
    ``length`` tokens from position ``start`` of document ``doc_id`` (``doc_tokens`` long), placed at
    ``offset`` in ``sequence_id``. ``ids`` stores the tokens as little-endian uint32 values. A document
    longer than the window first fills whole windows on its own.

    Null text is treated as empty and produces only the end id. Every row is packed, including duplicates
    and rows with a null ``doc_id``. Score ties go to the smaller ``doc_id``. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if min(settings.window, settings.shard_tokens) < 1 or settings.end_id < 0:
        raise ValueError(
            "window and shard_tokens must be positive, and end_id not negative"
        )
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(
        read_vocabulary(spark, tokenizer_path)
    )
    packer = _Packer(settings, WordTokenizer(broadcast_vocab.value).ends_word)
    passages = materialize(packer.passages(docs, broadcast_vocab), "passages")
    corpus_stats, topic_tokens = packer.statistics(passages)
    broadcast_stats = spark.sparkContext.broadcast(corpus_stats)

    def pack_shard(shard: pa.Table) -> pa.Table:
        pieces = packer.pack(shard, broadcast_stats.value)
        release_memory()
        return pieces

    return (
        _assign_shards(passages, topic_tokens, settings.shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` from :func:`pack_documents` per ``sequence_id`` and collect the piece ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    concatenated_ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["offset"].alias("offsets"), concatenated_ids.alias("ids")
    )


def fill_windows(
    index: Bm25Index, lengths: list[int], window: int
) -> Iterator[tuple[int, int, int]]:
    """Fill consecutive windows greedily, yielding (passage, start, length) for each piece in order."""
    # Additive score mask that excludes passages that are already packed.
    used_mask = np.where(np.equal(lengths, window), -np.inf, 0.0)
    yield from ((passage, 0, window) for passage in np.flatnonzero(used_mask).tolist())
    scores, remaining = used_mask, window
    for _ in range(np.count_nonzero(used_mask == 0)):
        passage = int(scores.argmax())
        used_mask[passage] = scores[passage] = -np.inf
        start = remaining if lengths[passage] > remaining else 0
        if start:
            yield passage, 0, start
            remaining = window
        if remaining == window:
            scores = index.scores(passage) + used_mask
        yield passage, start, lengths[passage] - start
        remaining = remaining - (lengths[passage] - start) or window


@dataclass(frozen=True)
class _Packer:
    """The packing steps that run on executors. A passage is a document, or up to one window of a longer one."""

    settings: PackingSettings
    ends_word: np.ndarray

    @property
    def _id_type(self) -> str:
        return (
            "<u2"
            if max(len(self.ends_word) - 1, self.settings.end_id) < 1 << 16
            else "<u4"
        )

    def passages(self, docs: DataFrame, broadcast_vocab: Broadcast) -> DataFrame:
        def tokenise_batches(batches: Batches) -> Batches:
            for chunk in split_batches(batches, limit=_TEXT_BATCH_BYTES):
                yield self._passages_of(chunk, tokenizer_of(broadcast_vocab.value))

        indexed_docs = docs.select(
            F.col("doc_id").cast("long"),
            "text",
            F.monotonically_increasing_id().alias("row"),
        )
        return map_batches(indexed_docs, tokenise_batches, _PASSAGE_SCHEMA)

    def statistics(self, passages: DataFrame) -> tuple[CorpusStatistics, np.ndarray]:
        """Compute the corpus statistics of ``passages`` and the shard capacity, in tokens, that each topic needs."""
        topics_offset = 1 << TERM_BITS
        totals_offset = (1 << TERM_BITS) + (1 << _TOPIC_BITS)
        min_passage_tokens = self.settings.shard_tokens // _PASSAGES_PER_SHARD

        def emit_counts(batches: Batches) -> Tallies:
            for chunk in split_batches(batches, "ids"):
                ids, offsets = self._ids_of(chunk["ids"])
                yield build_postings(ids, offsets, self.ends_word).term, 1
                yield topics_offset + chunk["topic"].to_numpy(), np.maximum(
                    np.diff(offsets), min_passage_tokens
                )
                yield totals_offset + np.arange(2), np.array([len(chunk), len(ids)])

        counts = aggregate_counts(
            passages.select("topic", "ids"), emit_counts, totals_offset + 2
        )
        doc_freqs, topic_tokens, totals = np.split(
            counts, [topics_offset, totals_offset]
        )
        return CorpusStatistics.of(doc_freqs, *totals), topic_tokens

    def pack(self, shard: pa.Table, corpus_stats: CorpusStatistics) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "copy", "start")]
        )
        ids, offsets = self._ids_of(shard["ids"].combine_chunks())
        lengths = np.diff(offsets)
        index = Bm25Index(
            build_postings(ids, offsets, self.ends_word), lengths, corpus_stats
        )
        passages, starts, sizes = np.array(
            list(fill_windows(index, lengths.tolist(), self.settings.window))
        ).T
        piece_offsets = lengths_to_offsets(sizes)
        spans = zip(offsets[passages] + starts, sizes, strict=True)
        packed_ids = np.concatenate(
            [ids[start : start + size] for start, size in spans], dtype="<u4"
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(passages),
                "start": shard["start"].to_numpy()[passages] + starts,
                "length": sizes,
                "doc_tokens": shard["doc_tokens"].take(passages),
                "sequence_id": (shard["shard"][0].as_py() << 32)
                + piece_offsets[:-1] // self.settings.window,
                "offset": piece_offsets[:-1] % self.settings.window,
                "ids": binary_array(packed_ids, piece_offsets),
            }
        )

    def _passages_of(
        self, chunk: pa.RecordBatch, tokenizer: WordTokenizer
    ) -> pa.RecordBatch:
        ids, offsets = tokenizer.encode(chunk["text"])
        ids = np.insert(ids.astype(self._id_type), offsets[1:], self.settings.end_id)
        doc_tokens = np.diff(offsets) + 1
        passage_counts = -(-doc_tokens // self.settings.window)
        row_indices = lengths_to_parent_indices(passage_counts)
        starts = ranges(0, passage_counts) * self.settings.window
        passage_offsets = np.append(
            lengths_to_offsets(doc_tokens)[row_indices] + starts, len(ids)
        )

        # The topic is a MinHash: two passages share it with probability equal to the Jaccard similarity of their words.
        terms, term_offsets = extract_terms(ids, passage_offsets, self.ends_word)
        topics = assign_hash_buckets(
            np.minimum.reduceat(mix64(terms + 1), term_offsets[:-1]), _TOPIC_BITS
        )
        # Salt only duplicate doc_ids with their input position, so that they can be spread across shards.
        salts = chunk["row"].to_numpy() + 1
        salts[
            np.unique(chunk["doc_id"].fill_null(-1).to_numpy(), return_index=True)[1]
        ] = 0
        columns = {
            "doc_id": chunk["doc_id"].take(row_indices),
            "copy": salts[row_indices],
            "start": starts,
        }
        return pa.record_batch(
            columns
            | {
                "doc_tokens": doc_tokens[row_indices],
                "topic": topics,
                "ids": binary_array(ids, passage_offsets),
            }
        )

    def _ids_of(self, binary_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(binary_ids)
        ids = data.view(self._id_type)
        return ids, offsets // ids.itemsize


def _assign_shards(
    passages: DataFrame, topic_tokens: np.ndarray, shard_tokens: int
) -> DataFrame:
    """Range-partition passages into evenly sized shards by the cumulative token count of their topics.

    Each passage is hashed to a position within its topic's range, so small topics share a shard and
    large topics span as many shards as they need.
    """
    total_tokens = max(int(topic_tokens.sum()), 1)
    shards_per_token = -(-total_tokens // shard_tokens) / total_tokens
    bounds = lengths_to_offsets(topic_tokens) * shards_per_token
    topic_ranges = pa.table(
        {
            "topic": np.arange(len(topic_tokens)),
            "from": bounds[:-1],
            "span": np.diff(bounds),
        }
    )
    joined_df = passages.join(
        F.broadcast(passages.sparkSession.createDataFrame(topic_ranges)), "topic"
    )
    shard = F.floor(
        F.col("from")
        + F.col("span") * _hash_to_unit_interval("doc_id", "copy", "start")
    )
    return joined_df.select(
        shard.alias("shard"), "doc_id", "copy", "start", "doc_tokens", "ids"
    )


def _hash_to_unit_interval(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 32) / 2.0**32
