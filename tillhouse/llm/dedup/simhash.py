"""Near-duplicate document detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment
differs in at most one bit. Each segment is indexed once per bit with that bit masked out, so such
fingerprints share a signature and are paired by an equi-join, after which their distance is verified. The
segments are nearly twice as long as in the basic pigeonhole scheme, giving far fewer false positives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.common.batches import make_text_udf
from tillhouse.llm.common.documents import DOCUMENT_KEY, document_key, join_decisions
from tillhouse.llm.dedup.linking import SLICE_WEIGHT, find_spanning_edges
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import get_shuffle_partitions
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
# Above this many random collisions per signature, longer signatures are worth the extra rows.
_MAX_RANDOM_COLLISIONS = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``group_size`` for each row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and ``group_size`` is the component's row count.

    A null or blank text has fingerprint zero and is linked like any other. Duplicate rows are
    preserved. Rows with a null ``doc_id`` are included, and a group with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input gives an empty result.
    """
    members, groups = _cluster_documents(
        docs, shingle_words, max_distance, slice_weight
    )
    return lookup(members, groups, ["group"]).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group found by :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties, including duplicate rows, are broken by hash.
    """
    members, groups = _cluster_documents(
        docs, shingle_words, max_distance, SLICE_WEIGHT
    )
    decisions = (
        lookup(members, groups, ["group"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.count_if(F.struct(*DOCUMENT_KEY) == F.col("first")).alias("first_rows"))
    )
    decisions = materialize(decisions.filter(F.col("first_rows") != 1), "verdicts")
    joined = join_decisions(docs, decisions)
    deduplicated = joined.filter(F.isnull("first_rows")).select("row")
    if not decisions.filter(has_ties := F.col("first_rows") > 1).isEmpty():
        order = [F.xxhash64(F.col("row").cast("string"))]
        deduplicated = deduplicated.union(
            get_top_n_per_key(joined.filter(has_ties), DOCUMENT_KEY, order, 1).select(
                "row"
            )
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of UTF-8 ``text``: the bits set in the XXH64 of more than half of its word shingles.

    Lowercasing and whitespace splitting are ASCII-only. A text with too few words forms a single shingle.
    """
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(width)), strict=False),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        # Sum eight one-byte counters per 64-bit word, at most 255 rows at a time to avoid overflow.
        bits = np.unpackbits(batch.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        bit_counts += (
            np.add.reduceat(bits, range(0, len(batch), 255))
            .view(np.uint8)
            .sum(0, np.int64)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "little"
    )


def build_signature_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bitmasks such that two values within ``max_distance`` bits are equal under at least one of them.

    With billions of fingerprints, many collide on a segment variant by chance. In that case each variant is
    extended by each of ``max_distance + 1`` blocks of the remaining bits, at least one of which must also match.
    """
    masks = []
    for segment in np.array_split(np.arange(64), max_distance // 2 + 1):
        extensions = [0]
        if num_fingerprints > _MAX_RANDOM_COLLISIONS * 2 ** (len(segment) - 1):
            extensions = [
                _build_bitmask(block)
                for block in np.array_split(
                    np.setdiff1d(range(64), segment), max_distance + 1
                )
            ]
        masks += [
            _build_bitmask(segment[segment != wildcard]) | extension
            for wildcard in segment
            for extension in extensions
        ]
    return masks


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, slice_weight: int = SLICE_WEIGHT
) -> DataFrame:
    """Return spanning edges ``a``, ``b`` that connect distinct ``fingerprint`` values within ``max_distance`` bits."""
    distinct = materialize(
        fingerprints.select(F.col("fingerprint").alias("node")).distinct(), "distinct"
    )
    masks = (
        np.array(build_signature_masks(max_distance, distinct.count()), np.uint64)
        .view(np.int64)
        .tolist()
    )
    mask = F.explode(F.array(*(F.lit(value).cast("long") for value in masks))).alias(
        "mask"
    )
    # Repartition first, since each fingerprint explodes into dozens of rows.
    exploded = distinct.repartition(
        get_shuffle_partitions(distinct.sparkSession), "node"
    ).select("node", mask)
    entries = exploded.select(
        F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("key"), "node"
    )
    return find_spanning_edges(
        entries, partial(_make_verifier, max_distance), F.lit(1), slice_weight
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, slice_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and ``group``, and a summary of the groups with more than one row."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance must lie between 0 and 63"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    simhash_udf = make_text_udf(docs.sparkSession, compute_fingerprints, "long")
    fingerprints = materialize(
        docs.select(
            "doc_id", *document_key(), simhash_udf("text").alias("fingerprint")
        ),
        "fingerprints",
    )
    components = connected_components(
        find_fingerprint_edges(fingerprints, max_distance, slice_weight)
    )
    members = lookup(
        fingerprints, components.toDF("fingerprint", "group"), ["fingerprint"]
    )
    members = members.withColumn("group", F.coalesce("group", "fingerprint"))
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"),
        F.min(F.struct(*DOCUMENT_KEY)).alias("first"),
        F.count("*").alias("group_size"),
    )
    return members, materialize(groups.filter(F.col("group_size") > 1), "groups")


def _make_verifier(
    max_distance: int, entries: pa.RecordBatch
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    values = entries["node"].to_numpy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(values[left] ^ values[right])
        <= max_distance
    )


def _build_bitmask(bits: np.ndarray) -> int:
    return sum(1 << bit for bit in bits.tolist())
