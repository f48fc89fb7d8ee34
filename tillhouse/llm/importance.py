"""Select documents similar to a target set using importance resampling (Xie et al., 2023).

A generative model, a distribution over hashed unigrams and bigrams, is fitted to the target texts and another
to the raw corpus. A document's importance weight is its likelihood ratio under the two, normalized to
a standard passage length. Adding Gumbel noise to the log weights and taking the top k samples k
documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.arrays import (
    SpanHasher,
    assign_hash_buckets,
    mix64,
    lengths_to_parent_indices,
)
from tillhouse.llm.common.batches import (
    Batches,
    split_batches,
    struct_array,
    get_bytes_and_offsets,
    make_text_udf,
)
from tillhouse.llm.common.counts import Tallies, aggregate_counts
from tillhouse.operators.running import add_running_totals
from tillhouse.sources.scratch import materialize

# Unigrams use separate buckets so that collisions with the far more numerous bigrams cannot mask informative words.
_UNIGRAM_BITS = 20
_BIGRAM_BITS = 18
BUCKETS = (1 << _UNIGRAM_BITS) + (1 << _BIGRAM_BITS)
# Approximate feature count of a 400-word passage.
PASSAGE_FEATURES = 1024

# A bucket is significant if its target and raw rates differ by this factor and it passes a G-test at p = 0.001.
_SIGNIFICANCE_RATIO = 2
_SIGNIFICANCE_DEVIANCE = 10.83
_PSEUDOCOUNT = 0.5

# A token is a run of word bytes (letters, digits and non-ASCII bytes) or a run of punctuation.
_BLANK, _WORD, _PUNCTUATION = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _BLANK
            if byte <= 32
            else _WORD if byte > 127 or chr(byte).isalnum() else _PUNCTUATION
        )
        for byte in range(256)
    ],
    np.uint8,
)


def fit_log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Estimate each feature bucket's log probability ratio of ``target`` texts to ``raw`` texts.

    Both inputs are counted in full, including duplicate rows; null texts are ignored. If either has no tokens,
    all ratios are 1, which makes the sample uniform.
    """

    def iter_feature_counts(batches: Batches) -> Tallies:
        for chunk in split_batches(batches):
            yield extract_hashed_features(chunk["text"])[0], 1

    return compute_backoff_log_ratios(
        *(
            aggregate_counts(df.select("text"), iter_feature_counts, BUCKETS)
            for df in (target, raw)
        )
    )


def compute_backoff_log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Compute per-bucket log probability ratios from the ``target`` and ``raw`` counts.

    The target model uses its own estimate only for significant buckets. The others back off to the raw
    distribution, scaled to the remaining probability mass, since sampling noise across many common words
    would otherwise outweigh the few words that the target never uses.
    """
    if not (target.any() and raw.any()):
        return np.zeros(len(raw))
    expected = raw * (target.sum() / raw.sum())
    log_ratios = np.log((target + _PSEUDOCOUNT) / (expected + _PSEUDOCOUNT))
    with np.errstate(divide="ignore", invalid="ignore"):
        deviance = 2 * (
            np.where(target > 0, target * np.log(target / expected), 0)
            - (target - expected)
        )
    use_backoff = (deviance < _SIGNIFICANCE_DEVIANCE) | (
        np.abs(log_ratios) < np.log(_SIGNIFICANCE_RATIO)
    )
    log_ratios[use_backoff] = np.log(
        (target[use_backoff].sum() + _PSEUDOCOUNT)
        / (expected[use_backoff].sum() + _PSEUDOCOUNT)
    )
    return log_ratios


def importance_resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    sample_size: int,
    seed: int = 0,
    passage_features: int | None = PASSAGE_FEATURES,
) -> DataFrame:
    """Return ``doc_id``, ``features``, ``log_weight``, 1-based ``sample_rank`` and ``selected`` for each row.

    The log weight is the mean log ratio of a text's features times ``passage_features``, which avoids
    length bias. If ``passage_features`` is None, the log ratios are summed instead.

    Exactly ``sample_size`` rows are selected, or all if there are fewer. The noise is a hash of ``seed``,
    ``doc_id`` and ``text``, so the sample is deterministic regardless of partitioning or task retries.

    A null or blank text has no features and log weight 0, and ranks last. Ties are broken by ascending
    ``doc_id``, nulls last; duplicate rows get consecutive ranks. Other columns are ignored, and
    empty input gives an empty result.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(texts: pa.Array) -> pa.StructArray:
        buckets, text_indices = extract_hashed_features(texts)
        feature_counts = np.bincount(text_indices, minlength=len(texts))
        scale = (
            1.0
            if passage_features is None
            else passage_features / np.maximum(feature_counts, 1)
        )
        sums = np.bincount(text_indices, broadcast_ratios.value[buckets], len(texts))
        return struct_array(features=feature_counts, log_weight=sums * scale)

    weight_udf = make_text_udf(
        docs.sparkSession, compute_weights, "features long, log_weight double"
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    weighted = docs.select(
        "doc_id",
        weight_udf("text").alias("weight"),
        (-F.log(-F.log(uniform))).alias("gumbel"),
    )
    # A unique row id avoids skew by letting many identical rows be ranked across multiple tasks.
    row_id = F.monotonically_increasing_id().alias("row")
    weighted = materialize(
        weighted.select("doc_id", "weight.*", "gumbel", row_id), "weights"
    )

    order = [
        F.col("features") == 0,
        (F.col("log_weight") + F.col("gumbel")).desc(),
        F.asc_nulls_last("doc_id"),
    ]
    ranked = add_running_totals(weighted, [], [*order, "row"], {"rank": F.lit(1)})
    rank = F.col("running_rank")
    selected = (rank <= sample_size).alias("selected")
    return ranked.select(
        "doc_id", "features", "log_weight", rank.alias("sample_rank"), selected
    )


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every unigram and bigram in ``texts``, and the index of its source text.

    Case is preserved, since all-caps text is a signal of low quality.
    """
    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] != _BLANK
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]

    unigrams = mix64(SpanHasher(data)(starts, ends))
    text_indices = lengths_to_parent_indices(np.diff(np.searchsorted(starts, offsets)))
    is_same_text = text_indices[1:] == text_indices[:-1]
    bigrams = (unigrams[:-1] * np.uint64(3) + unigrams[1:])[is_same_text]
    buckets = assign_hash_buckets(unigrams, _UNIGRAM_BITS), assign_hash_buckets(
        bigrams, _BIGRAM_BITS
    ) + (1 << _UNIGRAM_BITS)
    return np.concatenate(buckets), np.concatenate(
        [text_indices, text_indices[1:][is_same_text]]
    )
