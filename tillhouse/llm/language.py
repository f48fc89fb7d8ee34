"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, counted over all training texts.
A document is split into short spans, each assumed to be monolingual. Expectation-maximisation (EM)
estimates the mixture weights from the span likelihoods, and a language is added only if it improves the
document's log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.arrays import lengths_to_offsets, ranges
from tillhouse.llm.common.batches import (
    Batches,
    split_batches,
    list_array,
    struct_array,
    get_bytes_and_offsets,
    make_text_udf,
)
from tillhouse.llm.common.counts import Tallies, aggregate_counts
from tillhouse.llm.common.documents import with_struct_fields

UNDETERMINED = "und"
# A model takes 512 KiB per language; this limit keeps it small enough to broadcast.
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 17
_BACKGROUND_WEIGHT = 0.01
_SPAN_BYTES = 32
_EM_ITERATIONS = 50
_EM_TOLERANCE = 1e-3
_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"

# Non-letter ASCII bytes carry no language signal, so map them to spaces.
_SPACE = ord(" ")
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """N-gram model. ``log_probabilities`` has one row per language (sorted) and one column per hash bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of ``text`` per ``lang``, ignoring rows that lack either.

    Duplicate rows are counted each time they occur. Empty input produces a model with no languages.
    """
    labelled_df = labelled_df.select("lang", "text").filter(
        (F.col("lang") != UNDETERMINED) & F.isnotnull("text")
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Batches) -> Tallies:
        for chunk in split_batches(batches):
            ngram_buckets, lengths = _hash_ngrams(chunk["text"])
            language_indices = (
                pc.index_in(chunk["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            row_offsets = np.repeat(language_indices << _BUCKET_BITS, lengths)
            yield from ((row_offsets + buckets, 1) for buckets in ngram_buckets)

    counts = aggregate_counts(
        labelled_df, count_ngrams, len(languages) << _BUCKET_BITS
    ).reshape(-1, 1 << _BUCKET_BITS)
    nonempty_rows = np.flatnonzero(counts.any(1))
    # Smooth with a uniform background distribution so that unseen n-grams favour no language.
    frequencies = counts[nonempty_rows] / counts[nonempty_rows].sum(1, keepdims=True)
    probabilities = (1 - _BACKGROUND_WEIGHT) * frequencies + _BACKGROUND_WEIGHT / (
        1 << _BUCKET_BITS
    )
    return LanguageModel(
        tuple(languages[index] for index in nonempty_rows),
        np.log(probabilities).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 1.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` columns to ``docs``, based only on the full ``text``.

    ``languages`` lists the detected languages and their shares in descending order. Each additional
    language must improve the log-likelihood by ``penalty`` times the log of the text length. ``lang_pred``
    is the top language, with ties broken by name. ``score`` is its share multiplied by the probability
    that no excluded language fits the text better.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Rows are scored independently, including duplicates. Input columns are preserved unless
    they share a name with an output column. Empty input produces an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    identify_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _identify_batch(texts, broadcast_model.value, penalty),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(docs, identify_udf("text"))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Keep rows whose predicted language scores at least ``min_score``, filling null ``lang`` with the prediction.

    If the model has no languages, keep every row whose text contains a letter.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    scored_df = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    accepted_df = scored_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return accepted_df.select(labelled_row.alias("row")).select("row.*")


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bucket of the n-gram ending at each byte, per order, and each normalised text's byte length."""
    pad_width = max(_NGRAM_ORDERS) - 1
    lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(" " * pad_width, lowercased, " ", "")
    )
    data = _LETTER_BYTES.take(data)
    pad_indices = (offsets[:-1, None] + np.arange(pad_width)).ravel()
    keep_mask = np.r_[True, (data[1:] != _SPACE) | (data[:-1] != _SPACE)]
    keep_mask[pad_indices] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    data = data[keep_mask]

    window_mask = np.ones(len(data), bool)
    window_mask[(np.cumsum(lengths)[:, None] - np.arange(1, pad_width + 1)).ravel()] = (
        False
    )
    windows = np.ndarray(len(data), "<u4", np.pad(data, (0, pad_width)), strides=(1,))[
        window_mask
    ]
    ngram_hashes = [
        (windows >> np.uint32(32 - 8 * order)) * np.uint32(0x9E3779B1)
        for order in _NGRAM_ORDERS
    ]
    return [
        (hashes >> np.uint32(32 - _BUCKET_BITS)).astype(np.intp)
        for hashes in ngram_hashes
    ], lengths - pad_width


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    has_letter = (
        pc.match_substring_regex(texts, _LETTER_PATTERN)
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    shares = np.zeros((len(texts), len(model.languages) + 1))
    scores = np.zeros(len(texts))
    if model.languages and has_letter.any():
        spans = _SpanLikelihoods.of(texts.filter(pa.array(has_letter)), model)
        weights = _select_mixtures(spans, penalty)
        shares[has_letter, 1:], scores[has_letter] = weights.T, weights.max(
            0
        ) * _compute_confidence(spans, weights)

    names = pa.array([UNDETERMINED, *model.languages])
    ranking = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, ranking, 1)
    detected = struct_array(
        lang=names.take(ranking[sorted_shares > 0]),
        share=sorted_shares[sorted_shares > 0],
    )
    languages = list_array(detected, lengths_to_offsets((sorted_shares > 0).sum(1)))
    return struct_array(
        lang_pred=names.take(ranking[:, 0]),
        score=scores.clip(0, 1),
        languages=languages,
    )


@dataclass(frozen=True)
class _SpanLikelihoods:
    """Span ``likelihoods`` (one row per language, scaled by each span's maximum) and span ``counts`` per text."""

    likelihoods: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, model: LanguageModel) -> _SpanLikelihoods:
        ngram_buckets, lengths = _hash_ngrams(texts)
        counts = -(-lengths // _SPAN_BYTES)
        starts = (
            ranges(0, counts) * np.repeat(lengths, counts) // np.repeat(counts, counts)
        )
        starts += np.repeat(lengths_to_offsets(lengths)[:-1], counts)
        span_sums = [
            np.add.reduceat(sum(map(row.take, ngram_buckets)), starts)
            for row in model.log_probabilities
        ]
        # Correct for overlapping n-grams, which count each byte sum(_NGRAM_ORDERS) times.
        log_likelihoods = np.array(span_sums, np.float64) / sum(_NGRAM_ORDERS)
        return cls(np.exp(log_likelihoods - log_likelihoods.max(0)), counts)

    def only(self, text_mask: np.ndarray) -> _SpanLikelihoods:
        return _SpanLikelihoods(
            self.likelihoods[:, np.repeat(text_mask, self.counts)],
            self.counts[text_mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=-1)

    def joint(self, weights: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(weights, self.counts, axis=1)

    def log_likelihood(self, weights: np.ndarray) -> np.ndarray:
        return self.per_text(np.log(self.joint(weights).sum(0)))


def _estimate_mixture_weights(
    spans: _SpanLikelihoods, language_mask: np.ndarray
) -> np.ndarray:
    """Run EM over the languages in ``language_mask``, stopping early for each text once its weights converge."""
    weights = language_mask / language_mask.sum(0)
    active_indices = np.arange(len(spans.counts))
    for _ in range(_EM_ITERATIONS):
        joint = spans.joint(weights[:, active_indices])
        new_weights = spans.per_text(joint / joint.sum(0)) / spans.counts
        unconverged = (
            np.abs(new_weights - weights[:, active_indices]).max(0) > _EM_TOLERANCE
        )
        weights[:, active_indices] = new_weights
        if not unconverged.any():
            break
        spans = spans.only(unconverged)
        active_indices = active_indices[unconverged]
    return weights


def _select_mixtures(spans: _SpanLikelihoods, penalty: float) -> np.ndarray:
    """Return each text's weights over its top k languages in an unrestricted fit, choosing k by penalised likelihood."""
    num_languages = len(spans.likelihoods)
    unrestricted_weights = _estimate_mixture_weights(
        spans, np.ones((num_languages, len(spans.counts)))
    )
    upper_bound = spans.log_likelihood(unrestricted_weights)
    cost = penalty * np.log(spans.counts * _SPAN_BYTES)
    ranks = np.argsort(np.argsort(-unrestricted_weights, axis=0, kind="stable"), axis=0)

    weights = (ranks == 0).astype(np.float64)
    best_scores = spans.log_likelihood(weights)
    for num_extra in range(1, num_languages):
        can_improve = upper_bound - num_extra * cost > best_scores
        if not can_improve.any():
            break
        trial_spans = spans.only(can_improve)
        indices = np.flatnonzero(can_improve)
        trial_weights = _estimate_mixture_weights(
            trial_spans, ranks[:, can_improve] <= num_extra
        )
        scores = (
            trial_spans.log_likelihood(trial_weights) - num_extra * cost[can_improve]
        )
        improved = scores > best_scores[can_improve]
        weights[:, indices[improved]], best_scores[indices[improved]] = (
            trial_weights[:, improved],
            scores[improved],
        )
    return weights


def _compute_confidence(spans: _SpanLikelihoods, weights: np.ndarray) -> np.ndarray:
    """Return the posterior of each text's top language against the excluded ones, on the spans attributed to it."""
    top_language = weights.argmax(0)[None]
    joint = spans.joint(weights)
    responsibilities = np.take_along_axis(
        joint, np.repeat(top_language, spans.counts, axis=1), 0
    ) / joint.sum(0)
    log_likelihoods = spans.per_text(np.log(spans.likelihoods) * responsibilities)
    log_ratios = np.where(
        weights > 0,
        -np.inf,
        log_likelihoods - np.take_along_axis(log_likelihoods, top_language, 0),
    )
    return np.exp(-np.logaddexp.reduce(log_ratios, axis=0, initial=0))
