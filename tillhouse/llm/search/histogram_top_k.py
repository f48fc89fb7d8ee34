"""Exact top-k search by distributed histogram selection.

Every query is scored against every candidate, block by block, but the scores are never stored or
shuffled. Each pass aggregates a histogram per query over the range containing its k-th score and
narrows the range to one bin. Once the range is a single value, a final pass keeps the scores above that
cutoff and breaks ties at the cutoff by smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.search.vectors import (
    BlockSizes,
    Tiling,
    select_finite_vectors,
    block_to_matrix,
    deduplicate_vectors,
    rank_top_k,
)
from tillhouse.sources.scratch import materialize

BINS = 1024

_MAX_SCORE = 2**63 - 1
_SCORE_BATCH_SIZE = 1 << 20


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    scale: float,
    bins: int = BINS,
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``count`` candidates per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is quantised
    to ``floor(scale * x)``, and the score is the integer inner product. A query never matches its own id
    or a vector of a different dimension. Ties are broken by the smaller ``vec_id``.

    Rows are dropped if the id is null, or if the vector is null or has a null or non-finite component.
    Rows are deduplicated by id, keeping the greatest vector. Empty input produces an empty result. The job
    fails if the magnitude of a scaled component or a score reaches 2**63.
    """
    if count < 1 or bins < 2:
        raise ValueError("count must be at least 1, and bins at least 2")
    query_df, candidate_df = (
        deduplicate_vectors(_quantise(select_finite_vectors(df), scale))
        for df in (queries, candidates)
    )
    tiling = Tiling(query_df, candidate_df, sizes)

    # Invariant: a query's k-th score is in [low, high], and ``wanted`` of its top k scores fall in that range.
    max_squared_norm = candidate_df.agg(F.max(_squared_norm())).first()[0] or 0.0
    bound = F.sqrt(_squared_norm() * max_squared_norm) * (1 + 1e-9)
    max_score = F.when(bound < 2.0**63, F.ceil(bound)).otherwise(_MAX_SCORE)
    cutoffs = query_df.select(
        "vec_id",
        (-max_score).alias("low"),
        max_score.alias("high"),
        F.lit(count).alias("wanted"),
    )
    is_unresolved = F.col("low") < F.col("high")
    while not (unresolved_df := cutoffs.filter(is_unresolved)).isEmpty():
        schema = "vec_id long, wanted long, low long, high long, scores long"
        histograms = tiling.apply(
            query_df.join(unresolved_df, "vec_id"),
            partial(_compute_top_bins, bins),
            schema,
        )
        cutoffs = materialize(
            _find_cutoff_bins(histograms).unionByName(cutoffs.filter(~is_unresolved)),
            "cutoffs",
        )
    matches = tiling.apply(
        query_df.join(cutoffs, "vec_id"),
        _select_top_scores,
        "query_id long, vec_id long, score long",
    )
    return rank_top_k(matches, count)


def _quantise(vectors: DataFrame, scale: float) -> DataFrame:
    def quantise_component(x: Column) -> Column:
        message = F.format_string(
            "A scaled component of vector %d does not fit in 64 bits", "vec_id"
        )
        return F.when(
            F.abs(x * float(scale)) < 2.0**63, F.floor(x * float(scale))
        ).otherwise(F.raise_error(message))

    return vectors.withColumn("vector", F.transform("vector", quantise_component))


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _find_cutoff_bins(histograms: DataFrame) -> DataFrame:
    """Find the bin containing each query's k-th score, or its lowest bin if it has too few candidates."""
    totals = histograms.groupBy("vec_id", "wanted", "low", "high").agg(
        F.sum("scores").alias("scores")
    )
    descending_window = Window.partitionBy("vec_id").orderBy(F.desc("low"))
    remaining = (
        F.col("wanted") - F.sum("scores").over(descending_window) + F.col("scores")
    )
    top_bins = totals.withColumn("wanted", remaining).filter(F.col("wanted") > 0)
    return top_bins.groupBy("vec_id").agg(
        *(F.min(name).alias(name) for name in ("low", "high", "wanted"))
    )


def _compute_top_bins(bins: int, asked: pa.Table, offered: pa.Table) -> pa.Table:
    """Compute per-query histograms for one tile, dropping bins too low to contain the k-th score."""
    parts = []
    for (query_id, low, high, remaining), scores in _iter_query_scores(asked, offered):
        shift = ((high - low) // bins).bit_length()
        # The difference of two scores may need all 64 bits.
        score_offsets = (scores[(scores >= low) & (scores <= high)] - low).view(
            np.uint64
        )
        histogram = np.bincount((score_offsets >> shift).view(np.int64))
        top_bins = np.flatnonzero(histogram)[::-1]
        top_bins = top_bins[
            : np.searchsorted(np.cumsum(histogram[top_bins]), remaining) + 1
        ]
        bin_lows = low + (top_bins << shift)
        bin_highs = bin_lows + np.minimum(
            (high - bin_lows).view(np.uint64), (1 << shift) - 1
        ).view(np.int64)
        parts.append(
            np.stack(
                np.broadcast_arrays(
                    query_id, remaining, bin_lows, bin_highs, histogram[top_bins]
                )
            )
        )
    return pa.table(
        list(np.hstack(parts)), ["vec_id", "wanted", "low", "high", "scores"]
    )


def _select_top_scores(asked: pa.Table, offered: pa.Table) -> pa.Table:
    """Select one tile's scores above the cutoff, plus as many ties as the top k may need, smallest ids first."""
    ids, parts = offered["vec_id"].to_numpy(), []
    for (query_id, cutoff, _, remaining), scores in _iter_query_scores(asked, offered):
        eligible_rows = np.flatnonzero(scores >= cutoff)
        is_tie = scores[eligible_rows] == cutoff
        rows = np.concatenate(
            [eligible_rows[~is_tie], eligible_rows[is_tie][:remaining]]
        )
        parts.append(np.stack(np.broadcast_arrays(query_id, ids[rows], scores[rows])))
    return pa.table(list(np.hstack(parts)), ["query_id", "vec_id", "score"])


def _iter_query_scores(
    asked: pa.Table, offered: pa.Table
) -> Iterator[tuple[tuple[int, ...], np.ndarray]]:
    """Yield ``(vec_id, low, high, wanted)`` and the scores for each query. Self-matches score below any range."""
    queries = block_to_matrix(asked)
    vectors = block_to_matrix(offered)
    ids = offered["vec_id"].to_numpy()
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    # Intermediate overflow is harmless if the final score fits in int64. Only pairs with large norms need checking.
    for row in np.flatnonzero(query_norms * norms.max() >= 2.0**62).tolist():
        query_id = asked["vec_id"][row].as_py()
        may_overflow = (query_norms[row] * norms >= 2.0**62) & (ids != query_id)
        for vec_id, score in zip(
            ids[may_overflow],
            vectors[may_overflow] @ queries[row].astype(object),
            strict=True,
        ):
            if abs(score) > _MAX_SCORE:
                raise OverflowError(
                    f"The score of query {query_id} and vector {vec_id} does not fit in 64 bits"
                )
    if query_norms.max() * norms.max() < 2.0**52:
        # In this range float64 represents every sum exactly, and its matrix multiplication is much faster.
        queries = queries.astype(np.float64)
        vectors = vectors.astype(np.float64)
    states = zip(
        *(asked[name].to_pylist() for name in ("vec_id", "low", "high", "wanted")),
        strict=True,
    )
    batch_size = max(1, _SCORE_BATCH_SIZE // len(ids))
    for start in range(0, len(queries), batch_size):
        for scores in (queries[start : start + batch_size] @ vectors.T).astype(
            np.int64
        ):
            state = next(states)
            scores[
                np.searchsorted(ids, state[0]) : np.searchsorted(ids, state[0], "right")
            ] = np.iinfo(np.int64).min
            yield state, scores
