"""Approximate nearest-neighbour search by inner product, using an LSH forest (Bawa et al., 2005).

Each tree hashes every vector with random hyperplanes and stores the hashes in a sorted array, so a
subtree is a contiguous range. A query descends to its longest matching prefix in each tree. All trees
then ascend together, one level at a time, until enough candidates have been collected.

The number of entries to scan (the search effort) depends on the data: few for clustered vectors, many
for evenly distributed ones. A small sample of queries is therefore answered by brute force first, and
the search uses the minimum effort that achieves the target recall on that sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.arrays import ranges
from tillhouse.llm.search.vectors import (
    BlockSizes,
    Tiling,
    select_finite_vectors,
    block_to_matrix,
    deduplicate_vectors,
    rank_top_k,
)
from tillhouse.operators.latest import get_top_n_per_key

_HASH_BITS = 32
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class ForestSettings:
    """Forest size per shard and the target recall, which is calibrated on ``sampled_queries`` queries."""

    trees: int = 64
    target_recall: float = 0.95
    sampled_queries: int = 200
    seed: int = 0


def find_approximate_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    settings: ForestSettings = ForestSettings(),
    sizes: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact ``score`` for the top ``count`` matches found per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every candidate is indexed
    in one shard, and ``sizes`` determines the number of shards. A query never matches its own id or a
    vector of a different dimension. Ties are broken by the smaller ``vec_id``.

    Rows are dropped if the id is null, or if the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector. Empty input produces an empty result.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    is_nonzero = F.exists("vector", lambda x: x != 0)
    query_df, candidate_df = (
        deduplicate_vectors(select_finite_vectors(df).filter(is_nonzero))
        for df in (queries, candidates)
    )
    tiling = Tiling(query_df, candidate_df, sizes)
    schema = "query_id long, vec_id long, score double"

    sample_df = query_df.orderBy(F.xxhash64(F.lit(settings.seed), "vec_id")).limit(
        settings.sampled_queries
    )
    shard_matches = tiling.apply(
        sample_df,
        partial(_brute_force_search, count, settings),
        f"{schema}, effort long",
    )
    ground_truth = get_top_n_per_key(
        shard_matches, ["query_id"], [F.desc("score"), "vec_id"], count
    )
    effort = (
        ground_truth.agg(
            F.ceil(F.percentile("effort", settings.target_recall))
        ).first()[0]
        or 0
    )
    return rank_top_k(
        tiling.apply(query_df, partial(_search_shard, count, settings, effort), schema),
        count,
    )


class Path(NamedTuple):
    """The ranges that share a hash prefix with a query: one column per tree, one row per level from leaf to root."""

    starts: np.ndarray
    sizes: np.ndarray

    def efforts(self) -> np.ndarray:
        """Return the cumulative entry count after each step, as the trees ascend one level in round-robin order."""
        return np.diff(self.sizes, axis=0, prepend=0).cumsum()


class PrefixForest:
    """An LSH forest index that stores the sorted hashes of ``vectors`` for each tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self._planes = rng.standard_normal(
            (trees, vectors.shape[1] + 1, _HASH_BITS), np.float32
        )
        # Append a component that equalises the norms, so that ranking by angle matches ranking by inner product.
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(1)
        hashes = self._strings(scaled, np.sqrt(squared_norms.max() - squared_norms))
        self._rows = np.argsort(hashes, axis=1).astype(np.int32)
        self._sorted = np.take_along_axis(hashes, self._rows, 1)

    def descend(self, queries: np.ndarray) -> Iterator[Path]:
        """Yield the :class:`Path` of each query."""
        suffix_masks = ((1 << np.arange(_HASH_BITS + 1)) - 1).astype(np.uint32)
        for batch in np.split(
            queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
        ):
            hashes = self._strings(
                batch / np.abs(batch).max(1, keepdims=True), np.zeros(len(batch))
            )
            trees = list(zip(self._sorted, hashes[:, :, None], strict=True))
            starts = np.stack(
                [np.searchsorted(tree, keys & ~suffix_masks) for tree, keys in trees],
                axis=2,
            )
            ends = np.stack(
                [
                    np.searchsorted(tree, keys | suffix_masks, "right")
                    for tree, keys in trees
                ],
                axis=2,
            )
            yield from map(Path, starts, ends - starts)

    def ascend(self, path: Path, effort: int) -> np.ndarray:
        """Ascend until the trees cover ``effort`` entries in total, and return the distinct candidate rows."""
        num_trees, num_rows = self._rows.shape
        level, last_tree = divmod(
            int(np.searchsorted(path.efforts()[:-1], effort)), num_trees
        )
        tree_ids = np.arange(num_trees if level else last_tree + 1)
        levels = level - (tree_ids > last_tree)
        is_candidate = np.zeros(num_rows, bool)
        is_candidate[
            self._rows.take(
                ranges(
                    path.starts[levels, tree_ids] + tree_ids * num_rows,
                    path.sizes[levels, tree_ids],
                )
            )
        ] = True
        return np.flatnonzero(is_candidate)

    def effort_to_reach(self, path: Path, rows: np.ndarray) -> np.ndarray:
        """Return the minimum effort at which :meth:`ascend` retrieves each of ``rows``."""
        offsets = self._places[:, rows] - path.starts[:, :, None]
        in_range = (offsets >= 0) & (offsets < path.sizes[:, :, None])
        return (
            np.r_[0, path.efforts()][
                in_range.reshape(path.sizes.size, len(rows)).argmax(0)
            ]
            + 1
        )

    @cached_property
    def _places(self) -> np.ndarray:
        return np.argsort(self._rows, axis=1)

    def _strings(self, vectors: np.ndarray, last_component: np.ndarray) -> np.ndarray:
        points = np.column_stack([vectors, last_component]).astype(np.float32)
        hashes = (
            np.packbits(points @ planes > 0).view(">u4") for planes in self._planes
        )
        return np.array(list(hashes), np.uint32)


class _Shard:
    """One block of candidates, sorted by id, with its forest index."""

    def __init__(self, offered: pa.Table, settings: ForestSettings):
        self.ids = offered["vec_id"].to_numpy()
        self._vectors = block_to_matrix(offered)
        self._largest = np.abs(self._vectors).max(0)
        self.forest = PrefixForest(self._vectors, settings.trees, settings.seed)

    def queries(self, asked: pa.Table) -> Iterator[tuple[int, np.ndarray, Path]]:
        vectors = block_to_matrix(asked)
        return zip(
            asked["vec_id"].to_pylist(),
            vectors,
            self.forest.descend(vectors),
            strict=True,
        )

    def best(
        self, query_id: int, query: np.ndarray, rows: np.ndarray, count: int
    ) -> dict[str, np.ndarray]:
        """Return the top ``count`` of ``rows``. Scores are summed in component order so equal vectors tie exactly."""
        rows = rows[self.ids[rows] != query_id]
        if len(rows) > count:
            approx_scores = self._vectors.take(rows, axis=0) @ query
            tolerance = (
                4 * len(query) * np.finfo(float).eps * (np.abs(query) @ self._largest)
            )
            rows = rows[
                ~(
                    approx_scores
                    < np.partition(approx_scores, -count)[-count] - tolerance
                )
            ]
        scores = np.cumsum(self._vectors[rows] * query, axis=1)[:, -1]
        order = np.argsort(-scores, kind="stable")[:count]
        return {
            "query_id": np.full(len(order), query_id),
            "vec_id": self.ids[rows[order]],
            "score": scores[order],
        }


def _search_shard(
    count: int,
    settings: ForestSettings,
    effort: int,
    asked: pa.Table,
    offered: pa.Table,
) -> pa.Table:
    shard, results = _Shard(offered, settings), []
    for query_id, query, path in shard.queries(asked):
        # Retrieve one extra row, since the candidates may include the query itself.
        query_effort = max(effort, count + 1)
        while len(rows := shard.forest.ascend(path, query_effort)) < min(
            count + 1, len(offered)
        ):
            query_effort *= 2
        results.append(shard.best(query_id, query, rows, count))
    return _concat_to_table(results)


def _brute_force_search(
    count: int, settings: ForestSettings, asked: pa.Table, offered: pa.Table
) -> pa.Table:
    """Return a shard's exact top matches, each with the ``effort`` the approximate search needs to find it."""
    shard, results = _Shard(offered, settings), []
    for query_id, query, path in shard.queries(asked):
        top_k = shard.best(query_id, query, np.arange(len(offered)), count)
        results.append(
            top_k
            | {
                "effort": shard.forest.effort_to_reach(
                    path, np.searchsorted(shard.ids, top_k["vec_id"])
                )
            }
        )
    return _concat_to_table(results)


def _concat_to_table(parts: list[dict[str, np.ndarray]]) -> pa.Table:
    return pa.table(
        {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    )
