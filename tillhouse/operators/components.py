"""Connected components for graphs of any topology."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import prepare_lookup
from tillhouse.sources.scratch import materialize
from tillhouse.sources.shipping import ship_library

# A graph with this many edges uses about 100 MB of memory in a single task.
MAX_EDGES_PER_TASK = 1_000_000


class _ContractionRound(NamedTuple):
    """A round's materialized input ``edges`` and its mapping from each ``node`` to its merge ``target``."""

    edges: DataFrame
    merges: DataFrame


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge (``a``, ``b``) to another node with its ``component``.

    A component is identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): in each round, every node merges into
    the neighbour with the lowest hash, unless its own is lower. The graph shrinks by a constant factor
    per round, so a chain of n nodes takes about log n rounds, and no adjacency list is ever collected
    in one place. Once at most ``max_edges_per_task`` edges remain, they are resolved in a single task.
    """
    rounds: list[_ContractionRound] = []
    edges = _simplify_edges(edges)
    while edges.count() > max_edges_per_task:
        merges = _choose_merge_targets(edges, seed=len(rounds))
        rounds.append(_ContractionRound(edges, merges))
        contracted = edges
        for endpoint in ("a", "b"):
            contracted = _relabel_nodes(
                contracted, endpoint, merges, sized_like=edges, skewed_like=edges
            )
        edges = _simplify_edges(contracted)
    rounds.append(_ContractionRound(edges, _resolve_in_single_task(edges)))

    # Propagate labels from the last round back to the first, so that large tables are joined only once.
    labels = rounds[-1].merges
    for later, earlier in pairwise(reversed(rounds)):
        labels = _relabel_nodes(
            earlier.merges,
            "target",
            labels,
            sized_like=later.edges,
            skewed_like=earlier.merges,
        )
    return labels.toDF("node", "component")


def union_find(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return updated ``roots`` (the smallest node in each node's set) after adding the edges ``src``, ``dst``."""
    roots = roots.copy()
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _resolve_in_single_task(edges: DataFrame) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[endpoint] for endpoint in ("a", "b") for batch in edge_batches]
            ).dictionary_encode()
            nodes = endpoints.dictionary
            roots = union_find(
                np.arange(len(nodes)), *np.split(endpoints.indices.to_numpy(), 2)
            )
            yield pa.record_batch({"a": nodes, "b": nodes.take(roots)})

    ship_library(edges.sparkSession)
    return materialize(
        edges.coalesce(1).mapInArrow(find_roots, edges.schema).toDF("node", "target"),
        "merges",
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    normalized_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(
        normalized_edges.filter(F.col("a") != F.col("b")).distinct(), "edges"
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    merges: DataFrame,
    sized_like: DataFrame,
    skewed_like: DataFrame,
) -> DataFrame:
    """Replace each node in ``node_col`` with its target in ``merges``, leaving unmatched nodes unchanged."""
    joined_df = prepare_lookup(df, sized_like, [node_col], "left", skewed_like)(
        merges.toDF(node_col, "new_name")
    )
    return joined_df.withColumn(node_col, F.coalesce("new_name", node_col)).select(
        *df.columns
    )
