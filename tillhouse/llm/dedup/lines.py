"""Corpus-wide removal of exact and near-duplicate lines, such as menus, notices and signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.documents import (
    DOCUMENT_KEY,
    document_key,
    join_decisions,
    with_updated_text,
)
from tillhouse.llm.dedup.edit_join import (
    EditThreshold,
    summarize_lines,
    find_similar_line_edges,
)
from tillhouse.llm.dedup.linking import SLICE_WEIGHT
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize


def deduplicate_lines(
    docs: DataFrame,
    threshold: EditThreshold = EditThreshold(),
    slice_weight: int = SLICE_WEIGHT,
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and list their zero-based line numbers in ``removed_lines``.

    Text is split on line feeds. Lines that are identical or match under ``threshold`` are clustered
    transitively. The first line of each cluster, by ``doc_id`` (nulls last) and then by position, is kept.
    All others are removed, including those in the same document. Blank lines are always kept.

    All rows and columns are preserved; ``n_chars`` is updated to match the new text, and an existing
    ``removed_lines`` is replaced. Null text stays null, and text that loses all its lines becomes empty.
    Rows with the same ``doc_id`` and ``text`` count as one document and get the same result. Different
    texts with the same id are ordered by their hash. Empty input produces an empty result.
    """
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    row = F.col("row").withField("removed_lines", removed_lines)
    return (
        _remove_duplicate_lines(docs, threshold, slice_weight)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_repeated_lines(
    docs: DataFrame, threshold: EditThreshold = EditThreshold()
) -> DataFrame:
    """Like :func:`deduplicate_lines`, but add no column and drop documents that become blank."""
    deduplicated = _remove_duplicate_lines(docs, threshold, SLICE_WEIGHT)
    return deduplicated.filter(~F.col("kept_lines").eqNullSafe(0)).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame, threshold: EditThreshold, slice_weight: int
) -> DataFrame:
    lines = (
        docs.select(*document_key(), "text")
        .select(
            *DOCUMENT_KEY, F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("line_id", F.unhex(F.md5("line")))
    )
    occurrences = materialize(summarize_lines(lines, threshold), "places")
    clusters = connected_components(
        find_similar_line_edges(
            lines, occurrences.count(), threshold, slice_weight, occurrences
        )
    )
    removals = materialize(_find_duplicate_positions(occurrences, clusters), "removals")
    return with_updated_text(
        join_decisions(docs, removals),
        F.when(F.isnotnull("removed_lines"), _text_without_removed_lines()),
    )


def _find_duplicate_positions(occurrences: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return the line numbers to remove and the count of non-blank lines kept, for each document with duplicates."""
    occurrences = lookup(
        occurrences, clusters.toDF("line_id", "class"), ["line_id"]
    ).select(
        F.coalesce("class", "line_id").alias("class"),
        F.struct(*DOCUMENT_KEY, "number").alias("place"),
    )
    cluster_stats = occurrences.groupBy("class").agg(
        F.min("place").alias("first"), F.count("*").alias("lines")
    )
    duplicate_clusters = materialize(
        cluster_stats.filter(F.col("lines") > 1).drop("lines"), "repeated"
    )
    duplicate_line_number = F.when(
        F.col("place") != F.col("first"), F.col("place.number")
    ).alias("later")
    flagged_lines = lookup(occurrences, duplicate_clusters, ["class"]).select(
        "place.*", duplicate_line_number
    )
    by_document = flagged_lines.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("later")).alias("removed_lines"),
        F.count_if(F.isnull("later")).alias("kept_lines"),
    )
    return by_document.filter(F.size("removed_lines") > 0)


def _text_without_removed_lines() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_number: lines[line_number]), "\n"
        )

    # Binding the lines to a lambda variable makes Spark split the text once instead of once per line.
    return F.transform(F.array(F.split("row.text", "\n")), join_remaining_lines)[0]
