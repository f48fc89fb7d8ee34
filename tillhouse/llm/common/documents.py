"""Document keys, and helpers for joining per-document decisions back to the input rows.

A document is identified by its ``doc_id`` and ``text``; either may be null. Rows that match on both are the
same document, while rows that share only the id are different documents. Documents are ordered by id
(nulls last) and then by a hash of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.screening import bloom_filtered_lookup

DOCUMENT_KEY = ("doc_order", "doc_hash")
_MAX_DOC_ID = (1 << 63) - 1


def document_key() -> tuple[Column, Column]:
    """Return the two non-null key columns that identify and order documents."""
    doc_id = F.col("doc_id").cast("long")
    return F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc_order"), F.xxhash64(
        doc_id, "text"
    ).alias("doc_hash")


def join_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``decisions`` on the document key, nesting each input row in a ``row`` struct.

    Nesting prevents name collisions between the caller's columns and the operator's.
    """
    return bloom_filtered_lookup(
        docs.select(F.struct("*").alias("row"), *document_key()),
        decisions,
        DOCUMENT_KEY,
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of ``struct_col`` as columns, dropping existing columns with the same names."""
    nested_df = df.select(F.struct("*").alias("row"), struct_col.alias("result"))
    added_names = {name.lower() for name in nested_df.schema["result"].dataType.names}
    retained_cols = [
        F.col("row").getField(name).alias(name)
        for name in df.columns
        if name.lower() not in added_names
    ]
    return nested_df.select(*retained_cols, "result.*")


def with_updated_text(df: DataFrame, text: Column) -> DataFrame:
    """Set ``row.text`` to ``text`` where the latter is not null, and update ``row.n_chars`` if it exists."""
    df = df.withColumn("new_text", text)
    text = F.col("new_text")
    row = F.col("row").withField("text", F.coalesce(text, "row.text"))
    if "n_chars" in (row_schema := df.schema["row"].dataType).names:
        row = row.withField(
            "n_chars",
            F.coalesce(
                F.length(text).cast(row_schema["n_chars"].dataType), "row.n_chars"
            ),
        )
    return df.withColumn("row", row)
