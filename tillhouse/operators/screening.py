"""Bloom-filtered joins between wide rows, such as documents, and a large table with only some of their keys.

A Bloom filter on the table's keys identifies most unmatched rows map-side, so their payload is never
shuffled. The filter is only an optimization: all rows that pass it still go through an exact join.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.lookup import fits_broadcast, lookup

# Maximum filter size in 64-bit words (32 MiB). The false positive rate is 3% at 30 million keys.
BLOOM_FILTER_WORDS = 1 << 22

_BITS_PER_KEY = 4
_TARGET_KEYS_PER_WORD = 4
# Above this load, the false positive rate exceeds 50% and the filter is not worth the extra scan.
_MAX_KEYS_PER_WORD = 32


def bloom_filtered_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "semi", "anti"] = "left",
    max_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Perform a ``lookup`` with a Bloom pre-filter. ``keys`` must have the same types on both sides.

    If ``lookup_df`` is too large to broadcast, a left or anti join scans ``df`` twice: once for rows
    that might match, and once for the rest.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    if (might_match := _build_sized_bloom_filter(lookup_df, keys, max_words)) is None:
        return lookup(df, lookup_df, keys, how)
    joined_df = lookup(df.filter(might_match), lookup_df, keys, how)
    return (
        joined_df.unionByName(df.filter(~might_match), allowMissingColumns=True)
        if how != "semi"
        else joined_df
    )


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Perform a null-safe anti join of ``df`` on all columns of ``keys_df``. Assumes there are no hot keys."""
    if fits_broadcast(keys_df):
        return null_safe_join(df, F.broadcast(keys_df), keys_df.columns, "anti")
    if (
        might_match := _build_sized_bloom_filter(
            keys_df, keys_df.columns, BLOOM_FILTER_WORDS
        )
    ) is None:
        return null_safe_join(df, keys_df, keys_df.columns, "anti")
    return null_safe_join(
        df.filter(might_match), keys_df, keys_df.columns, "anti"
    ).unionByName(df.filter(~might_match))


def _build_sized_bloom_filter(
    df: DataFrame, keys: Sequence[str], max_words: int
) -> Column | None:
    """Build a Bloom filter sized for ``df``, or return None if ``max_words`` is too small to be effective."""
    key_count = df.count()
    if key_count > max_words * _MAX_KEYS_PER_WORD:
        return None
    return build_bloom_filter(
        df, keys, min(max_words, key_count // _TARGET_KEYS_PER_WORD + 1)
    )


def build_bloom_filter(df: DataFrame, keys: Sequence[str], num_words: int) -> Column:
    """Return a non-null predicate that is true for all ``keys`` in ``df``, with few false positives.

    This is a blocked Bloom filter: all bits for a key are in one word, so a probe takes a single memory
    read and stays in generated code.
    """
    key_hash = F.xxhash64(*keys)
    word_index = (F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words).cast(
        "int"
    )
    bit_indices = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            for bit_index in bit_indices
        ),
    )

    nonzero_words = (
        df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits")).toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # Use a scalar subquery so the filter is serialized with the tasks; a literal would be inlined in every plan.
    bitset_subquery = df.sparkSession.createDataFrame(
        pa.table({"bits": pa.ListArray.from_arrays([0, num_words], bitset)})
    ).scalar()
    return F.get(bitset_subquery, word_index).bitwiseAND(mask).eqNullSafe(mask)
