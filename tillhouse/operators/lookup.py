"""Many-to-one joins that handle large lookup tables and skewed join keys.

Spark's adaptive skew join optimization is not enough here: it skips a join if one side ends in an
aggregation, as a deduplicated dimension does, or if the next step groups by the join key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DecimalType,
    StringType,
    StructField,
)

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.operators.frames import get_shuffle_partitions
from tillhouse.operators.heavy_values import MIN_FREQUENCY, heavy_values

# Maximum measured size of a broadcast table, in uncompressed bytes. A session with automatic
# broadcasts disabled is assumed to be memory-constrained and defaults to the conservative limit.
BROADCAST_LIMIT_SETTING = "spark.tillhouse.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_CONSERVATIVE_BROADCAST_LIMIT = 1 << 20

# Hot keys in a stream cannot be detected in advance, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 16

# Cache of hot keys for recent query plans. Stale entries are safe because they affect only partition balance.
_MAX_CACHED_PLANS = 256
_hot_keys_cache: dict[tuple[int, float], list[int]] = {}


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    row_key: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, using a left, inner, semi or anti join.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, rows with hot
    keys (including null) are salted across all tasks, and only their lookup rows are replicated.
    Detecting hot keys takes one scan of the keys. If ``df`` is expensive to compute, pass a cheaper table
    with a similar key distribution as ``skewed_like``; it affects partition balance, never the result.

    The salt is a hash of the ``row_key`` column, which preserves predicate pushdown. Without a
    ``row_key``, rows are salted by partition ID, and Spark cannot push filters past that expression.
    """
    return prepare_lookup(df, lookup_df, keys, how, skewed_like, row_key)(lookup_df)


def prepare_lookup(
    df: DataFrame,
    sized_like: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
    row_key: str | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins ``df`` to any lookup table about the size of ``sized_like``.

    The join strategy is chosen once, so the function can be reused in a loop.
    """
    if fits_broadcast(sized_like):
        return lambda lookup_df: df.join(F.broadcast(lookup_df), list(keys), how)
    # Unlike a random number, both salt sources are stable across task retries.
    salt_source = F.xxhash64(row_key) if row_key else F.spark_partition_id()
    if df.isStreaming:
        return lambda lookup_df: _salted_join(
            df, lookup_df, keys, how, F.lit(True), salt_source, _STREAM_SALT_BUCKETS
        )

    # A key is hot if it alone would fill half a shuffle partition. There are at most 1 / min_share such keys.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    min_share = max(0.5 / num_partitions, MIN_FREQUENCY)
    key_hash = F.xxhash64(*keys)
    hashes_df = (df if skewed_like is None else skewed_like).select(
        key_hash.alias("key")
    )
    if not (hot_hashes := _get_hot_key_hashes(hashes_df, min_share)):
        return lambda lookup_df: df.join(lookup_df, list(keys), how)
    return lambda lookup_df: _salted_join(
        df,
        lookup_df,
        keys,
        how,
        key_hash.isin(hot_hashes),
        salt_source,
        4 * num_partitions,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast.

    First compares Spark's size estimate with the session's broadcast threshold. That estimate is far too
    high after a join or aggregation, so the fallback compares the measured size with the broadcast limit.
    """
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    ):
        return True
    max_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, None)
        or (
            _DEFAULT_BROADCAST_LIMIT if threshold > 0 else _CONSERVATIVE_BROADCAST_LIMIT
        )
    )
    row_bytes = sum(map(_estimate_field_bytes, df.schema), F.lit(16).cast("bigint"))
    return max_bytes > 0 and df.agg(sum_or_zero(row_bytes)).first()[0] <= max_bytes


def _get_hot_key_hashes(hashes_df: DataFrame, min_share: float) -> list[int]:
    """Return hot key hashes, cached by query plan so each version of a stored table is scanned only once."""
    cache_key = hashes_df.semanticHash(), min_share
    if (hot_hashes := _hot_keys_cache.get(cache_key)) is None:
        if len(_hot_keys_cache) >= _MAX_CACHED_PLANS:
            _hot_keys_cache.clear()
        hot_hashes = _hot_keys_cache[cache_key] = [
            row.value for row in heavy_values(hashes_df, ["key"], min_share).collect()
        ]
    return hot_hashes


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name)) + 16
    if isinstance(field.dataType, AtomicType):
        return F.lit(24 if isinstance(field.dataType, DecimalType) else 8)
    return F.zeroifnull(F.octet_length(F.to_json(field.name))) * 2 + 32


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    is_hot: Column,
    salt_source: Column,
    num_buckets: int,
) -> DataFrame:
    salt = F.when(is_hot, F.pmod(salt_source, num_buckets).cast("int")).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    )
    salted_df = df.withColumn("_salt", salt)
    replicated_df = lookup_df.withColumn("_salt", all_salts)
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
