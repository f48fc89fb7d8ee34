"""Helpers for running vectorized code over Spark's Arrow batches in bounded-size chunks.

Texts are never split across chunks, so task memory scales with the larger of the chunk size and the
longest text, regardless of partition size. Spark strings may contain invalid UTF-8, so invalid bytes
are replaced with U+FFFD before they reach the Python worker.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.shipping import ship_library

CHUNK_BYTES = 1 << 19
BATCH_BYTES = 4_000_000
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

type Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library available on the executors."""
    _configure_session(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    sanitized_columns = {
        name: F.make_valid_utf8(name) for name, dtype in df.dtypes if dtype == "string"
    }
    return df.withColumns(sanitized_columns).mapInArrow(apply, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    limit: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any additional string columns."""
    _configure_session(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(get_bytes_and_offsets(batch.field(0))[1], limit):
                yield func(*batch[row_slice].flatten())
            del batch
            release_memory()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*map(F.make_valid_utf8, columns)))


def release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle workers alive, and each would retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Batches:
    """Split ``batches`` so that each has a single row or at most ``limit`` bytes in ``column``."""
    for batch in batches:
        for row_slice in slices(get_bytes_and_offsets(batch[column])[1], limit):
            yield batch[row_slice]


def slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of the items at ``offsets``, each a single item or at most ``limit`` in total size."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, treating nulls as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which count elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: pa.Array | None = None,
) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the equal-length arrays in ``fields``."""
    return pa.record_batch(fields).to_struct_array()


def _configure_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set a small Arrow batch size unless one is already configured.

    Spark's default suits narrow rows. With documents it produces 64 MB batches, and each task holds
    several copies of a batch off-heap.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
