"""Archive file I/O. Tasks stream the files directly because Spark has no data source for these formats.

Files are opened with Arrow's file systems: local or mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.errors import ConcurrentWriteError
from tillhouse.llm.common.batches import Batches, map_batches
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import materialize

# Exceptions raised when reading a truncated or corrupt gzip stream.
DECOMPRESSION_ERRORS = (EOFError, zlib.error, gzip.BadGzipFile)
MAX_LINE_BYTES = 1 << 20

_BUFFER_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1


def read_records(
    spark: SparkSession,
    location: str,
    pattern: str,
    parse: Callable[[BinaryIO], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``parse`` to each file at ``location`` matching ``pattern``, adding the source path as ``file``.

    Spark lists the files and assigns them to tasks by size. Each file is streamed and may be gzipped.
    """
    schema = f"file string, {schema}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with _opened(path) as stream:
                for rows in _batch_rows(parse(stream)):
                    yield pa.RecordBatch.from_pylist(
                        [row | {"file": path} for row in rows], arrow_schema
                    )

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(location)
    )
    return map_batches(files.select("path"), read_partition, schema)


def write_records(
    df: DataFrame,
    destination: str,
    suffix: str,
    serialize: Callable[[str, Iterator[dict]], Iterable[bytes]],
) -> DataFrame:
    """Write each partition of ``df`` as one file of gzipped records, and return ``file`` and ``file_bytes``.

    ``serialize`` takes the file name and its rows. Each file is written to a temporary path and renamed
    once complete, and a retried task overwrites the same file. ``destination`` must be new or empty.
    """
    folder = Folder(df.sparkSession, destination)
    if folder.children():
        raise ConcurrentWriteError(f"{destination} is not empty")
    folder.create()
    location = folder.qualified_path()

    def write_partition(batches: Batches) -> Batches:
        records = (
            row
            for batch in batches
            for chunk in pa.table(batch).to_batches(256)
            for row in chunk.to_pylist()
        )
        if (first := next(records, None)) is None:
            return
        fs, path = _locate(location)
        name = f"part-{TaskContext.get().partitionId():06d}{suffix}"
        temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            members = (
                gzip.compress(record, _GZIP_LEVEL, mtime=0)
                for record in serialize(name, chain([first], records))
            )
            size = sum(map(stream.write, members))
        fs.move(temp_path, f"{path}/{name}")
        yield pa.record_batch({"file": [f"{location}/{name}"], "file_bytes": [size]})

    return materialize(
        map_batches(df, write_partition, "file string, file_bytes long"), "files"
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks so that a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


@contextmanager
def _opened(location: str) -> Iterator[BinaryIO]:
    fs, path = _locate(location)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), _BUFFER_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def _locate(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path.

    Hadoop leaves special characters unescaped and uses its own ``s3a`` scheme for S3.
    """
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe="/:@"))


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload", b"")) + 1024
        if size >= 4 * _BUFFER_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
