"""Segment-partition join for long lines, colocated with their text.

The number of probes per line grows cubically with the allowed edits and quickly exceeds the size of the line.
Long lines are therefore shuffled whole, once and compressed, into materialized slices of similar lengths. Each
task indexes one slice and probes it by streaming the slices that may contain matches. Those are scanned directly
from storage, so each line is shuffled and written once, no matter how many slices it is compared with.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.arrays import lengths_to_offsets, find_run_boundaries
from tillhouse.llm.common.batches import Batches, map_batches, release_memory
from tillhouse.llm.dedup.edit_distance import EditThreshold
from tillhouse.llm.dedup.segment_index import SegmentIndex
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize, create_scratch_folder

# Maximum ratio between the longest and shortest line length in a slice.
_BAND_RATIO = 1.25
_BYTES_PER_WEIGHT = 1 << 14
_MAX_SLICE_BYTES = 1 << 29
_PACK_BATCH_BYTES = 1 << 24
_PROBE_BATCH_BYTES = 1 << 22
_PROBE_SLICES_PER_TASK = 8
_TASKS_PER_JOB = 96


def with_line_sizes(lines: DataFrame) -> DataFrame:
    """Add the size of each ``line`` in characters (``length``) and in bytes (``bytes``)."""
    return lines.withColumns(
        {"length": F.length(F.make_valid_utf8("line")), "bytes": F.octet_length("line")}
    )


def find_long_line_edges(
    lines: DataFrame,
    threshold: EditThreshold,
    slice_weight: int,
    line_sizes: DataFrame | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the ``line_id`` values of all distinct, matching lines.

    Lines must not be empty. A length band that exceeds ``slice_weight`` is split across tasks without losing pairs.
    To save a scan, pass the materialized result of :func:`with_line_sizes` as ``line_sizes``; it may omit the text.
    """
    spark = lines.sparkSession
    node_type = lines.schema["line_id"].dataType
    # Spark runs a union of only single-partition inputs as one task. Adding this empty input keeps them separate.
    empty_edges = spark.range(0).select(
        *(F.lit(None).cast(node_type).alias(name) for name in ("a", "b"))
    )
    line_sizes = with_line_sizes(lines) if line_sizes is None else line_sizes
    partitioner = _SlicePartitioner(
        line_sizes, min(slice_weight * _BYTES_PER_WEIGHT, _MAX_SLICE_BYTES)
    )
    slices_df = _materialize_by_slice(lines, partitioner)

    def join_slices(build_slice: int, probe_slices: range) -> DataFrame:
        def find_edges(batches: Batches) -> Batches:
            yield from _build_spanning_forest(
                batches, build_slice, build_slice in probe_slices, threshold
            )
            release_memory()

        predicate = f"slice = {build_slice} OR slice >= {probe_slices.start} AND slice < {probe_slices.stop}"
        return (
            slices_df.filter(predicate)
            .coalesce(1)
            .sortWithinPartitions("slice")
            .mapInArrow(find_edges, empty_edges.schema)
        )

    jobs = batched(
        partitioner.meetings(threshold),
        max(_TASKS_PER_JOB, 4 * spark.sparkContext.defaultParallelism),
    )
    edge_dfs = [
        materialize(
            union_all([empty_edges, *(join_slices(*task) for task in job)]), "links"
        )
        for job in jobs
    ]
    return union_all(edge_dfs or [empty_edges])


class _SlicePartitioner:
    """Range-partitions distinct lines by length and then by hash into slices of roughly equal size."""

    def __init__(self, line_sizes: DataFrame, slice_bytes: int):
        estimated_bytes = F.ceil(
            F.approx_count_distinct("line_id") * (32 + F.avg("bytes"))
        )
        by_length = line_sizes.groupBy(F.col("length").cast("long").alias("length"))
        sizes = (
            by_length.agg(F.greatest(estimated_bytes, F.lit(1)).alias("size"))
            .toArrow()
            .sort_by("length")
        )
        self._lengths = sizes["length"].to_numpy()
        self._offsets = lengths_to_offsets(sizes["size"].to_numpy())
        bounds = [0]
        for start, end in pairwise(
            self._offsets[
                find_run_boundaries(np.log(self._lengths) // math.log(_BAND_RATIO))
            ].tolist()
        ):
            num_slices = math.ceil((end - start) / slice_bytes)
            bounds += [
                start + (end - start) * (i + 1) // num_slices for i in range(num_slices)
            ]
        self._cuts = np.array(bounds)

    def slices_of(self, lengths: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the slice id of each line. Slice ids are non-decreasing in line length."""
        rank = np.searchsorted(self._lengths, lengths)
        start = self._offsets[rank]
        end = self._offsets[rank + 1]
        return np.searchsorted(self._cuts, start + hashes % (end - start), "right") - 1

    def meetings(self, threshold: EditThreshold) -> Iterator[tuple[int, range]]:
        """Yield each build slice with small ranges of probe slices of compatible lengths, starting from itself."""
        max_lengths = self._lengths[np.searchsorted(self._offsets, self._cuts[1:]) - 1]
        end_offsets = self._offsets[
            np.searchsorted(
                self._lengths, max_lengths + threshold.edits(max_lengths), "right"
            )
        ]
        for build_slice, end in enumerate(
            np.searchsorted(self._cuts, end_offsets).tolist()
        ):
            for start in range(build_slice, end, _PROBE_SLICES_PER_TASK):
                yield build_slice, range(
                    start, min(start + _PROBE_SLICES_PER_TASK, end)
                )


def _materialize_by_slice(
    lines: DataFrame, partitioner: _SlicePartitioner
) -> DataFrame:
    """Materialize ``lines`` partitioned by ``slice``. Each ``pack`` is a compressed batch of ``node`` and ``line``."""

    def pack_lines(batches: Batches) -> Batches:
        for batch in _coalesce_batches(batches, _PACK_BATCH_BYTES):
            slice_ids = partitioner.slices_of(
                pc.utf8_length(batch["line"]).to_numpy(), batch["hash"].to_numpy()
            )
            order = _first_occurrence_indices(batch["node"])
            order = order[np.argsort(slice_ids[order], kind="stable")]
            batch, bounds = batch.drop_columns("hash"), find_run_boundaries(
                slice_ids[order]
            )
            packs = [
                _serialize_pack(batch.take(order[start:end]))
                for start, end in pairwise(bounds)
            ]
            yield pa.record_batch(
                {"pack": packs, "slice": slice_ids[order[bounds[:-1]]]}
            )

    nodes = lines.select(
        F.col("line_id").alias("node"), "line", F.xxhash64("line").alias("hash")
    )
    packed = map_batches(nodes, pack_lines, "pack binary, slice long")
    path = create_scratch_folder(lines.sparkSession, "slices")
    packed.repartition("slice").write.parquet(
        f"{path}/rows", partitionBy="slice", compression="none"
    )
    return lines.sparkSession.read.schema(packed.schema).parquet(f"{path}/rows")


def _build_spanning_forest(
    batches: Batches, build_slice: int, self_join: bool, threshold: EditThreshold
) -> Batches:
    """Yield the edges between ``build_slice``, whose packs must come first, and all slices in ``batches``."""
    packs = (
        row
        for batch in batches
        for row in zip(batch["slice"].to_pylist(), batch["pack"], strict=True)
    )
    index = None
    for slice_id, rows in groupby(packs, itemgetter(0)):
        line_batches = _read_distinct_lines(map(itemgetter(1), rows))
        if slice_id == build_slice:
            index = SegmentIndex(pa.concat_batches(list(line_batches)), threshold)
            release_memory()
            if self_join:
                index.join_own_lines()
        elif index:
            yield from map(index.links_of, line_batches)
    if index:
        yield index.own_links()


def _serialize_pack(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _read_distinct_lines(packs: Iterable[pa.BinaryScalar]) -> Batches:
    """Deserialize ``packs`` into batches of a few megabytes, deduplicated by ``node``."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    seen = []
    unpacked = (
        pa.ipc.open_stream(pack.as_py(), options=options).read_next_batch()
        for pack in packs
    )
    for batch in _coalesce_batches(unpacked, _PROBE_BATCH_BYTES):
        first_indices = _first_occurrence_indices(batch["node"])
        nodes = batch["node"].take(first_indices)
        duplicate_indices = (
            pc.index_in(pa.chunked_array(seen, nodes.type), nodes)
            .drop_null()
            .to_numpy()
        )
        if len(batch := batch.take(np.delete(first_indices, duplicate_indices))):
            seen.append(batch["node"])
            yield batch


def _coalesce_batches(batches: Batches, target_bytes: int) -> Batches:
    """Concatenate consecutive ``batches`` until they reach ``target_bytes``."""
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffer_bytes := buffer_bytes + batch.nbytes) >= target_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffer_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _first_occurrence_indices(nodes: pa.Array) -> np.ndarray:
    return np.unique(nodes.dictionary_encode().indices.to_numpy(), return_index=True)[1]
