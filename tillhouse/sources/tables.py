"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode clears a folder before writing to it: readers see partial data, a failed job
loses the old table, and a merge cannot read its own target. Here each write goes to a new folder and
is committed by a numbered manifest file listing the table's folders. Nothing is ever deleted.

Upserts are merge-on-read. They append the new rows and a copy of the replaced rows as tombstones,
which readers apply until the table is compacted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillhouse.errors import CatalogConflictError, MissingTableError
from tillhouse.operators.frames import null_safe_join, union_all
from tillhouse.operators.screening import exclude_keys
from tillhouse.sources.folders import Folder

# Partition label used for unpartitioned tables.
_UNPARTITIONED_LABEL = ""
# Partition label for tombstones, and the column that distinguishes row versions with the same key.
_REPLACED = "replaced"
ADDED_IN_COLUMN = "_added_in"

# Up to this many partitions, let each task write one file per partition to avoid a shuffle.
_FILES_PER_TASK = 4


@dataclass(frozen=True)
class Partitioning:
    """Partition spec that assigns rows to folders named ``<name>=<label>``.

    The SQL ``expression`` must produce low-cardinality, non-null values with only letters, digits and hyphens.
    """

    name: str
    expression: str

    def label(self) -> Column:
        return F.expr(self.expression).cast("string")


@dataclass(frozen=True)
class TableVersion:
    """A committed table snapshot, with data folders by partition label and commit metadata in ``note``.

    ``key`` is the merge key column, if any rows have been upserted.
    """

    number: int
    schema: StructType
    partitioning: Partitioning | None
    folders: dict[str, list[str]] = field(default_factory=dict)
    note: dict[str, Any] = field(default_factory=dict)
    key: str | None = None

    @classmethod
    def from_json(cls, manifest: dict[str, Any]) -> Self:
        partitioning = manifest["partitioning"] and Partitioning(
            **manifest["partitioning"]
        )
        return cls(
            **manifest
            | {
                "schema": StructType.fromJson(manifest["schema"]),
                "partitioning": partitioning,
            }
        )

    def to_json(self) -> dict[str, Any]:
        return asdict(self) | {"schema": self.schema.jsonValue()}

    def rows_by_partition(self, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` by partition label, omitting empty partitions."""
        label = (
            self.partitioning.label()
            if self.partitioning
            else F.lit(_UNPARTITIONED_LABEL)
        )
        return dict(rows.groupBy(label).count().collect())


class Table:
    """A table with optimistic concurrency: if two writers start from the same version, the second commit fails.

    ``partitioning`` applies when the table is created or fully overwritten. Partial updates keep the
    existing partition layout. ``hidden`` columns are stored but excluded from reads by default.
    """

    def __init__(
        self,
        folder: Folder,
        partitioning: Partitioning | None = None,
        hidden: Collection[str] = (),
    ):
        self.folder = folder
        self.hidden = hidden
        self._partitioning = partitioning
        self._versions = folder / "_versions"

    def exists(self) -> bool:
        return bool(self._versions.children())

    def version(self, number: int | None = None) -> TableVersion:
        """Return the version with the given number, defaulting to the latest."""
        number = number or self._latest_number()
        if not number:
            raise MissingTableError(f"No table has been stored in {self.folder.path}")
        return TableVersion.from_json(
            self._versions.read_json(_version_file_name(number))
        )

    def version_or_empty(self, schema: StructType) -> TableVersion:
        """Return the latest version, or an empty initial version if the table does not exist."""
        number = self._latest_number()
        return (
            self.version(number)
            if number
            else TableVersion(0, schema, self._partitioning)
        )

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
        internal: bool = False,
    ) -> DataFrame:
        """Read a snapshot of the table or of selected partitions. Later writes do not affect the result.

        ``only`` filters the rows before tombstones are applied. Without it, the size of the tombstone key set is
        computed eagerly to avoid shuffling the other rows. ``internal`` includes hidden columns.
        """
        version = version or self.version()
        labels = (
            version.folders.keys() - {_REPLACED}
            if partitions is None
            else version.folders.keys() & partitions
        )
        df = self._scan(
            (name for label in sorted(labels) for name in version.folders[label]),
            version,
        )
        df = only(df) if only else df
        if _REPLACED in version.folders:
            join_keys = [version.key, ADDED_IN_COLUMN]
            tombstones = self._scan(version.folders[_REPLACED], version)
            if only:
                df = null_safe_join(
                    df, only(tombstones).select(*join_keys), join_keys, "anti"
                )
            else:
                df = exclude_keys(df, tombstones.select(*join_keys))
        return df if internal else df.drop(ADDED_IN_COLUMN, *self.hidden)

    def changes(self, since: int, until: TableVersion) -> DataFrame:
        """Return the change feed after version ``since``, with ``sign`` 1 for added rows and -1 for replaced rows."""
        folders_by_sign: dict[int, list[str]] = {1: [], -1: []}
        for previous, current in pairwise(
            map(self.version, range(since, until.number + 1))
        ):
            if not _roots(previous) <= _roots(current):
                # Compaction rewrites files without changing any rows.
                continue
            for label, names in current.folders.items():
                folders_by_sign[-1 if label == _REPLACED else 1] += names[
                    len(previous.folders.get(label, [])) :
                ]
        deltas = (
            self._scan(names, until).withColumn("sign", F.lit(sign))
            for sign, names in folders_by_sign.items()
        )
        return union_all(deltas).drop(ADDED_IN_COLUMN, *self.hidden)

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None, **note: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the committed data.

        The write skips the shuffle if the rows are known to fall into a small set of ``partitions``.
        """
        base = TableVersion(
            self._latest_number(), rows.schema, self._partitioning, note=note
        )
        return self._publish(base, self._write(rows, base, partitions))

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], base: TableVersion
    ) -> DataFrame:
        """Overwrite ``partitions`` with ``rows``. Other partitions keep their files from ``base``."""
        written = self._write(rows, base, partitions)
        if unexpected_partitions := sorted(written.keys() - set(partitions)):
            raise ValueError(
                f"Rows fall outside the partitions being replaced, into {unexpected_partitions}"
            )
        unchanged = {
            label: names
            for label, names in base.folders.items()
            if label not in partitions
        }
        return self._publish(base, unchanged | written)

    def append(self, rows: DataFrame, base: TableVersion, **note: Any) -> DataFrame:
        """Append ``rows`` to ``base`` and commit a new version."""
        return self._extend(
            replace(base, note=base.note | note), self._write(rows, base)
        )

    def revise(
        self,
        added_df: DataFrame,
        replaced_df: DataFrame,
        key: str,
        base: TableVersion,
        partitions: Collection[str] | None = None,
        **note: Any,
    ) -> DataFrame:
        """Upsert into a partitioned table that has one row per ``key``.

        Appends ``added_df`` and writes tombstones for ``replaced_df``, which must be read with ``internal=True``.
        """
        df = added_df.withColumn(ADDED_IN_COLUMN, F.lit(base.number + 1)).unionByName(
            replaced_df
        )
        label = f"IF({ADDED_IN_COLUMN} <=> {base.number + 1}, CAST({base.partitioning.expression} AS STRING), '{_REPLACED}')"
        written = self._write(
            df,
            replace(base, partitioning=replace(base.partitioning, expression=label)),
            partitions,
        )
        return self._extend(replace(base, note=base.note | note, key=key), written)

    def annotate(self, base: TableVersion, **note: Any) -> DataFrame:
        """Update ``note`` in a metadata-only commit."""
        return self._extend(replace(base, note=base.note | note), {})

    def compact(self) -> DataFrame:
        """Rewrite the table into one folder. Use after many appends, upserts or partition overwrites."""
        base = self.version()
        return self._publish(
            base,
            self._write(
                self.read(version=base, internal=True).drop(ADDED_IN_COLUMN), base
            ),
        )

    def location(self) -> str:
        """Return a catalog location that covers exactly the current rows. After partial updates it is a glob."""
        version = self.version()
        if _REPLACED in version.folders:
            raise CatalogConflictError(
                f"Compact {self.folder.path} first, since a catalog would show replaced rows"
            )
        roots = _roots(version)
        if not roots:
            pattern = "empty"
        elif (
            len(roots) == 1 and self._partitions_in(*roots, version) == version.folders
        ):
            pattern = roots.pop()
        else:
            pattern = (
                "{"
                + ",".join(name for names in version.folders.values() for name in names)
                + "}"
            )
        return f"{self.folder.qualified_path()}/{pattern}"

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data folders not referenced by the latest ``keep_versions`` versions, for a retention job to expire.

        Call only when no write is in progress, since uncommitted folders are also reported as unused.
        """
        latest = self._latest_number()
        retained_versions = range(max(latest - keep_versions, 0) + 1, latest + 1)
        referenced_roots = {
            root
            for number in retained_versions
            for root in _roots(self.version(number))
        }
        names = (
            name
            for name in self.folder.children()
            if name.startswith("data-") and name not in referenced_roots
        )
        return [(self.folder / name).path for name in names]

    def _scan(self, folder_names: Iterable[str], version: TableVersion) -> DataFrame:
        spark = self.folder.spark
        paths = [(self.folder / name).path for name in folder_names]
        schema = StructType(
            [*version.schema, StructField(ADDED_IN_COLUMN, IntegerType())]
        )
        if not paths:
            return spark.range(0).select(
                *(
                    F.lit(None).cast(column.dataType).alias(column.name)
                    for column in schema
                )
            )
        return (
            spark.read.schema(schema)
            .parquet(*paths)
            .withColumn(ADDED_IN_COLUMN, F.zeroifnull(ADDED_IN_COLUMN))
        )

    def _extend(self, base: TableVersion, written: dict[str, list[str]]) -> DataFrame:
        updated_folders = {
            label: base.folders.get(label, []) + names
            for label, names in written.items()
        }
        return self._publish(base, base.folders | updated_folders)

    def _write(
        self,
        rows: DataFrame,
        base: TableVersion,
        partitions: Collection[str] | None = None,
    ) -> dict[str, list[str]]:
        root = f"data-{uuid.uuid4().hex}"
        writer = rows.write
        if base.partitioning:
            column = base.partitioning.name
            labelled_df = rows.withColumn(column, base.partitioning.label())
            # Rebalancing merges small partitions and splits large ones to produce evenly sized files.
            rebalance = partitions is None or len(partitions) > _FILES_PER_TASK
            writer = (
                labelled_df.hint("rebalance", column) if rebalance else labelled_df
            ).write.partitionBy(column)
        writer.parquet((self.folder / root).path)
        return self._partitions_in(root, base)

    def _partitions_in(self, root: str, version: TableVersion) -> dict[str, list[str]]:
        if not version.partitioning:
            return {_UNPARTITIONED_LABEL: [root]}
        children = (self.folder / root).children()
        return {
            child.partition("=")[2]: [f"{root}/{child}"]
            for child in children
            if "=" in child
        }

    def _publish(self, base: TableVersion, folders: dict[str, list[str]]) -> DataFrame:
        version = replace(base, number=base.number + 1, folders=folders)
        self._versions.create_json(
            _version_file_name(version.number), version.to_json()
        )
        # Most writers ignore the result, so pass a no-op filter to keep the read lazy.
        return self.read(version=version, only=lambda rows: rows)

    def _latest_number(self) -> int:
        file_names = self._versions.children()
        return int(file_names[-1].removesuffix(".json")) if file_names else 0


def _roots(version: TableVersion) -> set[str]:
    return {
        name.partition("/")[0] for names in version.folders.values() for name in names
    }


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
