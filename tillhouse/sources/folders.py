"""Read and write small metadata files on any file system accessible through Spark's Hadoop client."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.errors import ConcurrentWriteError


class Folder:
    """A directory on HDFS, an object store or a local disk. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the fully qualified absolute path, including the file system scheme."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def create(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._locate()
        fs.mkdirs(path)

    def children(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith("."))

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file written by :meth:`create_json`."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Serialize ``content`` as JSON and write it with :meth:`create_file`."""
        self.create_file(name, json.dumps(content, indent=1).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists.

        HDFS guarantees that an existing file is never overwritten. On file systems where a rename can
        overwrite, two concurrent writers may both succeed, so schedule only one run at a time.
        """
        fs, target_path = (self / name)._locate()
        _, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._locate()
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise ConcurrentWriteError(f"{self.path}/{name} was created by another run")

    def create_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = temp_dir._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_dir

    def move_to(self, target: Folder) -> None:
        """Rename this directory to ``target``, creating parent directories as needed."""
        fs, path = self._locate()
        _, target_path = target._locate()
        if not (fs.mkdirs(target_path.getParent()) and fs.rename(path, target_path)):
            raise OSError(f"Cannot move {self.path} to {target.path}")

    def _locate(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
