"""Distribute the library to executors for jobs whose tasks run its Python code."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent.parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute this library once per application, so executors can import it without installing it.

    Skipped if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source_file.read_bytes(),
                )
        folder = Folder(spark, create_scratch_folder(spark, "library"))
        folder.create_file("tillhouse.zip", buffer.getvalue())
        spark.sparkContext.addPyFile((folder / "tillhouse.zip").qualified_path())
        _shipped_contexts.add(spark.sparkContext)
