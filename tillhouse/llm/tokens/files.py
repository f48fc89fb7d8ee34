"""Helpers for locating and reading tokenizer vocabulary files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.errors import MissingSettingError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    if not (directory := directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise MissingSettingError(
            f"Name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory.rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a file from a driver-local path or a Spark-readable URL. Executors do not need a local copy."""
    if ":/" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    return Path(path).read_bytes()
