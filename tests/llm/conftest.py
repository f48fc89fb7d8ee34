"""Fixtures for the corpus operators."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(samples: Path) -> str:
    """Return the path to a sample corpus with 1,000 documents, their labels and 500 embeddings."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> dict[int, str]:
    table = pq.read_table(f"{corpus}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
