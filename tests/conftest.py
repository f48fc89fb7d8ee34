"""Fixtures shared by all tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward_shop import write_edge_case_inputs
from tests.support import sample_folder, start_session, write_inputs
from tillhouse.models.lineage import MODELS
from tillhouse.models.star import derive_star_schema
from tillhouse.sources.inputs import InputFolder
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    return sample_folder()


@pytest.fixture(scope="session")
def small_shop(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def large_shop(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_inputs(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def small_warehouse(
    spark: SparkSession, small_shop: str, tmp_path_factory: pytest.TempPathFactory
) -> Warehouse:
    """Materialize all models for ``small_shop`` without quality checks. Tests must not modify them."""
    populated_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    derive_star_schema(spark, small_shop).store(populated_warehouse, MODELS)
    return populated_warehouse


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def shop(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes an input directory from rows keyed by table name."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def bronze(spark: SparkSession, shop: Callable[..., str]) -> Callable[..., DataFrame]:
    """Return a factory that builds a bronze DataFrame from rows (``bronze_sales`` by default)."""
    return lambda *rows, table="bronze_sales": InputFolder(
        spark, shop(**{table: rows})
    ).read(table)
