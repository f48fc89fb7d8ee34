"""Test helpers for building small input datasets and comparing job output with reference SQL."""

from __future__ import annotations

import io
import itertools
import math
import os
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.definitions import build_definition_sql
from tillhouse.operators.lookup import BROADCAST_LIMIT_SETTING
from tillhouse.session import create_session
from tillhouse.sources.schemas import INPUT_SCHEMAS

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_LIMIT_SETTING: "0",
}

_row_ids = itertools.count()


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a small local Spark session that leaves files only in ``scratch_dir``."""
    spark = create_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.system.home={scratch_dir}",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_folder() -> Path:
    """The folder that holds the sample shops sf0.001, sf0.01 and sf0.1. Without it, the run ends."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(folder)


def make_bronze_row(load: str = "100", **values: object) -> dict:
    """Build a bronze row. ``_row_id`` increases on each call, so later rows are newer versions within a load."""
    return {"_load_id": load, "_row_id": f"{next(_row_ids):014d}", **values}


def make_sale(row_id: int | None, **overrides: object) -> dict:
    """Build a sales line from valid defaults and the given overrides."""
    defaults = {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": "2023-03-15",
        "customer_id": "C1",
        "segment": "Consumer",
        "region_code": "R1",
        "product_code": "P1",
        "quantity": 1,
        "sales": "100",
        "discount": "0",
        "profit": "20",
    }
    return make_bronze_row(**defaults | overrides)


def customer(customer_id: str | None, **overrides: object) -> dict:
    # All people and addresses in the tests are fictitious.
    return make_bronze_row(
        **{"customer_id": customer_id, "first_name": "Ada", "last_name": "Test"}
        | overrides
    )


def product(code: str | None, **overrides: object) -> dict:
    return make_bronze_row(
        **{
            "product_code": code,
            "product": "Pan",
            "category": "Kitchen",
            "subcategory": "Pans",
        }
        | overrides
    )


def region(code: str | None, **overrides: object) -> dict:
    return make_bronze_row(
        **{"region_code": code, "city": "Ash", "country": "Elm", "market": "Northreach"}
        | overrides
    )


def make_completed_load(load_id: str, inserted_at: str) -> dict:
    return {
        "load_id": load_id,
        "inserted_at": datetime.fromisoformat(inserted_at).replace(tzinfo=UTC),
    }


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet.

    Omitted tables are empty, except for the default customer C1, product P1 and region R1.
    """
    folder.mkdir(parents=True, exist_ok=True)
    defaults = {
        "customer": [customer("C1")],
        "product": [product("P1")],
        "region": [region("R1")],
    }
    for name, spark_schema in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(spark_schema)
        rows = list(tables.get(name, defaults.get(name.partition("_")[2], [])))
        columns = {
            field.name: [_coerce_value(row.get(field.name), field.type) for row in rows]
            for field in schema
        }
        pq.write_table(pa.table(columns, schema), folder / f"{name}.parquet")
    return str(folder)


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    return (
        date.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_date(data_type)
        else value
    )


def run_duckdb_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def get_reference_rows(name: str, folder: str) -> list[dict]:
    """Return the rows produced by the reference SQL definition ``name``."""
    return run_duckdb_sql(folder, build_definition_sql(name)).to_pylist()


def assert_matches_reference(df: DataFrame, name: str, folder: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the reference SQL definition ``name``."""
    expected = run_duckdb_sql(folder, build_definition_sql(name))
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *([row.values() for row in table.to_pylist()] for table in (actual, expected))
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Iterable], expected: DataFrame | Iterable[Iterable]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            itertools.starmap(_is_close, zip(actual_row, expected_row, strict=True))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sorted_rows(rows: DataFrame | Iterable[Iterable]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(
            [
                Fraction(value) if isinstance(value, (int, Decimal)) else value
                for value in non_floats
            ]
        ), repr(row)

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def index_by_key(df: DataFrame, key: str, *values: str) -> dict:
    """Collect ``df`` into a dict indexed by the unique column ``key``.

    Each entry is a scalar if ``values`` names one column, a tuple if it names several, or else the whole row.
    """
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    if len(values) == 1:
        return {row[key]: row[values[0]] for row in rows}
    return {
        row[key]: tuple(row[name] for name in values) if values else row for row in rows
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = spark.conf.getAll
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in values:
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of the Spark stages run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    # Spark retains only 1,000 stages. It evicts skipped stages (which did no work) first, then the earliest completed.
    assert len(stage_ids) < 500, "Spark may have forgotten stages that ran"
    stages += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def with_task_failure(df: DataFrame) -> DataFrame:
    """Inject a fault into ``df`` so that a task fails as soon as it processes a row."""
    return df.where(
        "assert_true(monotonically_increasing_id() < 0, 'made-up fault') IS NULL"
    )


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def brute_force_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Compute the connected components of ``edges`` by brute force."""
    components: set[frozenset] = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components
