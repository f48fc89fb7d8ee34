"""Build a warehouse stage by stage, validating each model before its downstream models start."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.errors import (
    SPARK_ERRORS,
    InvalidSettingError,
    MissingTableError,
    summarize_error,
)
from tillhouse.models.lineage import MODELS, STAGES, Model, TableReader
from tillhouse.operators.frames import run_concurrently
from tillhouse.plans.report import BuildReport
from tillhouse.plans.runs import Run, Status
from tillhouse.quality.checks import ERROR, WARN, Check, run_checks
from tillhouse.quality.rules import ALL_CHECKS
from tillhouse.sources.ingest import Source, next_load_id, open_snapshots
from tillhouse.sources.schemas import ENTITIES
from tillhouse.sources.warehouse import Warehouse, layer_of

MODEL_LAYERS = ("silver", "gold")
DEFAULT_RETRIES = 2

_UNWRITTEN_STATUSES = (Status.WAITING, Status.BROKEN)

_log = logging.getLogger(__name__)


def refresh_warehouse(
    source: Source,
    warehouse: Warehouse,
    *,
    retries: int = DEFAULT_RETRIES,
    resume: bool = False,
    take_over: bool = False,
) -> BuildReport:
    """Run the daily refresh: load ``source`` into bronze, then build and validate silver, the star schema and marts.

    A failed write is retried up to ``retries`` times. If it still fails, its downstream tables remain
    pending while all other tables proceed. Calling again with ``resume`` runs only the remaining work.
    """
    with Run(
        warehouse, [*(entity.bronze for entity in ENTITIES), *MODELS], resume, take_over
    ) as run:
        runner = _BuildRunner(warehouse, run, retries, inputs={})
        runner.load_bronze(source)
        return runner.build_models()


def build_warehouse(
    read_bronze: TableReader,
    warehouse: Warehouse,
    selection: Collection[str] = MODEL_LAYERS,
    *,
    retries: int = DEFAULT_RETRIES,
    resume: bool = False,
    take_over: bool = False,
) -> BuildReport:
    """Build and validate the layers and models named in ``selection`` from existing bronze tables.

    A model whose parent failed an error-severity check is skipped and keeps its existing table. Models
    outside the selection are read as currently stored and never block downstream models.
    """
    if not selection or not set(selection) <= {*MODEL_LAYERS, *MODELS}:
        raise InvalidSettingError(
            f"Select one or more of {', '.join([*MODEL_LAYERS, *MODELS])}"
        )
    selected = [
        name for name in MODELS if name in selection or layer_of(name) in selection
    ]
    parents = {parent for name in selected for parent in MODELS[name].parents}
    check_deps = {
        model
        for check in ALL_CHECKS
        if check.model in selected
        for model in check.models
    }
    external_deps = (parents | check_deps) - set(selected)
    if missing := sorted(
        name
        for name in external_deps
        if name in MODELS and not warehouse.table(name).exists()
    ):
        raise MissingTableError(f"Build these models first: {', '.join(missing)}")
    bronze_tables = {
        name: read_bronze(name) for name in external_deps if name not in MODELS
    }
    with Run(warehouse, selected, resume, take_over) as run:
        return _BuildRunner(
            warehouse, run, retries, inputs=bronze_tables
        ).build_models()


class _BuildRunner:
    """Execute a single run, reading tables from ``inputs`` when present and from the warehouse otherwise."""

    def __init__(
        self,
        warehouse: Warehouse,
        run: Run,
        retries: int,
        inputs: Mapping[str, DataFrame],
    ):
        self._spark = warehouse.spark
        self._warehouse = warehouse
        self._run = run
        self._retries = retries
        self._opened = dict(inputs)

    def load_bronze(self, source: Source) -> None:
        """Overwrite the bronze tables that this refresh has not loaded yet, using a single load ID."""
        state = self._run.state
        state.load_id = state.load_id or next_load_id(self._warehouse)
        pending = [
            entity
            for entity in ENTITIES
            if self._run.status(entity.bronze) in _UNWRITTEN_STATUSES
        ]
        snapshots = open_snapshots(source, pending, state.load_id)
        # Bronze tables have no checks, so they are marked as passed as soon as they are written.
        run_concurrently(
            self._spark,
            lambda name: self._store(
                name, snapshots[name], _summarize_check_results([])
            ),
            snapshots,
        )

    def build_models(self) -> BuildReport:
        """Write each stage's models concurrently, then run all their checks as one job."""
        for stage in STAGES:
            models = [model for model in stage if model.name in self._run.state.tables]
            run_concurrently(self._spark, self._store_model, self._pass_gate(models))
            self._check(
                [
                    model.name
                    for model in models
                    if self._run.status(model.name) == Status.UNCHECKED
                ]
            )

        report = BuildReport(self._warehouse, dict(self._run.state.tables))
        if report.succeeded:
            _log.info("The build of %s succeeded", self._warehouse.path)
        else:
            _log.warning("The build of %s did not succeed", self._warehouse.path)
        return report

    def _read(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._warehouse.read_as_parent(name)
        return self._opened[name]

    def _pass_gate(self, models: Sequence[Model]) -> list[Model]:
        """Skip pending models with a failed or skipped parent, and return those whose parents all passed."""
        pending = [
            model
            for model in models
            if self._run.status(model.name) in _UNWRITTEN_STATUSES
        ]
        parent_statuses = {
            model: set(map(self._run.status, model.parents)) for model in pending
        }
        blocked = [
            model
            for model in pending
            if parent_statuses[model] & {Status.FAILED, Status.SKIPPED}
        ]
        self._run.record({model.name: {"status": Status.SKIPPED} for model in blocked})
        return [model for model in pending if parent_statuses[model] == {Status.PASSED}]

    def _store_model(self, model: Model) -> None:
        outcome = {"status": Status.UNCHECKED, "problem": None}
        self._store(model.name, lambda: model.derive_to_store(self._read), outcome)

    def _store(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        outcome: Mapping[str, object],
    ) -> None:
        """Write a table with retries and record ``outcome``, or leave it ``BROKEN`` if every attempt fails."""
        state = self._run.state
        for _ in range(1 + self._retries):
            attempts = state.tables[name].attempts + 1
            try:
                self._warehouse.replace(name, build_df(), load_id=state.load_id)
                self._opened[name] = self._warehouse.read_as_parent(name)
            except (*SPARK_ERRORS, OSError) as error:
                _log.warning(
                    "Attempt %d to store %s broke: %s",
                    attempts,
                    name,
                    summarize_error(error),
                )
                self._run.record(
                    {
                        name: {
                            "status": Status.BROKEN,
                            "attempts": attempts,
                            "problem": summarize_error(error),
                        }
                    }
                )
            else:
                _log.info("Stored %s", name)
                build_metadata = {
                    "built_in_run": state.run_number,
                    "version": self._warehouse.table(name).version().number,
                }
                self._run.record(
                    {name: {"attempts": attempts, **build_metadata, **outcome}}
                )
                return

    def _check(self, model_names: Sequence[str]) -> None:
        """Run checks and record the results, deferring models whose checks need a table not yet written."""
        ready = [
            name
            for name in model_names
            if all(map(self._can_run, self._checks_of(name)))
        ]
        if not ready:
            return
        results = run_checks(
            self._read,
            [check for name in ready for check in self._checks_of(name)],
            stored=True,
        )
        failures = results.filter(F.col("failures") > 0).collect()
        self._run.record(
            {
                name: _summarize_check_results(
                    sorted(row for row in failures if row.model == name)
                )
                for name in ready
            }
        )

    def _checks_of(self, name: str) -> list[Check]:
        model_checks = (check for check in ALL_CHECKS if check.model == name)
        return [
            check
            for check in model_checks
            if Status.SKIPPED not in map(self._run.status, check.models)
        ]

    def _can_run(self, check: Check) -> bool:
        return all(
            self._run.status(model) not in _UNWRITTEN_STATUSES for model in check.models
        )


def _summarize_check_results(failures: Sequence[Row]) -> dict[str, object]:
    severities = [row.severity for row in failures]
    details = (f"{row.test}({row.column_name}): {row.failures}" for row in failures)
    return {
        "status": Status.FAILED if ERROR in severities else Status.PASSED,
        "failed_checks": severities.count(ERROR),
        "warned_checks": severities.count(WARN),
        "problem": ", ".join(details) or None,
    }
