"""Build state, persisted in the warehouse so that it is available after a run ends.

Each run has a numbered directory under ``_runs`` containing a start marker, an end marker, and a
state snapshot for every update to table progress.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from enum import StrEnum
from typing import Any, Self

from tillhouse.errors import ConcurrentWriteError
from tillhouse.sources.warehouse import Warehouse

_RUNS_DIR = "_runs"


class Status(StrEnum):
    """Build status of a table."""

    WAITING = "waiting"  # Not written yet.
    BROKEN = "broken"  # The last write attempt raised an exception.
    UNCHECKED = "unchecked"  # Written, but its checks have not run yet.
    PASSED = "passed"
    FAILED = "failed"  # Written, but an error-severity check failed.
    SKIPPED = "skipped"  # Not built, because an upstream table failed or was skipped.


@dataclass(frozen=True)
class TableProgress:
    """Build progress of one table. ``version`` is the table version written by the build."""

    status: str = Status.WAITING
    attempts: int = 0
    built_in_run: int | None = None
    version: int | None = None
    failed_checks: int | None = None
    warned_checks: int | None = None
    problem: str | None = None

    @property
    def is_final(self) -> bool:
        """Whether the status is terminal, so a resumed run skips the table. Failed checks are not retried."""
        return self.status in (Status.PASSED, Status.FAILED, Status.SKIPPED)


@dataclass
class BuildState:
    """Per-table progress of a build, and the ``run_number`` of the run executing it."""

    tables: dict[str, TableProgress]
    run_number: int = 1
    load_id: str | None = None


def load_latest_state(warehouse: Warehouse) -> BuildState | None:
    """Return the latest build state saved by any run, or ``None`` if there is none."""
    runs_dir = warehouse.root / _RUNS_DIR
    for run_dir in (runs_dir / name for name in reversed(runs_dir.children())):
        if progress_files := [
            name for name in run_dir.children() if name.startswith("progress-")
        ]:
            state = run_dir.read_json(progress_files[-1])
            tables = {
                name: TableProgress(**fields)
                for name, fields in state.pop("tables").items()
            }
            return BuildState(tables, **state)
    return None


class Run:
    """Context manager that gives one run exclusive write access to a warehouse.

    With ``resume``, it continues the previous run if that run covered the same tables and is incomplete.
    Use ``take_over`` when the previous run's process died without writing its end marker.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Iterable[str],
        resume: bool = False,
        take_over: bool = False,
    ):
        self.state = BuildState(dict.fromkeys(tables, TableProgress()))
        self._warehouse = warehouse
        self._resume = resume
        self._take_over = take_over
        self._saves = 0
        self._lock = threading.Lock()

    def __enter__(self) -> Self:
        runs_dir = self._warehouse.root / _RUNS_DIR
        last_run = max(runs_dir.children(), default=None)
        if (
            last_run
            and not self._take_over
            and "ended.json" not in (runs_dir / last_run).children()
        ):
            raise ConcurrentWriteError(
                f"Run {last_run} in {runs_dir.path} is still active; take over only if it has died"
            )
        if self._resume:
            self._restore()
        self._folder = runs_dir / f"{int(last_run or 0) + 1:08d}"
        self._folder.create_json("started.json", {"at": datetime.now(UTC).isoformat()})
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.create_json("ended.json", {"at": datetime.now(UTC).isoformat()})

    def status(self, name: str) -> str:
        """Return a table's status. Tables outside this run are used as is and treated as passed."""
        return (
            self.state.tables[name].status
            if name in self.state.tables
            else Status.PASSED
        )

    def record(self, updates: dict[str, dict[str, Any]]) -> None:
        """Apply per-table progress updates and persist the full build state."""
        if not updates:
            return
        with self._lock:
            for name, fields in updates.items():
                self.state.tables[name] = replace(self.state.tables[name], **fields)
            self._saves += 1
            self._folder.create_json(
                f"progress-{self._saves:06d}.json", asdict(self.state)
            )

    def _restore(self) -> None:
        previous_state = load_latest_state(self._warehouse)
        if (
            previous_state is None
            or previous_state.tables.keys() != self.state.tables.keys()
        ):
            return
        if not all(progress.is_final for progress in previous_state.tables.values()):
            self.state = replace(
                previous_state, run_number=previous_state.run_number + 1
            )
