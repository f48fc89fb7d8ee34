"""Reference SQL definitions of exact job results, stored in the ``sql`` folder next to each job.

Each definition is a straightforward DuckDB query over the input tables and is not optimized for
scale. The tests compare each job's output against its definition.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def list_definitions() -> list[str]:
    """Return the names of all definitions, including those used only as dependencies."""
    return sorted(_texts())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for ``name``, with its dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        referenced_tables = set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", _texts()[current]))
        dependencies[current] = sorted(referenced_tables & _texts().keys())
        pending.extend(
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        )
    ctes = (
        f"{cte_name} AS (\n{_texts()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
