"""Validate an existing warehouse without rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.quality.checks import run_checks, verdicts
from tillhouse.quality.rules import ALL_CHECKS
from tillhouse.sources.warehouse import Warehouse

CHECK_RESULTS_TABLE = "audit_check_results"


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run all checks on the materialized models, write the per-check results, and return a summary per model."""
    return verdicts(
        warehouse.replace(CHECK_RESULTS_TABLE, run_checks(warehouse.read, ALL_CHECKS))
    )
