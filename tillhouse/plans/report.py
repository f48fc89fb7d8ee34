"""Per-table status and metrics for a warehouse build."""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from tillhouse.operators.frames import (
    run_concurrently,
    create_local_dataframe,
    union_all,
)
from tillhouse.plans.runs import TableProgress, Status
from tillhouse.sources.warehouse import Warehouse, layer_of

_REVENUE_COLUMNS = ("sales", "revenue", "lifetime_revenue")

_PROGRESS_COLUMNS = "status string, attempts int, built_in_run int, version int, failed_checks int, warned_checks int, problem string"


@dataclass(frozen=True)
class BuildReport:
    """The outcome of a build. Check failures and write errors are reported here instead of being raised."""

    warehouse: Warehouse
    tables: dict[str, TableProgress]

    @property
    def succeeded(self) -> bool:
        """Whether every table was written and passed its error-severity checks. Warnings are ignored."""
        return all(
            progress.status == Status.PASSED for progress in self.tables.values()
        )

    @property
    def finished(self) -> bool:
        """Whether every table is in a final state, leaving nothing to resume."""
        return all(progress.is_final for progress in self.tables.values())

    @property
    def stored_tables(self) -> list[str]:
        """The names of the tables that the build wrote, regardless of check results."""
        return [name for name, progress in self.tables.items() if progress.version]

    def to_frame(self) -> DataFrame:
        """Return each table's progress, with the ``row_count`` and ``revenue`` of the version the build wrote."""
        spark = self.warehouse.spark
        rows = [
            (name, layer_of(name), *astuple(progress))
            for name, progress in self.tables.items()
        ]
        progress = create_local_dataframe(
            spark, rows, f"table_name string, layer string, {_PROGRESS_COLUMNS}"
        )

        empty_df = create_local_dataframe(
            spark,
            [],
            f"table_name string, row_count bigint, revenue {MONEY_TOTAL_TYPE}",
        )
        totals_df = union_all(
            [empty_df, *run_concurrently(spark, self._totals, self.stored_tables)]
        )
        return progress.join(totals_df, "table_name", "left")

    def _totals(self, name: str) -> DataFrame:
        """Compute one table's row count and revenue. Aggregating tables separately avoids a per-row group lookup."""
        table = self.warehouse.table(name)
        df = table.read(version=table.version(self.tables[name].version))
        revenue = next(
            (money_sum(column) for column in _REVENUE_COLUMNS if column in df.columns),
            F.lit(None),
        )
        totals_df = df.agg(
            F.count("*").alias("row_count"),
            revenue.cast(MONEY_TOTAL_TYPE).alias("revenue"),
        )
        return totals_df.withColumn("table_name", F.lit(name))
