"""Monitor the data quality of incoming sales rows over sliding seven-day windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import utc_date
from tillhouse.incremental.loads import filter_completed_loads
from tillhouse.models.core import PRODUCTS, select_distinct_keys
from tillhouse.models.silver import clean_products, trim_text
from tillhouse.operators.lookup import lookup
from tillhouse.quality.rules import HAS_INVALID_VALUE, REQUIRED_SALES_COLUMNS
from tillhouse.sources.schemas import PRODUCT, SALES
from tillhouse.streaming.landing import StreamJob

WINDOWS_TABLE = "audit_quality_windows"
WINDOW_DAYS = 7
ALERT_PERCENT = 1

# Maps each window metric to the SQL predicate for the rows it counts.
_COUNT_CONDITIONS = {
    "row_count": "true",
    "invalid_rows": HAS_INVALID_VALUE,
    "incomplete_rows": " OR ".join(
        f"{column} IS NULL" for column in REQUIRED_SALES_COLUMNS
    ),
    "orphan_product_rows": "product_code IS NOT NULL AND is_listed IS NULL",
}


class QualityWindows(StreamJob):
    """Count data quality failures per seven-day window of load time, alerting when over 1% of rows are invalid.

    The state store holds one row of counts per load, so no watermark is needed and late rows are never dropped.
    Each load's timestamp and seven windows are assigned only at write time, so rows may arrive before their
    load is marked complete.
    """

    uses_spark_state = True

    def writer(self, streams: dict[str, DataFrame]) -> DataStreamWriter:
        product_keys = select_distinct_keys(
            clean_products(self.read_input(PRODUCT.bronze)), PRODUCTS
        )
        product_lookup = product_keys.withColumn("is_listed", F.lit(True))
        sales_df = lookup(
            trim_text(streams[SALES.bronze], SALES), product_lookup, [PRODUCT.key]
        )
        count_exprs = (
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in _COUNT_CONDITIONS.items()
        )
        load_counts = sales_df.groupBy("_load_id").agg(*count_exprs)
        return load_counts.writeStream.outputMode("complete").foreachBatch(
            lambda batch_df, _: self._store(batch_df)
        )

    def result(self) -> DataFrame:
        return self.warehouse.read(WINDOWS_TABLE)

    def _store(self, load_counts: DataFrame) -> None:
        window_counts = (
            filter_completed_loads(load_counts, self.read_input("bronze_loads"))
            .withColumn("week", F.window("inserted_at", f"{WINDOW_DAYS} days", "1 day"))
            .groupBy(utc_date("week.start").alias("window_start"))
            .agg(*(F.sum(name).alias(name) for name in _COUNT_CONDITIONS))
            .withColumn(
                "alert",
                F.col("invalid_rows") * 100 > F.col("row_count") * ALERT_PERCENT,
            )
        )
        # Materialize the batch: Spark commits its state only if it is fully consumed,
        # and a join against an empty loads table would skip reading it.
        load_counts.persist().count()
        try:
            self.warehouse.replace(WINDOWS_TABLE, window_counts)
        finally:
            load_counts.unpersist()
