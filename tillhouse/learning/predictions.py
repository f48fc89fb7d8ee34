"""Logistic regression models for unprofitable order lines and repeat purchases."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import purchase_days
from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import ratio, sum_or_zero
from tillhouse.sources.scratch import materialize

# Features available at order time.
_LINE_FEATURES = (
    "valid_discount",
    "discount_kind",
    "category",
    "subcategory",
    "market",
    "segment",
)
_NUM_HASHED_FEATURES = 1 << 12

_LOOKBACK_DAYS = (90, 180, 365)


def unprofitable_lines(lines: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that each line from ``cutoff`` on is unprofitable, training on earlier lines.

    Identical training examples are aggregated into one weighted row, so the training set barely grows
    with the fact table. Feature hashing handles categorical values not seen in training.
    """
    discount = F.col("discount")
    # Discounts outside [0, 1] are data entry errors and carry no signal.
    is_valid = discount.between(0, 1)
    examples = lines.dropna(subset=["order_date", "profit"]).withColumns(
        {
            "is_training": F.col("order_date") < date_literal(cutoff),
            "is_unprofitable": F.col("profit") <= 0,
            "valid_discount": F.when(is_valid, discount.cast("double")).otherwise(0.0),
            "discount_kind": F.when(discount == 1, "free")
            .when(is_valid, "usual")
            .otherwise("unknown"),
        }
    )
    encoder = FeatureHasher(
        inputCols=list(_LINE_FEATURES),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    scored = _fit_predict(examples, _LINE_FEATURES, "is_unprofitable", encoder)
    return scored.select("row_id", "is_unprofitable", "probability")


def predict_repeat_purchases(
    lines: DataFrame, cutoff: date, last_day: date
) -> DataFrame:
    """Predict the probability that each customer who bought before ``cutoff`` buys again by ``last_day``.

    Training examples are snapshots at two earlier as-of dates whose labels are known by the cutoff:
    the latest such date, and one in the same season of an earlier year.
    """
    horizon_days = (last_day - cutoff).days + 1
    if horizon_days < 1:
        raise ValueError("last_day lies before the cutoff")
    same_season_date = cutoff - timedelta(days=365 * math.ceil(horizon_days / 365))
    snapshots = _build_customer_examples(
        lines,
        sorted({cutoff, same_season_date, cutoff - timedelta(days=horizon_days)}),
        horizon_days,
    )

    count_columns = [
        "recency_days",
        "tenure_days",
        "visits",
        *(f"visits_{days}" for days in _LOOKBACK_DAYS),
    ]
    features = {f"log_{name}": F.log1p(name) for name in count_columns} | {
        "missed_visits": F.log1p(
            F.col("recency_days") * ratio("visits", "tenure_days")
        ),
        "in_season": F.col("asked_on")
        .isin(date_literal(cutoff), date_literal(same_season_date))
        .cast("double"),
    }
    is_training = F.col("asked_on") < date_literal(cutoff)
    examples = materialize(snapshots, "histories").withColumns(
        {"is_training": is_training, **features}
    )
    encoder = VectorAssembler(inputCols=list(features), outputCol="features")
    scored = _fit_predict(examples, list(features), "bought_again", encoder)
    return scored.select("customer_id", "recency_days", "bought_again", "probability")


def _build_customer_examples(
    lines: DataFrame, as_of_dates: Sequence[date], horizon_days: int
) -> DataFrame:
    """Build features per customer and as-of date, labeled by whether they bought within ``horizon_days``."""
    days_ago = F.datediff("asked_on", "order_date")
    # Repartition by customer before the explode so the exploded rows need no further shuffle.
    return (
        purchase_days(lines)
        .repartition("customer_id")
        .withColumn("asked_on", F.explode(F.array(*map(date_literal, as_of_dates))))
        .groupBy("customer_id", "asked_on")
        .agg(
            F.min(F.when(days_ago > 0, days_ago)).alias("recency_days"),
            F.max(days_ago).alias("tenure_days"),
            F.count_if(days_ago > 0).alias("visits"),
            *(
                F.count_if(days_ago.between(1, days)).alias(f"visits_{days}")
                for days in _LOOKBACK_DAYS
            ),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("bought_again"),
        )
        .filter(F.col("visits") > 0)
    )


def _fit_predict(
    examples: DataFrame,
    feature_columns: Sequence[str],
    label_column: str,
    encoder: Transformer,
) -> DataFrame:
    """Fit on the rows flagged ``is_training`` and return the remaining rows with a ``probability`` column."""
    label = F.col(label_column).cast("double").alias("label")
    training = materialize(
        examples.filter("is_training").groupBy(*feature_columns, label).count(),
        "examples",
    )
    holdout = examples.filter(~F.col("is_training"))
    positives, total = training.agg(
        sum_or_zero(F.col("label") * F.col("count")), sum_or_zero("count")
    ).first()
    if positives in (0, total):
        # Fitting needs both classes, so fall back to Laplace's rule of succession.
        return holdout.withColumn("probability", F.lit((positives + 1) / (total + 2)))
    regression = LogisticRegression(
        weightCol="count", regParam=1 / total, maxIter=50, tol=1e-4
    )
    model = regression.fit(encoder.transform(training))
    return model.transform(encoder.transform(holdout)).withColumn(
        "probability", vector_to_array("probability")[1]
    )
