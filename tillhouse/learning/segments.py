"""Customer segmentation by k-means clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RFM_COLUMNS = ("recency_days", "order_count", "lifetime_revenue")

_CUSTOMERS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def assign_value_segments(
    rfm: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add each customer's k-means ``segment_id`` and ``distance`` to that segment's centroid.

    The features are ln(1 + x) of each RFM value, standardized to mean 0 and standard deviation 1.
    """
    features = _non_constant_features(rfm)
    if not features:
        return rfm.withColumns({"segment_id": F.lit(1), "distance": F.lit(0.0)})
    model_inputs = features | {"features": array_to_vector(F.array(*features.values()))}

    # Fit on distinct points weighted by count. Fixed partitioning and sort order make initialization reproducible.
    num_partitions = max(_MIN_TASKS, rfm.count() // _CUSTOMERS_PER_TASK)
    weighted_points = (
        rfm.groupBy(*_RFM_COLUMNS)
        .count()
        .repartition(num_partitions, *_RFM_COLUMNS)
        .sortWithinPartitions(*_RFM_COLUMNS)
    )
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=num_segments,
        maxIter=40,
        tol=0.005,
        weightCol="count",
    )
    assigned = k_means.fit(weighted_points.withColumns(model_inputs)).transform(
        rfm.withColumns(model_inputs)
    )

    # One row per segment, so this is small enough to broadcast.
    centroids = assigned.groupBy("prediction").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in features)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in features)
    )
    return assigned.join(F.broadcast(centroids), "prediction").select(
        *rfm.columns,
        (F.col("prediction") + 1).alias("segment_id"),
        distance.alias("distance"),
    )


def _non_constant_features(rfm: DataFrame) -> dict[str, Column]:
    """Return standardized log features, treating negative revenue as zero.

    Constant features are dropped because they do not affect distances.
    """
    log_features = {
        f"scaled_{name}": F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_COLUMNS
    }
    stats = (
        F.struct(F.avg(column), F.stddev_pop(column), F.min(column) < F.max(column))
        for column in log_features.values()
    )
    return {
        name: (log_features[name] - mean) / stddev
        for name, (mean, stddev, has_variance) in zip(
            log_features, rfm.agg(*stats).first(), strict=True
        )
        if has_variance
    }
