"""A random forest trained on labelled findings with Spark ML and flattened for inference inside scan tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.common.batches import Batches, map_batches
from tillhouse.llm.secrets.candidates import Candidate
from tillhouse.llm.secrets.features import (
    CREDENTIAL_WORDS,
    BENIGN_WORDS,
    PLACEHOLDER_WORDS,
    extract_features,
)
from tillhouse.sources.scratch import materialize, create_scratch_folder


@dataclass(frozen=True)
class TrainingSettings:
    """Random forest hyperparameters. Training sets larger than ``max_findings`` are downsampled by hash."""

    trees: int = 40
    depth: int = 12
    max_findings: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class SecretModel:
    """The ``dictionary`` and flat node arrays for all trees. A leaf's ``left`` and ``right`` point to itself."""

    dictionary: frozenset[str]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    secret_share: np.ndarray

    def probabilities(self, candidates: Sequence[Candidate]) -> np.ndarray:
        """Return each candidate's probability of being a secret: the mean positive rate of the leaves it reaches."""
        if not candidates:
            return np.empty(0)
        features = np.array(
            [extract_features(candidate, self.dictionary) for candidate in candidates]
        )
        nodes = np.tile(self.roots, (len(candidates), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], 1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.secret_share[nodes].mean(1)


def train_secret_model(
    findings: DataFrame,
    dictionary: frozenset[str],
    settings: TrainingSettings = TrainingSettings(),
) -> SecretModel:
    """Train on labelled ``findings`` with ``candidate``, ``before``, ``after``, ``path`` and ``is_secret`` columns.

    Rows without a candidate or label are ignored; other nulls become empty strings. Both classes must be present.
    """
    spark = findings.sparkSession
    dictionary = dictionary | CREDENTIAL_WORDS | BENIGN_WORDS | PLACEHOLDER_WORDS
    broadcast_dictionary = spark.sparkContext.broadcast(dictionary)

    def extract_batch_features(batches: Batches) -> Batches:
        for batch in batches:
            rows = batch.select(Candidate._fields).to_pylist()
            features = [
                list(
                    map(
                        float,
                        extract_features(Candidate(**row), broadcast_dictionary.value),
                    )
                )
                for row in rows
            ]
            yield pa.record_batch(
                {
                    "features": pa.array(features, pa.list_(pa.float64())),
                    "label": batch["label"],
                }
            )

    labelled_df = findings.select(
        *Candidate._fields, F.col("is_secret").cast("double").alias("label")
    ).fillna("")
    labelled_df = labelled_df.filter((F.col("candidate") != "") & F.isnotnull("label"))
    num_rows, num_classes = labelled_df.agg(
        F.count("*"), F.count_distinct("label")
    ).first()
    if num_classes != 2:
        raise ValueError(
            "Training needs findings that are secrets and findings that are not"
        )
    sample_df = labelled_df.filter(
        F.pmod(F.xxhash64(F.lit(settings.seed), *labelled_df.columns), num_rows)
        < settings.max_findings
    )
    train_df = materialize(
        map_batches(
            sample_df, extract_batch_features, "features array<double>, label double"
        ),
        "examples",
    )

    classifier = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        featureSubsetStrategy="onethird",
        seed=settings.seed,
    )
    # Save the model and read it back to access the tree nodes through public APIs.
    path = f"{create_scratch_folder(spark, 'forest')}/model"
    classifier.fit(train_df.withColumn("features", array_to_vector("features"))).save(
        path
    )
    return _flatten_forest(spark.read.parquet(f"{path}/data"), dictionary)


def _flatten_forest(model_df: DataFrame, dictionary: frozenset[str]) -> SecretModel:
    nodes = model_df.select("treeID", "nodeData.*").select(
        "treeID",
        "id",
        F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", 0), F.lit(0.0)).alias(
            "threshold"
        ),
        *(F.greatest(f"{side}Child", "id").alias(side) for side in ("left", "right")),
        F.expr("impurityStats[1] / (impurityStats[0] + impurityStats[1])").alias(
            "secret_share"
        ),
    )
    table = nodes.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    _, ids, feature, threshold, left, right, secret_share = (
        column.to_numpy() for column in table.columns
    )
    roots = np.arange(len(ids)) - ids
    return SecretModel(
        dictionary,
        np.unique(roots),
        feature,
        threshold,
        roots + left,
        roots + right,
        secret_share,
    )
