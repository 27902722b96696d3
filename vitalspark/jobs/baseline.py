"""Baseline model that predicts the same probability for every patient."""

import math

from pyspark.sql import DataFrame

from vitalspark.functions.values import is_positive
from vitalspark.models.classifier import ClassCounts
from vitalspark.models.logistic import LogisticModel
from vitalspark.models.registry import Registry, Version
from vitalspark.operators.features import join_features
from vitalspark.operators.patients import summarize


def count_classes(observations_df: DataFrame) -> ClassCounts:
    """Count the feature table's positive and negative rows without computing any features."""
    labelled_df = join_features(summarize(observations_df), features=())
    return ClassCounts.of(labelled_df.select(is_positive().cast("int").alias("label")))


def publish_baseline(
    observations_df: DataFrame, registry: Registry, version: Version
) -> None:
    """Publish an intercept-only model with odds of (positives + 1) / (negatives + 1)."""
    counts = count_classes(observations_df)
    model = LogisticModel(math.log((counts.positives + 1) / (counts.negatives + 1)), {})
    registry.register(
        version, model, "Predicts the majority class of the training rows"
    )
    registry.publish(version)
