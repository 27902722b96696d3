"""Retrain whenever the training data changes, instead of on a schedule.

Model IDs are derived deterministically from the stream's folder and the batch name. A batch retried
after a restart therefore finds its model in the catalog and at most needs to update the pointer.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.jobs.incremental import SummaryStore
from vitalspark.jobs.ingest import BucketMirror
from vitalspark.jobs.training import refit_and_publish, score_history
from vitalspark.models.catalog import MODEL_NAME
from vitalspark.models.classifier import Classifier
from vitalspark.models.inputs import InputLayout
from vitalspark.models.registry import Registry, Version
from vitalspark.operators.feed import deduplicate_feed
from vitalspark.operators.patients import summarize
from vitalspark.schema import TRAINING_COLUMNS
from vitalspark.sources.inputs import TRAINING
from vitalspark.streaming.runner import BATCH_PREFIX, LiveTable, start_foreach_batch


def retrain_on_upload(
    notifications: DataFrame,
    read_lines: Callable[[], DataFrame],
    registry: Registry,
    folder: str,
    model_name: str = MODEL_NAME,
    interval: str | None = None,
) -> LiveTable:
    """Publish a new model after every batch that changes a file in the training bucket.

    The returned table contains the current files' feature rows, scored by the published model.
    """
    mirror = BucketMirror(notifications.sparkSession, f"{folder}/uploads")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if mirror.apply(batch_df, read_lines(), batch_name):
            version = Version(model_name, _build_model_id_prefix(folder) + batch_name)
            refit_and_publish(summarize(mirror.rows()), registry, version)

    def compute_scores() -> DataFrame:
        untrained_model = Classifier(InputLayout((), ()))
        model = _published(registry, model_name) if mirror.exists() else untrained_model
        return score_history(summarize(mirror.rows()), model)

    training_notifications_df = notifications.where(F.col("bucket_name") == TRAINING)
    return LiveTable(
        start_foreach_batch(training_notifications_df, process_batch, folder, interval),
        compute_scores,
    )


def retrain_on_append(
    feed: DataFrame,
    history: DataFrame,
    registry: Registry,
    folder: str,
    model_name: str = MODEL_NAME,
    interval: str | None = None,
) -> LiveTable:
    """Publish a new model after every batch that adds training rows, or on completion if none did.

    ``history`` is aggregated once and is not rescanned when retraining. The returned table contains
    the feature rows for all data received so far, scored by the published model.
    """
    summary_store = SummaryStore(feed.sparkSession, folder)
    summary_store.merge(history, "history")

    def refit(batch_name: str) -> None:
        refit_and_publish(
            summary_store.read(),
            registry,
            Version(model_name, _build_model_id_prefix(folder) + batch_name),
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not batch_df.isEmpty():
            summary_store.merge(batch_df, batch_name)
            refit(batch_name)

    def ensure_trained() -> None:
        is_stream_model = F.col("model_id").startswith(
            _build_model_id_prefix(folder) + BATCH_PREFIX
        )
        if registry.catalog().versions.where(is_stream_model).isEmpty():
            refit("history")

    def compute_scores() -> DataFrame:
        return score_history(summary_store.read(), _published(registry, model_name))

    training_df = deduplicate_feed(feed, TRAINING, TRAINING_COLUMNS)
    return LiveTable(
        start_foreach_batch(training_df, process_batch, folder, interval),
        compute_scores,
        ensure_trained,
    )


def _build_model_id_prefix(folder: str) -> str:
    return f"model.{uuid.uuid5(uuid.NAMESPACE_URL, folder)}."


def _published(registry: Registry, model_name: str) -> Classifier:
    catalog = registry.catalog()
    return catalog.load_classifier(catalog.resolve(model_name))
