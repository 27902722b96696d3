"""Roll out a new model version without stopping the scoring stream."""

import threading
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.jobs.incremental import ScoreStore
from vitalspark.models.catalog import MODEL_NAME, Catalog
from vitalspark.operators.feed import deduplicate_feed
from vitalspark.runtime import materialize
from vitalspark.schema import PATIENT, SCORING_COLUMNS
from vitalspark.sources import files
from vitalspark.sources.inputs import INFERENCE
from vitalspark.sources.stored_table import StoredTable
from vitalspark.sources.warehouse import Table
from vitalspark.streaming.runner import start_foreach_batch


class Rollout:
    """Manage streaming scores under ``folder`` and a one-time cutover to the latest model version.

    Each scoring pass reloads the versions from ``load_catalog`` and the pointer from ``pointers``,
    so it also picks up external pointer updates. If either is missing, it fails before any write.
    """

    def __init__(
        self,
        spark: SparkSession,
        load_catalog: Callable[[], Catalog],
        pointers: Table,
        folder: str,
        model_name: str = MODEL_NAME,
    ):
        self._spark = spark
        self._folder = folder
        self._model_name = model_name
        self._models = load_catalog
        self._pointers = pointers
        self._scores = ScoreStore(
            spark, folder, lambda: self._catalog().published(model_name)
        )
        self._before = StoredTable(spark, f"{folder}/before_move")
        # The stream and the cutover both write the results, so their writes must be serialized.
        self._writing = threading.Lock()

    def start(
        self, history: DataFrame, feed: DataFrame, interval: str
    ) -> StreamingQuery:
        """Score the history unless a previous run did, then score the feed until stopped."""
        self._rescore(history, "history")
        inference_df = deduplicate_feed(feed, INFERENCE, SCORING_COLUMNS)
        return start_foreach_batch(inference_df, self._rescore, self._folder, interval)

    def move_pointer(self) -> None:
        """Snapshot current probabilities, publish the latest version and rescore all patients.

        Idempotent: an interrupted cutover is resumed, and a completed one is not repeated.
        """
        marker_path = f"{self._folder}/move/done"
        with self._writing:
            if not files.exists(self._spark, marker_path):
                self._publish_newest()
                files.write_text(
                    self._spark, marker_path, self._catalog().resolve(self._model_name)
                )
            self._scores.follow_pointer()

    def read(self) -> DataFrame:
        """Return the post-cutover results with each patient's maximum pre-cutover probability."""
        return (
            self._scores.read()
            .drop("rescored")
            .join(self._before.read(), PATIENT, "left")
        )

    def _catalog(self) -> Catalog:
        return replace(self._models(), pointers=self._pointers.read())

    def _rescore(self, observations_df: DataFrame, batch_name: str) -> None:
        with self._writing:
            self._scores.rescore(observations_df, batch_name)

    def _publish_newest(self) -> None:
        catalog = self._catalog()
        is_target_model = F.col("model_name") == self._model_name
        current_model_id = catalog.resolve(self._model_name)
        latest_model_id = (
            catalog.pointers_to_newest().where(is_target_model).first().latest_model_id
        )
        if latest_model_id != current_model_id or not self._before.exists():
            max_probability = F.max("probability").alias("previous_probability")
            self._before.replace(
                self._scores.read().groupBy(PATIENT).agg(max_probability)
            )
        model_id_expr = F.when(is_target_model, latest_model_id).otherwise(
            F.col("latest_model_id")
        )
        self._pointers.replace(
            materialize(catalog.pointers.withColumn("latest_model_id", model_id_expr))
        )
