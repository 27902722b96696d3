"""Incremental updates of stored statistics, features and scores without rereading old observations.

Each step takes a batch ID and is idempotent: tables skip batches they have already committed. To
recover a partially applied batch, retry it before applying the next one.
A step writes only the affected patients, and a small batch reads only those patients' pages.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.jobs.scoring import RESULTS_TABLE
from vitalspark.models.catalog import StoredModel
from vitalspark.operators.features import (
    discover_features,
    build_feature_table,
    get_table_features,
)
from vitalspark.operators.joins import broadcast_if_small
from vitalspark.operators.patients import (
    PatientSummary,
    get_distinct_patients,
    summarize,
)
from vitalspark.operators.statistics import compute_code_statistics, merge_statistics
from vitalspark.runtime import run_concurrently, materialize
from vitalspark.schema import (
    LABEL,
    PATIENT,
    SCORING_COLUMNS,
    TRAINING_COLUMNS,
    require_columns,
)
from vitalspark.sources.stored_table import StoredTable


def process_new_batches(
    feed_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, str], object]
) -> None:
    """Call ``process_batch(df, batch_id)`` with the rows whose ``feed_id`` is not yet logged.

    Each batch goes to a write-ahead log under ``folder``. The last batch is replayed first in case
    it was interrupted, so newly arrived rows never change the contents of an existing batch.
    """
    batch_log = StoredTable(feed_df.sparkSession, f"{folder}/deliveries")
    batch_count = batch_log.batch_count()
    last_id, next_id = (
        f"deliveries {number}" for number in (batch_count, batch_count + 1)
    )
    if batch_count:
        process_batch(batch_log.read_batch(last_id), last_id)
        feed_df = feed_df.join(batch_log.read(), "feed_id", "left_anti")
    new_df = materialize(feed_df)
    if not new_df.isEmpty():
        batch_log.add(new_df, next_id)
        process_batch(new_df, next_id)


def get_affected_patients(observations: DataFrame) -> DataFrame:
    """Return a batch's distinct patients, materialized as lookups size, collect and join them."""
    return broadcast_if_small(materialize(get_distinct_patients(observations)))


class IncrementalAggregateTable(ABC):
    """Base class for per-patient aggregates of observations that are merged incrementally."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, key=[PATIENT])

    def merge(
        self,
        observations: DataFrame,
        batch_id: str,
        affected_patients: DataFrame | None = None,
    ) -> DataFrame:
        """Merge a batch and return all rows for the affected patients after the merge.

        Pass the result of ``get_affected_patients`` as ``affected_patients`` to reuse it across
        tables that merge the same batch.
        """
        aggregates = self._reduce(observations)
        if self.needs_history(batch_id):
            if affected_patients is None:
                affected_patients = get_affected_patients(observations)
            aggregates = self._combine(self._table.read(affected_patients), aggregates)
        self._table.add(aggregates, batch_id)
        return self._table.read_batch(batch_id)

    def needs_history(self, batch_id: str) -> bool:
        """Return whether the batch still needs to be merged with existing aggregates."""
        return self._table.exists() and not self._table.holds(batch_id)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _reduce(self, observations: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame: ...


class StatisticsStore(IncrementalAggregateTable):
    """Cumulative statistics per patient and code across all batches."""

    def _reduce(self, observations: DataFrame) -> DataFrame:
        return compute_code_statistics(observations)

    def _combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_statistics(existing_df, new_df)


class DetailStore(IncrementalAggregateTable):
    """Distinct ages, genders and labels per patient across all batches."""

    def _reduce(self, observations: DataFrame) -> DataFrame:
        return summarize(observations, labelled=LABEL in observations.columns).details

    def _combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return existing_df.unionByName(new_df).distinct()


class SummaryStore:
    """The cumulative ``PatientSummary`` across all batches."""

    def __init__(self, spark: SparkSession, folder: str, labelled: bool = True):
        self._columns = TRAINING_COLUMNS if labelled else SCORING_COLUMNS
        self._tables = (
            StatisticsStore(spark, f"{folder}/statistics"),
            DetailStore(spark, f"{folder}/details"),
        )

    def merge(self, observations: DataFrame, batch_id: str) -> PatientSummary:
        """Merge a batch of observations and return the full summary of the affected patients."""
        require_columns(observations, self._columns)
        df = observations.select(*self._columns)
        needs_history = any(table.needs_history(batch_id) for table in self._tables)
        affected_patients = get_affected_patients(df) if needs_history else None
        merges = [
            partial(table.merge, df, batch_id, affected_patients)
            for table in self._tables
        ]
        return PatientSummary(*run_concurrently(df.sparkSession, merges))

    def read(self) -> PatientSummary:
        return PatientSummary(*(table.read() for table in self._tables))


class FeatureStore:
    """The wide training feature table, updated incrementally."""

    def __init__(self, spark: SparkSession, folder: str):
        self._summary = SummaryStore(spark, folder)
        self._table = StoredTable(spark, f"{folder}/features", key=[PATIENT])

    def refresh(self, observations: DataFrame, batch_id: str) -> None:
        """Upsert the affected patients' rows, adding columns for new features."""
        summary = self._summary.merge(observations, batch_id)
        existing_features = (
            get_table_features(self._table.read()) if self._table.exists() else []
        )
        features = sorted({*existing_features, *discover_features(summary.statistics)})
        self._table.add(build_feature_table(summary, features), batch_id)

    def read(self) -> DataFrame:
        """Return the feature table, filling in 0 for features added after a row was written."""
        df = self._table.read()
        return df.fillna(0).to(df.schema)


class ScoreStore:
    """The results table, updated incrementally by rescoring only patients with new rows.

    ``get_model`` is called at every step to fetch the published model. All stored rows always come
    from one model: when it changes, all patients are rescored from the stored summary.
    """

    def __init__(
        self, spark: SparkSession, folder: str, get_model: Callable[[], StoredModel]
    ):
        self._published = get_model
        self._summary = SummaryStore(spark, folder, labelled=False)
        self._results = StoredTable(spark, f"{folder}/{RESULTS_TABLE}", key=[PATIENT])

    def rescore(self, observations: DataFrame, batch_id: str) -> None:
        """Score the affected patients on their full history and upsert their rows.

        ``rescored`` is false for rows from the first batch and true for all rows written later.
        """
        model = self._published()
        summary = self._summary.merge(observations, batch_id)
        self._switch_to(model)
        rescored = F.lit(self._results.exists())
        self._results.add(
            model.predict(summary).withColumn("rescored", rescored), batch_id
        )

    def follow_pointer(self) -> None:
        """Rescore all patients if the published model has changed since the last step."""
        self._switch_to(self._published())

    def read(self) -> DataFrame:
        return self._results.read()

    def _switch_to(self, model: StoredModel) -> None:
        stored_row = (
            self._results.exists() and self._results.read().select("model_id").first()
        )
        if stored_row and stored_row.model_id != model.model_id:
            predictions = model.predict(self._summary.read())
            self._results.replace(predictions.withColumn("rescored", F.lit(True)))
