"""Streaming tables derived from the observation feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.values import is_valid_observation
from vitalspark.jobs.incremental import ScoreStore
from vitalspark.models.catalog import StoredModel
from vitalspark.operators.feed import deduplicate_feed
from vitalspark.operators.statistics import PATIENT_CODE_KEY, compute_code_statistics
from vitalspark.schema import CODE, OBSERVATION_COLUMNS, SCORING_COLUMNS, VALUE
from vitalspark.sources.inputs import INFERENCE, TRAINING
from vitalspark.sources.stored_table import StoredTable
from vitalspark.streaming.runner import LiveTable, start_foreach_batch

LATE_AFTER_HOURS = 24


def append_training_rows(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Append each training row in the feed to a table exactly once."""
    table = StoredTable(feed.sparkSession, f"{folder}/training_rows")
    training_df = deduplicate_feed(
        feed, TRAINING, ["feed_id", "loaded_at", *OBSERVATION_COLUMNS]
    )
    return LiveTable(
        start_foreach_batch(training_df, table.add, folder, interval), table.read
    )


def track_statistics(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain statistics per dataset, patient and code, upserting only the changed rows."""
    key_columns = ["dataset_name", *PATIENT_CODE_KEY]
    table = StoredTable(feed.sparkSession, f"{folder}/statistics", key_columns)
    statistics_df = compute_code_statistics(
        deduplicate_feed(feed, None, [*key_columns, VALUE]), by=["dataset_name"]
    )
    return LiveTable(
        start_foreach_batch(statistics_df, table.add, folder, interval), table.read
    )


def monitor_codes(
    feed: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain total, valid and late row counts and the mean value per observation day and code."""
    key_columns = ["observed_day", CODE]
    table = StoredTable(feed.sparkSession, f"{folder}/daily_codes", key_columns)
    late_cutoff = F.col("observed_at") + F.make_dt_interval(
        hours=F.lit(LATE_AFTER_HOURS)
    )
    daily_metrics_df = (
        deduplicate_feed(
            feed, None, ["loaded_at", "observed_at", *PATIENT_CODE_KEY, VALUE]
        )
        .withColumn("observed_day", F.col("observed_at").cast("date"))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_valid_observation()).alias("usable_rows"),
            F.count_if(F.col("loaded_at") > late_cutoff).alias("late_rows"),
            F.avg(F.when(is_valid_observation(), F.col(VALUE))).alias("mean_value"),
        )
    )
    return LiveTable(
        start_foreach_batch(daily_metrics_df, table.add, folder, interval), table.read
    )


def rescore_patients(
    feed: DataFrame,
    get_published_model: Callable[[], StoredModel],
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Rescore the patients in each micro-batch on their full history and upsert the results.

    ``get_published_model`` is called for every batch, so a new model is used without a restart.
    To bootstrap from an extract, first pass it to a ``ScoreStore`` in the same folder.
    """
    score_store = ScoreStore(feed.sparkSession, folder, get_published_model)
    inference_df = deduplicate_feed(feed, INFERENCE, SCORING_COLUMNS)
    query = start_foreach_batch(inference_df, score_store.rescore, folder, interval)
    return LiveTable(
        query, lambda: score_store.read().drop("rescored"), score_store.follow_pointer
    )
