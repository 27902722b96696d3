"""Entry points that run each streaming job to completion over a replayed input table.

Passing the ``output`` directory of a stopped run resumes the query from its checkpoint.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vitalspark.models.catalog import Catalog
from vitalspark.models.registry import Registry
from vitalspark.runtime import make_scratch_path
from vitalspark.sources.inputs import DataFolder
from vitalspark.sources.stored_table import StoredTable
from vitalspark.streaming import feed
from vitalspark.streaming.outcomes import monitor_outcomes
from vitalspark.streaming.retraining import retrain_on_append, retrain_on_upload
from vitalspark.streaming.rollout import Rollout
from vitalspark.streaming.runner import replay
from vitalspark.streaming.uploads import mirror_buckets

ROLLOUT_TIME = datetime(2025, 3, 1)


def _replay_table(
    data: DataFolder, table_name: str, output: str | None
) -> tuple[DataFrame, str]:
    output = output or make_scratch_path(data.spark, "stream")
    return replay(data.spark, data.path(table_name), f"{output}/replay"), output


def stream_append_training_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each incoming training row exactly once and return the resulting table."""
    feed_stream, output = _replay_table(
        DataFolder(spark, data_dir), "observation_feed", output
    )
    return feed.append_training_rows(feed_stream, output).result()


def stream_patient_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update statistics per patient and code as measurements arrive."""
    feed_stream, output = _replay_table(
        DataFolder(spark, data_dir), "observation_feed", output
    )
    return feed.track_statistics(feed_stream, output).result()


def stream_daily_code_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the feed's total, usable and late row counts and mean value per day and code."""
    feed_stream, output = _replay_table(
        DataFolder(spark, data_dir), "observation_feed", output
    )
    return feed.monitor_codes(feed_stream, output).result()


def stream_patient_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rescore patients as new measurements arrive and return the results table."""
    data = DataFolder(spark, data_dir)
    feed_stream, output = _replay_table(data, "observation_feed", output)
    job = feed.rescore_patients(
        feed_stream, lambda: Catalog.in_folder(data).published(), output
    )
    return job.result()


def stream_model_rollout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rollout_time: datetime = ROLLOUT_TIME,
) -> DataFrame:
    """Score the extract and feed in one query, switching to the latest model version mid-stream.

    The model pointer is updated, in a copy of the pointer table, after the rows loaded before
    ``rollout_time`` are scored. ``previous_probability`` is each patient's maximum probability at
    cutover, or null if they had not been scored yet.
    """
    data, output = DataFolder(spark, data_dir), output or make_scratch_path(
        spark, "stream"
    )
    pointer_table = StoredTable(spark, f"{output}/MODELS_INFO")
    if not pointer_table.exists():
        catalog = Catalog.in_folder(data)
        # Validate the pointer before copying it: fixing the source later would not repair the copy.
        catalog.published()
        pointer_table.replace(catalog.pointers)

    def replay_feed(predicate: str) -> DataFrame:
        return replay(
            spark, data.path("observation_feed"), f"{output}/replay", 2, predicate
        )

    before_rollout = f"loaded_at < TIMESTAMP_NTZ '{rollout_time.isoformat()}'"
    rollout = Rollout(spark, lambda: Catalog.in_folder(data), pointer_table, output)
    query = rollout.start(
        data.inference(), replay_feed(before_rollout), "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        rollout.move_pointer()
        replay_feed(f"({before_rollout}) IS NOT TRUE")
        # The first wait may return on a directory listing that began before the new files landed.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    return rollout.read()


def stream_upload_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest CSV extracts as upload events arrive and summarize the stored data per object."""
    data = DataFolder(spark, data_dir)
    event_stream, output = _replay_table(data, "upload_events", output)
    return mirror_buckets(
        event_stream, lambda: data.read("upload_lines"), output
    ).result()


def stream_outcome_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the published model's weekly confusion matrix as reports and corrections arrive."""
    data = DataFolder(spark, data_dir)
    risks = Catalog.in_folder(data).published().risks(data.inference())
    report_stream, output = _replay_table(data, "outcome_reports", output)
    return monitor_outcomes(report_stream, risks, output).result()


def stream_retrain_on_upload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain whenever the training bucket changes, and score its rows with the latest model."""
    data = DataFolder(spark, data_dir)
    event_stream, output = _replay_table(data, "upload_events", output)
    registry = Registry(spark, output)
    return retrain_on_upload(
        event_stream, lambda: data.read("upload_lines"), registry, output
    ).result()


def stream_retrain_on_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain whenever new training rows arrive, and score all rows with the latest model."""
    data = DataFolder(spark, data_dir)
    feed_stream, output = _replay_table(data, "observation_feed", output)
    return retrain_on_append(
        feed_stream, data.training(), Registry(spark, output), output
    ).result()
