"""Incremental table updates from new uploads, feed batches and outcome reports.

Rerunning with the same ``output`` processes the data that has arrived since the previous run. The
initial extract is read only on the first run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.values import timestamp_ntz_literal
from vitalspark.jobs.incremental import (
    FeatureStore,
    ScoreStore,
    StatisticsStore,
    process_new_batches,
)
from vitalspark.jobs.ingest import BucketMirror
from vitalspark.models.catalog import Catalog
from vitalspark.operators.features import explode_features, pack_features
from vitalspark.operators.feed import deduplicate_feed
from vitalspark.operators.outcomes import ADDED, RELABELLED, apply_outcome_labels
from vitalspark.operators.statistics import PATIENT_CODE_KEY
from vitalspark.runtime import make_scratch_path
from vitalspark.schema import LABEL, PATIENT, SCORING_COLUMNS, TRAINING_COLUMNS, VALUE
from vitalspark.sources.inputs import INFERENCE, TRAINING, DataFolder
from vitalspark.sources.stored_table import StoredTable


def upload_replace_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_run: datetime = datetime(2025, 2, 1),
) -> DataFrame:
    """Mirror the buckets in two runs: upload events before ``second_run``, then the rest."""
    data = DataFolder(spark, data_dir)
    events = data.read("upload_events")
    lines = data.read("upload_lines")
    mirror = BucketMirror(spark, output or make_scratch_path(spark, "uploads"))
    before_cutoff = F.col("event_time") < timestamp_ntz_literal(second_run)
    mirror.apply(events.where(before_cutoff), lines)
    mirror.apply(events.where(~before_cutoff), lines)
    return mirror.rows()


def incremental_statistics_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_batch: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Store the extract's statistics, then merge the training feed into them in two batches."""
    data = DataFolder(spark, data_dir)
    output = output or make_scratch_path(spark, "statistics")
    store = StatisticsStore(spark, f"{output}/statistics")
    store.merge(data.training(), "extract")
    feed = data.read("observation_feed")
    before_cutoff = F.col("loaded_at") < timestamp_ntz_literal(second_batch)
    for batch_filter in (before_cutoff, ~before_cutoff):
        deduplicated_feed = deduplicate_feed(
            feed.where(batch_filter), TRAINING, ["feed_id", *PATIENT_CODE_KEY, VALUE]
        )
        process_new_batches(deduplicated_feed, output, store.merge)
    return store.read()


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the wide feature table, refresh it from the training feed, and return it unpivoted."""
    data = DataFolder(spark, data_dir)
    output = output or make_scratch_path(spark, "features")
    store = FeatureStore(spark, output)
    store.refresh(data.training(), "extract")
    deduplicated_feed = deduplicate_feed(
        data.read("observation_feed"), TRAINING, ["feed_id", *TRAINING_COLUMNS]
    )
    process_new_batches(deduplicated_feed, output, store.refresh)
    return explode_features(pack_features(store.read())).drop("feature_no")


def incremental_rescore_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the inference extract's scores, then rescore only the patients in the feed."""
    data = DataFolder(spark, data_dir)
    output = output or make_scratch_path(spark, "scores")
    store = ScoreStore(spark, output, Catalog.in_folder(data).published)
    store.rescore(data.inference(), "extract")
    deduplicated_feed = deduplicate_feed(
        data.read("observation_feed"), INFERENCE, ["feed_id", *SCORING_COLUMNS]
    )
    process_new_batches(deduplicated_feed, output, store.rescore)
    return store.read()


def outcome_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the training history with reported outcomes merged in, and count the changes."""
    data = DataFolder(spark, data_dir)
    history = StoredTable(spark, output or make_scratch_path(spark, "history"))
    history.replace(
        apply_outcome_labels(
            data.training(), data.inference(), data.read("outcome_reports")
        )
    )
    return (
        history.read()
        .groupBy(PATIENT, LABEL)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("label_origin") == RELABELLED).alias("relabelled_rows"),
            F.count_if(F.col("label_origin") == ADDED).alias("added_rows"),
        )
    )
