"""Tests for incremental and streaming jobs under interruptions, reruns and out-of-order input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import sample_data
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    assert_scores_match_feature_rows,
    compute_holdout_auc,
    stop_before_completing,
)
from vitalspark.errors import ModelNotFoundError
from vitalspark.jobs.ingest import BucketMirror
from vitalspark.models.catalog import Catalog
from vitalspark.models.registry import Registry, Version
from vitalspark.operators.feed import deduplicate_feed
from vitalspark.operators.patients import summarize
from vitalspark.plans import incremental, incremental_sql, streams, streams_sql
from vitalspark.plans import shared_sql as shared
from vitalspark.runtime import create_local_dataframe
from vitalspark.schema import SCORING_COLUMNS
from vitalspark.sources.inputs import DataFolder
from vitalspark.sources.stored_table import StoredTable
from vitalspark.streaming import feed
from vitalspark.streaming.retraining import retrain_on_append, retrain_on_upload
from vitalspark.streaming.runner import replay, start_foreach_batch

TRAINING_WITH_FEED_SQL = shared.union_with_feed("train_observations", "training")
UPLOADED_TRAINING_SQL = (
    f"(FROM {shared.LATEST_UPLOAD_ROWS} WHERE bucket_name = 'training')"
)


@pytest.fixture
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


def replay_table(data, table, tmp_path, batches=3):
    return replay(data.spark, data.path(table), str(tmp_path / "replay"), batches)


def stop_and_resume(run, table):
    """Interrupt a stream during its second write to a table, then restart it and let it finish."""
    with stop_before_completing(table, 2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run()
    return run()


@pytest.mark.parametrize(
    "query, table, occurrence",
    [
        (incremental.upload_replace_merge, "output", 2),
        (incremental.incremental_statistics_merge, "output", 3),
        (incremental.incremental_feature_refresh, "features", 2),
        (incremental.incremental_rescore_upsert, "details", 2),
        (incremental.incremental_rescore_upsert, "READMISSION_ANALYSIS", 1),
        (incremental.outcome_merge, "output", 1),
    ],
)
def test_interrupted_merge_reruns_idempotently(
    spark, awkward_dir, tmp_path, query, table, occurrence
):
    output = str(tmp_path / "output")
    sql = getattr(incremental_sql, query.__name__.upper())
    with stop_before_completing(table, occurrence), pytest.raises(Stopped):
        query(spark, awkward_dir, output)
    for _ in range(2):
        assert_matches_sql(query(spark, awkward_dir, output), sql, awkward_dir)


def create_incremental_source(tmp_path, table):
    """Return a data folder with two files for ``table`` and a callback that appends the third."""
    tables = sample_data.generate_edge_case_tables()
    (tmp_path / "data" / f"{table}.parquet").mkdir(parents=True)

    def write_table(name, rows, part_suffix=""):
        fields = sample_data.TABLE_FIELDS[name]
        records = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        pq.write_table(records, tmp_path / "data" / f"{name}.parquet{part_suffix}")

    rows = tables.pop(table)
    for name, table_rows in tables.items():
        write_table(name, table_rows)
    write_table(table, rows[0::3], "/first.parquet")
    write_table(table, rows[1::3], "/second.parquet")
    return str(tmp_path / "data"), lambda: write_table(
        table, rows[2::3] + rows[:9], "/third.parquet"
    )


@pytest.mark.parametrize(
    "query, table, stop_at",
    [
        (incremental.incremental_statistics_merge, "observation_feed", None),
        (incremental.incremental_statistics_merge, "observation_feed", "statistics"),
        (incremental.incremental_feature_refresh, "observation_feed", "features"),
        (incremental.incremental_rescore_upsert, "observation_feed", None),
        (streams.stream_append_training_rows, "observation_feed", None),
        (streams.stream_patient_statistics, "observation_feed", "statistics"),
        (streams.stream_daily_code_monitor, "observation_feed", None),
        (streams.stream_patient_scoring, "observation_feed", None),
        (streams.stream_upload_ingest, "upload_events", None),
        (streams.stream_outcome_monitor, "outcome_reports", "judged_patients"),
    ],
)
def test_rerun_processes_new_files(spark, tmp_path, query, table, stop_at):
    (data_dir, append_file), output = create_incremental_source(tmp_path, table), str(
        tmp_path / "output"
    )
    if stop_at:
        with stop_before_completing(stop_at, 2), pytest.raises(
            (Stopped, StreamingQueryException)
        ):
            query(spark, data_dir, output)
    else:
        query(spark, data_dir, output)
    append_file()
    sql = (vars(incremental_sql) | vars(streams_sql))[query.__name__.upper()]
    assert_matches_sql(query(spark, data_dir, output), sql, data_dir)


@pytest.mark.parametrize(
    "query, table, rows",
    [
        (streams.stream_retrain_on_append, "observation_feed", TRAINING_WITH_FEED_SQL),
        (streams.stream_retrain_on_upload, "upload_events", UPLOADED_TRAINING_SQL),
    ],
    ids=["append", "upload"],
)
def test_rerun_retrains_on_new_files(spark, tmp_path, query, table, rows):
    (data_dir, append_file), output = create_incremental_source(tmp_path, table), str(
        tmp_path / "output"
    )
    query(spark, data_dir, output)
    append_file()
    assert_scores_match_feature_rows(query(spark, data_dir, output), rows, data_dir)


def test_running_stream_rescores_all_patients_on_model_publish(spark, data, tmp_path):
    feed_df = data.read("observation_feed")
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    registry = Registry.copy_of(Catalog.in_folder(data), output_dir)
    feed_df.write.parquet(input_dir)
    stream = spark.readStream.schema(feed_df.schema).parquet(input_dir)
    job = feed.rescore_patients(
        stream, lambda: registry.catalog().published(), output_dir, "1 second"
    )
    try:
        job.query.processAllAvailable()
        assert {row.model_id for row in job.read().collect()} == {"m.live"}
        registry.publish(Version(model_id="m.old"))
        feed_df.limit(1).write.parquet(input_dir, mode="append")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    patients = summarize(
        deduplicate_feed(feed_df, "inference", SCORING_COLUMNS), labelled=False
    )
    assert_same_rows(job.read(), registry.catalog().load("m.old").predict(patients))


def test_interrupted_rollout_resumes_and_requires_model_pointer(spark, tmp_path):
    (data_dir, append_file), output = create_incremental_source(
        tmp_path, "observation_feed"
    ), str(tmp_path / "output")
    with stop_before_completing("MODELS_INFO", 2), pytest.raises(Stopped):
        streams.stream_model_rollout(spark, data_dir, output)
    append_file()
    with stop_before_completing("move"), pytest.raises(Stopped):
        streams.stream_model_rollout(spark, data_dir, output)
    result = streams.stream_model_rollout(spark, data_dir, output)
    assert_matches_sql(result, streams_sql.STREAM_MODEL_ROLLOUT, data_dir)

    pointer_table = StoredTable(spark, f"{output}/MODELS_INFO")
    results_table = StoredTable(spark, f"{output}/READMISSION_ANALYSIS")
    assert_same_rows(
        pointer_table.read(),
        [("readmission", "m.twin"), ("Readmission", "m.tie.b"), ("Gone", "m.missing")],
    )
    folders_before = results_table.live_folders()
    pointer_table.replace(pointer_table.read().limit(0))
    with pytest.raises(ModelNotFoundError):
        streams.stream_model_rollout(spark, data_dir, output)
    assert results_table.live_folders() == folders_before


def test_stale_and_duplicate_upload_events_are_ignored(spark, data, tmp_path):
    events_df = data.read("upload_events")
    lines_df = data.read("upload_lines")
    mirror = BucketMirror(spark, str(tmp_path))
    assert mirror.apply(events_df.where(F.year("event_time") == 2025), lines_df)
    mirror.apply(events_df, lines_df)
    assert not mirror.apply(events_df, lines_df)
    assert_matches_sql(mirror.rows(), incremental_sql.UPLOAD_REPLACE_MERGE, data.root)


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (
            feed.append_training_rows,
            "training_rows",
            streams_sql.STREAM_APPEND_TRAINING_ROWS,
        ),
        (feed.track_statistics, "statistics", streams_sql.STREAM_PATIENT_STATISTICS),
        (feed.monitor_codes, "daily_codes", streams_sql.STREAM_DAILY_CODE_MONITOR),
    ],
    ids=["rows", "statistics", "codes"],
)
def test_feed_streams_resume_after_interruption(spark, data, tmp_path, job, table, sql):
    stream = replay_table(data, "observation_feed", tmp_path, batches=4)
    result = stop_and_resume(lambda: job(stream, str(tmp_path)).result(), table)
    assert_matches_sql(result, sql, data.root)


def test_feed_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    feed_id = F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(0).alias("feed_id")
    spark.range(0, 90_000, numPartitions=3).select(feed_id).write.parquet(
        str(tmp_path / "feed")
    )
    stream = spark.readStream.schema("feed_id bigint").parquet(str(tmp_path / "feed"))
    table = StoredTable(spark, str(tmp_path / "table"))
    query = start_foreach_batch(
        deduplicate_feed(stream, None, ["feed_id"]), table.add, str(tmp_path)
    )
    query.awaitTermination()
    assert table.read().count() == 900
    (state,) = query.lastProgress.stateOperators
    assert state.customMetrics["numDroppedDuplicateRows"] < 20


def test_deduplication_state_is_read_once_per_id_and_survives_restart(spark, tmp_path):
    input_dir = str(tmp_path / "feed")
    table = StoredTable(spark, str(tmp_path / "table"))
    for ids in ([1, 2, None], [None, 2, 3, 4]):
        create_local_dataframe(spark, zip(ids), "feed_id bigint").write.parquet(
            input_dir, mode="append"
        )
        stream = spark.readStream.schema("feed_id bigint").parquet(input_dir)
        query = start_foreach_batch(
            deduplicate_feed(stream, None, ["feed_id"]), table.add, str(tmp_path)
        )
        query.awaitTermination()
        (state,) = query.lastProgress.stateOperators
        assert state.customMetrics["rocksdbGetCount"] == len(ids)
    assert_same_rows(table.read(), zip([1, 2, 3, 4, None]))


def test_stateful_stream_writes_one_file_per_small_batch(spark, tmp_path):
    spark.range(0, 1000, 1, 1).write.parquet(f"{tmp_path}/rows")
    stream = replay(
        spark, f"{tmp_path}/rows", f"{tmp_path}/copy", batches=2
    ).dropDuplicates()
    table = StoredTable(spark, f"{tmp_path}/counts", key=["id"])

    def write_batch(batch_df, batch_id):
        table.add(batch_df.groupBy("id").count().hint("rebalance"), batch_id)

    start_foreach_batch(stream, write_batch, str(tmp_path)).awaitTermination()
    assert table.read().count() == 1000
    assert len(list(tmp_path.glob("counts/_versions/*/part-*"))) == 2


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, data, tmp_path):
    feed_df = data.read("observation_feed")
    input_dir = str(tmp_path / "inbox")
    feed_df.where("feed_id % 2 = 0").write.parquet(input_dir)
    stream = spark.readStream.schema(feed_df.schema).parquet(input_dir)
    job = feed.append_training_rows(
        stream, str(tmp_path / "output"), interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert {row.feed_id % 2 for row in job.read().collect()} == {0}
        feed_df.write.parquet(input_dir, mode="append")
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert_matches_sql(job.read(), streams_sql.STREAM_APPEND_TRAINING_ROWS, data.root)


@pytest.mark.parametrize(
    "query, table",
    [
        (streams.stream_patient_scoring, "READMISSION_ANALYSIS"),
        (streams.stream_upload_ingest, "uploads"),
        (streams.stream_outcome_monitor, "weekly_accuracy"),
    ],
)
def test_interrupted_query_resumes_from_output_folder(
    spark, awkward_dir, tmp_path, query, table
):
    result = stop_and_resume(lambda: query(spark, awkward_dir, str(tmp_path)), table)
    assert_matches_sql(
        result, getattr(streams_sql, query.__name__.upper()), awkward_dir
    )


def test_retrain_on_append_registers_one_model_per_batch(spark, data, tmp_path):
    stream = replay_table(data, "observation_feed", tmp_path, batches=2)
    output_dir = str(tmp_path)
    registry = Registry(spark, output_dir)
    scores = stop_and_resume(
        lambda: retrain_on_append(
            stream, data.training(), registry, output_dir
        ).result(),
        "MODELS_INFO",
    )
    assert_scores_match_feature_rows(scores, TRAINING_WITH_FEED_SQL, data.root)
    _, latest_version = registry.catalog().versions.orderBy("created_at").collect()
    assert registry.catalog().resolve() == latest_version.model_id


def test_only_training_bucket_changes_trigger_retraining(spark, data, tmp_path):
    events_df = data.read("upload_events")
    lines_df = data.read("upload_lines")
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    registry = Registry(spark, output_dir)

    def process_events(condition):
        events_df.where(condition).write.parquet(input_dir, mode="append")
        stream = spark.readStream.schema(events_df.schema).parquet(input_dir)
        return retrain_on_upload(
            stream, lambda: lines_df, registry, output_dir
        ).result()

    assert process_events("bucket_name != 'training'").count() == 0
    assert registry.catalog().versions.count() == 0
    with stop_before_completing("MODEL_CATALOG"), pytest.raises(
        StreamingQueryException
    ):
        process_events("true")
    assert_scores_match_feature_rows(
        process_events("upload_id % 2 = 0"), UPLOADED_TRAINING_SQL, data.root
    )
    assert registry.catalog().versions.count() == 1


def test_empty_feed_still_trains_once(spark, data, tmp_path):
    (tmp_path / "inbox").mkdir()
    schema = data.read("observation_feed").schema
    output_dir = str(tmp_path / "output")
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox"))
    registry = Registry(spark, output_dir)
    for _ in range(2):
        scores = retrain_on_append(
            stream, data.training(), registry, output_dir
        ).result()
    assert_scores_match_feature_rows(scores, "train_observations", data.root)
    assert registry.catalog().versions.count() == 1


def test_final_streaming_model_exceeds_holdout_auc_threshold(spark, medium_dir):
    assert (
        compute_holdout_auc(streams.stream_retrain_on_append(spark, medium_dir)) > 0.7
    )


@pytest.mark.parametrize(
    "query", [streams.stream_retrain_on_append, streams.stream_retrain_on_upload]
)
def test_retraining_without_patients_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
