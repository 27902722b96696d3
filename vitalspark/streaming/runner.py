"""Start streaming queries and replay stored tables as streams."""

import math
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitalspark.operators.joins import broadcast_if_small
from vitalspark.runtime import is_local, materialize
from vitalspark.sources import files

BATCH_PREFIX = "stream-"
_SOURCE_FILE_COLUMN = "replayed_file"
_AQE_CONFIG_KEY = "spark.sql.adaptive.enabled"

# State grows with the input, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a key lookup before each write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query with a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    on_end: Callable[[], None] | None = None

    def result(self) -> DataFrame:
        """Wait for the query to terminate, raising its error if it failed, and read the table."""
        self.query.awaitTermination()
        if self.on_end:
            self.on_end()
        return self.read()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, str], object],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``batch_handler(batch_df, batch_name)`` with each micro-batch's new or updated rows.

    The checkpoint is stored under ``folder``, which must be unique to this stream. On restart, an
    incomplete batch is retried with the same rows and name, so a ``StoredTable`` writes it exactly
    once. With a trigger ``interval`` such as '1 minute', the query runs until stopped; otherwise it
    processes the available input and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful operators must run exactly once, even if the handler rereads or skips the batch.
        materialized_df = materialize(batch_df)
        batch_conf = batch_df.sparkSession.conf
        # Stateful operators disable AQE, so the handler would write a small file per partition.
        stream_aqe_setting = batch_conf.get(_AQE_CONFIG_KEY)
        batch_conf.set(_AQE_CONFIG_KEY, stream.sparkSession.conf.get(_AQE_CONFIG_KEY))
        try:
            batch_handler(materialized_df, f"{BATCH_PREFIX}{batch_id}")
        finally:
            batch_conf.set(_AQE_CONFIG_KEY, stream_aqe_setting)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # Every shuffle partition opens a state store, and Spark never coalesces small ones.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _STREAM_START_LOCK, _apply_default_config(spark, defaults):
        return writer.start(checkpointLocation=f"{folder}/progress")


def replay(
    spark: SparkSession,
    source_path: str,
    staging_path: str,
    batches: int = 3,
    period_filter: str | None = None,
) -> DataFrame:
    """Replay a Parquet table as a stream of about ``batches`` micro-batches, for backfills.

    A micro-batch reads whole files regardless of size, so each call splits files added or modified
    since the last call into smaller ones under ``staging_path``, and the stream reads those. To
    stream a directory in place, use ``spark.readStream`` as the job's input instead.

    ``period_filter`` is a SQL predicate that selects the rows to replay. Calling again with the
    next period's filter appends its rows to the same stream, even while it is running.
    """
    source_df = spark.read.parquet(source_path)
    ready_path = f"{staging_path}/ready"
    staged_paths = [
        f"{ready_path}/{name}"
        for name in files.list_matching_names(spark, ready_path, "[0-9]*")
    ]
    metadata = F.col("_metadata")
    modified_at = F.unix_micros(metadata.file_modification_time)
    source_key = F.concat_ws(
        " ", metadata.file_path, metadata.file_size, modified_at, F.lit(period_filter)
    )
    filtered_df = source_df.select("*", source_key.alias(_SOURCE_FILE_COLUMN)).where(
        period_filter or "true"
    )
    new_files_df = filtered_df.select(_SOURCE_FILE_COLUMN).distinct()
    if staged_paths:
        manifest_df = spark.read.parquet(
            *(f"{path}/_sources/list" for path in staged_paths)
        )
        new_files_df = new_files_df.subtract(manifest_df)
    new_files_df = materialize(new_files_df)
    if not (staged_paths and new_files_df.isEmpty()):
        new_rows_df = filtered_df.join(
            broadcast_if_small(new_files_df), _SOURCE_FILE_COLUMN, "left_semi"
        ).drop(_SOURCE_FILE_COLUMN)
        # Commit the data and its source manifest atomically, so no rows are lost or duplicated.
        temp_path = f"{staging_path}/drafts/{uuid.uuid4().hex}"
        new_rows_df.write.option(
            "maxRecordsPerFile", math.ceil(new_rows_df.count() / batches)
        ).parquet(temp_path)
        new_files_df.write.parquet(f"{temp_path}/_sources/list")
        staged_paths.insert(0, f"{ready_path}/{len(staged_paths):010d}")
        files.rename(spark, temp_path, staged_paths[0])
    latest_file_count = sum(
        1 for _ in files.list_matching_names(spark, staged_paths[0], "part-*")
    )
    reader = spark.readStream.option(
        "maxFilesPerTrigger", math.ceil(latest_file_count / batches)
    )
    return reader.schema(source_df.schema).parquet(ready_path, recursiveFileLookup=True)


@contextmanager
def _apply_default_config(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
