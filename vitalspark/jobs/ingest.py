"""Ingestion of uploaded CSV extracts into typed tables."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.operators.uploads import (
    HEADER_LINE,
    OBJECT_KEY,
    OK,
    get_latest_uploads,
    parse_uploads,
)
from vitalspark.runtime import materialize
from vitalspark.schema import REQUIRED_TYPES, PATIENT, TRAINING_COLUMNS, VALUE
from vitalspark.sources.stored_table import StoredTable

_MIRROR_SCHEMA = ", ".join(
    [
        "bucket_name string, object_name string, event_time timestamp_ntz",
        "upload_id bigint, line_no bigint",
        *(f"{name} {data_type}" for name, data_type in REQUIRED_TYPES.items()),
    ]
)


@dataclass(frozen=True)
class IngestResult:
    """Ingested records, partitioned by status so each view reads only its own partitions."""

    records: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The successfully parsed, typed observations."""
        return self.records.where(F.col("status") == OK).select(*TRAINING_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """The lines that failed to parse, with the rejection reason in ``status``."""
        rejected_df = self.records.where(F.col("status") != OK)
        return rejected_df.select("upload_id", "line_no", "line_text", "status")


def ingest(
    lines: DataFrame, path: str, uploads: DataFrame | None = None
) -> IngestResult:
    """Parse all files, or only those in ``uploads``, and overwrite the accepted and rejected rows.

    Both are written in a single pass, so they always come from the same run.
    """
    records = parse_uploads(lines, uploads).select(
        "upload_id",
        "line_no",
        *TRAINING_COLUMNS,
        F.when(F.col("status") != OK, F.col("line_text")).alias("line_text"),
        "status",
    )
    table = StoredTable(lines.sparkSession, path)
    table.replace(records, partition_by=["status"])
    return IngestResult(table.read())


def ingest_bucket(
    events: DataFrame, lines: DataFrame, bucket: str, path: str
) -> IngestResult:
    """Ingest the latest upload of each object in a bucket."""
    return ingest(lines, path, get_latest_uploads(events, bucket).select("upload_id"))


class BucketMirror:
    """A stored table of the accepted rows from each object's latest upload.

    Each object also has a header row that acts as an upload marker. This lets an empty upload
    replace earlier rows, and updates the current upload in the same write as its data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, OBJECT_KEY, _MIRROR_SCHEMA)

    def apply(
        self, events: DataFrame, lines: DataFrame, batch_id: str | None = None
    ) -> bool:
        """Parse and load only the uploads that are newer than the stored ones.

        Returns whether the batch changed the table, in this or an earlier attempt.
        """
        batch_id = batch_id or uuid.uuid4().hex
        stored_df = self.uploads()
        latest_df = get_latest_uploads(
            stored_df.unionByName(events.select(*stored_df.columns))
        )
        new_uploads = materialize(latest_df.join(stored_df, "upload_id", "left_anti"))
        if not new_uploads.isEmpty():
            accepted_df = parse_uploads(lines, new_uploads).where(F.col("status") == OK)
            records = accepted_df.drop("status", "line_text")
            headers = new_uploads.withColumn("line_no", F.lit(HEADER_LINE))
            self._table.add(
                records.unionByName(headers, allowMissingColumns=True), batch_id
            )
        return self._table.holds(batch_id)

    def exists(self) -> bool:
        """Return whether any upload has been loaded."""
        return self._table.exists()

    def uploads(self) -> DataFrame:
        """Return the current upload of each object."""
        headers = self._table.read().where(F.col("line_no") == HEADER_LINE)
        return headers.select(*OBJECT_KEY, "event_time", "upload_id")

    def rows(self) -> DataFrame:
        """Return the typed rows with their source object, upload ID and line number."""
        records = self._table.read().where(F.col("line_no") != HEADER_LINE)
        return records.select(*OBJECT_KEY, "upload_id", "line_no", *TRAINING_COLUMNS)

    def contents(self) -> DataFrame:
        """Return the row count, patient count and maximum value of each object's current upload."""
        return (
            self._table.read()
            .groupBy(*OBJECT_KEY, "upload_id")
            .agg(
                F.count_if(F.col("line_no") != HEADER_LINE).alias("row_count"),
                F.count_distinct(PATIENT).alias("patients"),
                F.max(VALUE).alias("max_value"),
            )
        )
