"""Version resolution and record parsing for uploaded CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions import csv_fields
from vitalspark.operators.joins import join_lookup
from vitalspark.schema import REQUIRED_TYPES, SCORING_COLUMNS

OBJECT_KEY = ["bucket_name", "object_name"]
HEADER_LINE = 0
MAX_PUSHDOWN_UPLOADS = 100
_LINES_PER_CHUNK = 10_000

OK = "ok"
BAD_HEADER = "bad_header"
BAD_RECORD = "bad_record"
BAD_NUMBER = "bad_number"
STATUSES = (OK, BAD_HEADER, BAD_RECORD, BAD_NUMBER)


def get_latest_uploads(
    upload_events: DataFrame, bucket: str | None = None
) -> DataFrame:
    """Return each object's latest upload by event time, then id, optionally filtered by bucket."""
    if bucket is not None:
        upload_events = upload_events.where(F.col("bucket_name") == bucket)
    latest = F.max(F.struct("event_time", "upload_id")).alias("latest")
    return (
        upload_events.groupBy(*OBJECT_KEY).agg(latest).select(*OBJECT_KEY, "latest.*")
    )


def parse_uploads(lines: DataFrame, uploads: DataFrame | None = None) -> DataFrame:
    """Add a ``status`` and the six typed columns to every non-empty record.

    Each record is joined to its file's header, so files may differ in layout and a large file is
    still parsed in parallel. Short records are padded with nulls, and all typed columns are null
    for rejected records. If ``uploads`` is given (one row per ``upload_id``), only those files are
    parsed and its columns are included in the output.
    """
    if uploads is None:
        return _parse_records(
            join_lookup(
                _filter_data_lines(lines),
                _parse_header_layouts(lines),
                "upload_id",
                "left",
            )
        )
    lines = _push_down_upload_filter(lines, uploads)
    layouts = uploads.join(_parse_header_layouts(lines), "upload_id", "left")
    records = join_lookup(_filter_data_lines(lines), layouts, "upload_id")
    # The selected files may span few input splits, and parsing costs far more than a shuffle.
    return _parse_records(
        records.repartition("upload_id", F.floor(F.col("line_no") / _LINES_PER_CHUNK))
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") != HEADER_LINE) & (F.col("line_text") != ""))


def _parse_records(records: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in records.columns if name != "layout"]

    raw_fields = {f"{name}_text": _extract_field_text(name) for name in REQUIRED_TYPES}
    normalized_fields = {
        name: csv_fields.null_if_missing(F.col(name)) for name in raw_fields
    }
    typed_fields = {
        name: csv_fields.parse_as(F.col(f"{name}_text"), data_type)
        for name, data_type in REQUIRED_TYPES.items()
    }
    validated_fields = [
        F.when(F.col("status") == OK, F.col(name)).alias(name)
        for name in REQUIRED_TYPES
    ]
    # Emit the result through a generator to block predicate pushdown. A downstream filter pushed
    # into the parsing expressions would re-split the record for every field.
    parsed = F.inline(F.array(F.struct("status", *validated_fields)))
    return (
        records.withColumn("fields", csv_fields.split_fields(F.col("line_text")))
        .withColumns(raw_fields)
        .withColumns(normalized_fields)
        .withColumns(typed_fields)
        .withColumn("status", _build_status_column())
        .select(*passthrough_cols, parsed)
    )


def _push_down_upload_filter(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Prune the scan with an IN filter for small upload sets. Larger sets rely on the join."""
    upload_rows = uploads.select("upload_id").take(MAX_PUSHDOWN_UPLOADS + 1)
    if len(upload_rows) > MAX_PUSHDOWN_UPLOADS:
        return lines
    return lines.where(F.col("upload_id").isin([row.upload_id for row in upload_rows]))


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each header's width and first position of each required column, or null if invalid."""
    positions = {
        name: F.array_position("names", name.upper()) for name in REQUIRED_TYPES
    }
    width = F.size("names").alias("width")
    layout = F.struct(
        width, *(position.alias(name) for name, position in positions.items())
    )
    has_scoring_cols = F.least(*(positions[name] for name in SCORING_COLUMNS)) > 0
    is_valid = (
        csv_fields.is_well_quoted(F.col("line_text"), F.col("fields"))
        & has_scoring_cols
    )
    return (
        lines.where(F.col("line_no") == HEADER_LINE)
        .withColumn("fields", csv_fields.split_fields(F.col("line_text")))
        .withColumn("names", F.transform("fields", csv_fields.unquote))
        .select("upload_id", F.when(is_valid, layout).alias("layout"))
    )


def _extract_field_text(name: str) -> Column:
    return csv_fields.unquote(F.get("fields", F.col(f"layout.{name}").cast("int") - 1))


def _build_status_column() -> Column:
    well_quoted = csv_fields.is_well_quoted(F.col("line_text"), F.col("fields"))
    parse_failures = [
        F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
        for name in REQUIRED_TYPES
    ]
    return (
        F.when(F.col("layout").isNull(), BAD_HEADER)
        .when(~well_quoted | (F.size("fields") > F.col("layout.width")), BAD_RECORD)
        .when(F.greatest(*parse_failures), BAD_NUMBER)
        .otherwise(OK)
    )
