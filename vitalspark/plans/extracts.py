"""Reading, copying and exporting extracts."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.functions.values import finite_value
from vitalspark.jobs.ingest import ingest
from vitalspark.operators.features import build_feature_rows
from vitalspark.operators.ordering import preview
from vitalspark.operators.patients import get_distinct_patients, summarize
from vitalspark.runtime import make_scratch_path
from vitalspark.schema import AGE, CODE, GENDER, LABEL, PATIENT, TRAINING_COLUMNS, VALUE
from vitalspark.sources.csv_files import read_snapshot, write_snapshot
from vitalspark.sources.inputs import DataFolder
from vitalspark.sources.payloads import read_payload_members, write_payloads
from vitalspark.sources.warehouse import CatalogTable, Table


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest rows of the training extract, breaking ties deterministically."""
    observations = (
        DataFolder(spark, data_dir).training().select("observed_at", *TRAINING_COLUMNS)
    )
    return preview(
        observations, ["observed_at", PATIENT, CODE, VALUE, AGE, GENDER, LABEL]
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse every uploaded file, then write and return both accepted and rejected records."""
    lines = DataFolder(spark, data_dir).read("upload_lines")
    result = ingest(lines, output or make_scratch_path(spark, "records"))
    return result.records.select("upload_id", "line_no", "status", *TRAINING_COLUMNS)


def csv_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Snapshot the inference extract, overwrite it with the training extract, and read it back."""
    data = DataFolder(spark, data_dir)
    output_dir = output or make_scratch_path(spark, "snapshot")
    training = data.training()
    write_snapshot(data.inference(), output_dir)
    write_snapshot(training, output_dir)
    return read_snapshot(spark, output_dir, training.schema)


def warehouse_table_replace(
    spark: SparkSession, data_dir: str, destination: Table | None = None
) -> DataFrame:
    """Overwrite a SQL table of patient numbers with the training observations and read it back.

    ``destination`` defaults to a new table in the session catalog. NaN and infinite values are
    written as null, since many databases do not support them.
    """
    data = DataFolder(spark, data_dir)
    destination = destination or CatalogTable.scratch(spark, "observations")
    destination.replace(get_distinct_patients(data.inference()))
    destination.replace(
        data.training().select(*TRAINING_COLUMNS).withColumn(VALUE, finite_value())
    )
    return destination.read()


def scoring_payload_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the inference feature table as JSON Lines and return the fields of each payload."""
    output_dir = output or make_scratch_path(spark, "payloads")
    write_payloads(
        build_feature_rows(summarize(DataFolder(spark, data_dir).inference())),
        output_dir,
    )
    return read_payload_members(spark, output_dir)
