"""Readers for input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vitalspark.errors import StorageError
from vitalspark.schema import SCORING_COLUMNS, require_columns
from vitalspark.sources.csv_files import parse_extract
from vitalspark.sources.warehouse import Table

# Extract names used in the feed, in bucket names and in reports.
TRAINING = "training"
INFERENCE = "inference"


def read_observations(
    spark: SparkSession,
    location: str,
    file_format: str = "parquet",
    required_columns: Sequence[str] = SCORING_COLUMNS,
    rejects_table: Table | None = None,
) -> DataFrame:
    """Read observations from 'csv' files, a catalog 'table', or files in any other Spark format.

    CSV files are parsed once, and their malformed records overwrite ``rejects_table``. Malformed
    records fail the job if no rejects table is given or no record is valid. CSV input also fails
    if any of ``required_columns`` is missing.
    """
    if file_format == "csv":
        extract = parse_extract(spark, location)
        require_columns(extract.accepted, required_columns)
        extract = extract.stored()
        bad_record = extract.rejected.first()
        if bad_record and (rejects_table is None or extract.accepted.isEmpty()):
            raise StorageError(
                f"{bad_record.file}, line {bad_record.line_no}: {bad_record.problem}"
            )
        if rejects_table is not None:
            rejects_table.replace(extract.rejected)
        return extract.accepted
    if file_format == "table":
        return spark.table(location)
    return spark.read.load(location, format=file_format)


@dataclass(frozen=True)
class DataFolder:
    """A folder with each input table as a Parquet file or folder named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.path(table), format="parquet", schema=schema)

    def training(self) -> DataFrame:
        """Read the labelled training observations."""
        return self.read("train_observations")

    def inference(self) -> DataFrame:
        """Read the observations of the patients to score."""
        return self.read("infer_observations")

    def extracts(self) -> dict[str, DataFrame]:
        """Return the training and inference extracts, keyed by name."""
        return {TRAINING: self.training(), INFERENCE: self.inference()}
