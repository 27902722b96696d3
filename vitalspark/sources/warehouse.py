"""Output tables that jobs fully overwrite (data and schema) and any consumer can read directly."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from vitalspark.errors import StorageError
from vitalspark.runtime import materialize, make_scratch_path
from vitalspark.sources import files

_RESULT_MARKER = "_RESULT"
_RESULTS_NAME = "_table_results"


class Table(Protocol):
    """Interface for output tables, implemented by the classes below and by ``StoredTable``."""

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""

    def replace(self, rows: DataFrame) -> None:
        """Create the table, or overwrite its data and schema."""

    def read(self) -> DataFrame:
        """Read the table."""


@dataclass(frozen=True)
class FolderTable:
    """A plain Parquet folder ``name`` under ``parent`` that contains only the latest result.

    New data is written to a hidden staging folder and renamed into place; old data is archived
    under ``_previous``. Renames are not atomic on object stores, so prefer a SQL table there.
    """

    spark: SparkSession
    parent: str
    name: str

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.name}"

    def create(self, rows: DataFrame) -> None:
        if self._current() is None:
            self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        path_exists = files.exists(self.spark, self.path)
        if path_exists and not files.exists(
            self.spark, f"{self.path}/{_RESULT_MARKER}"
        ):
            raise StorageError(
                f"{self.path} holds something other than an earlier result"
            )
        staging_path = f"{self.parent}/_drafts/{self.name}/{uuid.uuid4().hex}"
        rows.write.parquet(staging_path)
        files.write_text(
            self.spark,
            f"{staging_path}/{_RESULT_MARKER}",
            "The next run replaces this.\n",
        )
        if path_exists:
            version = int(next(self._previous_names(), 0)) + 1
            files.rename(self.spark, self.path, f"{self._previous}/{version:010d}")
        files.rename(self.spark, staging_path, self.path)

    def read(self) -> DataFrame:
        folder = self._current()
        if folder is None:
            raise StorageError(f"no table is stored at {self.path}")
        return self.spark.read.parquet(folder)

    @property
    def _previous(self) -> str:
        return f"{self.parent}/_previous/{self.name}"

    def _previous_names(self) -> Iterator[str]:
        return files.list_matching_names(self.spark, self._previous, "[0-9]*")

    def _current(self) -> str | None:
        """Return the table path, or the latest archive if a job failed between the two renames."""
        if files.exists(self.spark, self.path):
            return self.path
        return next(
            (f"{self._previous}/{name}" for name in self._previous_names()), None
        )


@dataclass(frozen=True)
class CatalogTable:
    """A table in the session's SQL catalog, with its files under ``location`` if one is given.

    With a location, each result is written to a new folder before the table location is updated.
    Readers see either the old or the new data, even if a job fails; only a schema change briefly
    empties the table. Without a location, the rows are materialized and then overwrite the table.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "CatalogTable":
        """Return a uniquely named table stored under the shared checkpoint folder."""
        return cls(
            spark, f"{prefix}_{uuid.uuid4().hex}", make_scratch_path(spark, prefix)
        )

    def replace(self, rows: DataFrame) -> None:
        if self.location is None:
            materialize(rows).write.saveAsTable(self.name, mode="overwrite")
            return
        files.claim_export_folder(rows, self.location)
        folder = files.qualify_path(
            self.spark, f"{self.location}/{_RESULTS_NAME}/{uuid.uuid4().hex}"
        )
        rows.write.parquet(folder)
        written_df = self.spark.read.parquet(folder)
        if not self._has_layout_of(written_df):
            schema_writer = written_df.limit(0).write
            schema_writer.saveAsTable(
                self.name, "parquet", "overwrite", path=f"{folder}-columns"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {{folder}}", folder=folder
        )

    def create(self, rows: DataFrame) -> None:
        if not self.spark.catalog.tableExists(self.name):
            self.replace(rows)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def _has_layout_of(self, rows: DataFrame) -> bool:
        """Whether the table has these columns, and is an earlier result of this class."""
        if (
            not self.spark.catalog.tableExists(self.name)
            or self.read().dtypes != rows.dtypes
        ):
            return False
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return any(
            name == "Location" and f"/{_RESULTS_NAME}/" in value
            for name, value, _ in metadata
        )


@dataclass(frozen=True)
class JdbcTable:
    """A table in an external database, accessed over JDBC.

    ``options`` are passed to Spark's JDBC source and contain the credentials; like the URL, they
    are excluded from ``repr``. If ``split_column`` names an integer column, reads are split on it
    into ``connections`` partitions.
    """

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 8
    identifier_quote: str = '"'

    def replace(self, rows: DataFrame) -> None:
        """Materialize ``rows`` before overwriting the table, then verify the row count.

        Tasks commit independently, so retrying a task after its commit would duplicate rows.
        """
        rows = materialize(rows)
        writer = rows.write.option("numPartitions", self.connections)
        writer.jdbc(
            self.url, self.name, mode="overwrite", properties=dict(self.options)
        )
        expected, (actual,) = rows.count(), self._aggregate("COUNT(*) AS stored_rows")
        if actual != expected:
            raise StorageError(
                f"{self.name} holds {actual} rows, not {expected}; replace it again"
            )

    def create(self, rows: DataFrame) -> None:
        rows.write.jdbc(
            self.url, self.name, mode="ignore", properties=dict(self.options)
        )

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, self.name, properties=dict(self.options), **self._ranges()
        )

    def _ranges(self) -> dict:
        if self.split_column is None:
            return {}
        column = f"{self.identifier_quote}{self.split_column}{self.identifier_quote}"
        lower_bound, upper_bound = self._aggregate(
            f"MIN({column}) AS lowest, MAX({column}) AS highest"
        )
        if lower_bound is None:
            return {}
        return {
            "column": self.split_column,
            "lowerBound": int(lower_bound),
            "upperBound": int(upper_bound),
            "numPartitions": self.connections,
        }

    def _aggregate(self, expressions: str) -> tuple:
        query = f"(SELECT {expressions} FROM {self.name}) summary"
        return self.spark.read.jdbc(
            self.url, query, properties=dict(self.options)
        ).first()
