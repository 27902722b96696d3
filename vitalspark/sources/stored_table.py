"""Versioned Parquet tables with atomic commits.

Overwriting a folder deletes the old rows before the new ones exist, and appending duplicates rows
when a job is rerun. Instead, each write goes to a new version folder and is committed by a marker
file. These folders are hidden so that a plain Parquet reader cannot mix versions. Nothing is
modified in place or deleted. A table supports only one writer at a time.
"""

import hashlib
import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.errors import StorageError
from vitalspark.operators.joins import fits_broadcast
from vitalspark.runtime import create_local_dataframe
from vitalspark.sources import files

# Changes are merged on read. Above this many live versions, the newest are compacted into one.
MAX_PENDING_UPSERTS = 16
# Maximum number of lookup keys to push down to the scan, letting it skip other Parquet pages.
MAX_LISTED_KEYS = 1000

# A negative value disables broadcast joins for the session.
_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

_VERSION = "version"
_WHOLE, _CHANGE, _FOLD = "whole", "change", "fold"


class StoredTable:
    """A versioned, merge-on-read Parquet table at ``path``.

    With a ``key``, added rows are upserted, replacing all earlier rows with that key; otherwise
    they are appended. With ``empty_schema``, the table reads as empty until the first commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        empty_schema: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.empty_schema = empty_schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._markers())

    def holds(self, batch_id: str) -> bool:
        """Return whether the given batch has been committed."""
        return any(self._markers(_hash_batch_id(batch_id)))

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table's data and schema. ``rows`` may be derived from the table itself."""
        self._write(rows, _WHOLE, partition_by)

    def add(self, rows: DataFrame, batch_id: str) -> None:
        """Append or upsert ``rows`` incrementally, skipping a batch that is already committed.

        A batch may add new columns, which read as null for earlier rows.
        """
        if self.holds(batch_id):
            return
        self._write(rows, f"{_CHANGE}.{_hash_batch_id(batch_id)}")
        markers = self._live_markers()
        if len(markers) > MAX_PENDING_UPSERTS:
            self._fold(markers)

    def batch_count(self) -> int:
        """Return the total number of batches ever added."""
        return sum(1 for _ in self._markers(f".{_CHANGE}.*"))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read a snapshot, optionally filtered to ``keys``. Later writes do not affect it."""
        markers = self._live_markers()
        if not markers:
            if self.empty_schema is None:
                raise StorageError(f"no table is stored at {self.path}")
            return create_local_dataframe(self.spark, [], self.empty_schema)
        return self._merge(markers, keys)

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows added by the given batch."""
        markers = list(self._markers(_hash_batch_id(batch_id)))
        if not markers:
            raise StorageError(f"{self.path} holds no batch {batch_id!r}")
        return self._scan(markers).drop(_VERSION)

    def live_folders(self) -> list[str]:
        """Return the version folders that ``read`` scans, newest first."""
        return [
            self._folder(_parse_marker_version(marker))
            for marker in self._live_markers()
        ]

    def obsolete_folders(self) -> list[str]:
        """Return superseded folders, which can be expired once no unfinished job needs them."""
        live_versions = set(map(_parse_marker_version, self._live_markers()))
        older_versions = (
            version
            for version in self._started_versions()
            if version < max(live_versions, default=0)
        )
        return [
            self._folder(version)
            for version in older_versions
            if version not in live_versions
        ]

    def _merge(
        self, markers: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        rows = self._scan(markers)
        if keys is not None:
            key_values = [
                row[0] for row in keys.select(self.key[0]).take(MAX_LISTED_KEYS + 1)
            ]
            if len(key_values) <= MAX_LISTED_KEYS:
                rows = rows.where(F.col(self.key[0]).isin(key_values))
            rows = rows.join(keys, self.key, "left_semi")
        if self.key and len(markers) > 1:
            rows = self._without_replaced(
                rows, oldest=_parse_marker_version(markers[-1])
            )
        return rows.drop(_VERSION)

    def _fold(self, markers: Sequence[str]) -> None:
        """Compact the newest two or more versions, stopping at one larger than all newer combined.

        This limits write amplification: small batches do not trigger a rewrite of large older
        versions, so each row is rewritten only a few times.
        """
        sizes = [
            files.size(self.spark, self._folder(_parse_marker_version(marker)))
            for marker in markers
        ]
        num_to_compact = 2
        while num_to_compact < len(sizes) and sizes[num_to_compact] <= sum(
            sizes[:num_to_compact]
        ):
            num_to_compact += 1
        rows = self._merge(markers[:num_to_compact])
        rows = rows.repartitionByRange(*self.key) if self.key else rows
        max_retained_version = max(
            map(_parse_marker_version, markers[num_to_compact:]), default=0
        )
        self._write(rows, f"{_FOLD}.{max_retained_version + 1}")

    def _scan(self, markers: Sequence[str]) -> DataFrame:
        latest_schema = json.loads(
            files.read_text(self.spark, f"{self.path}/_markers/{markers[0]}")
        )
        reader = self.spark.read.schema(
            StructType.fromJson(latest_schema).add(_VERSION, "long")
        )
        folders = (self._folder(_parse_marker_version(marker)) for marker in markers)
        return reader.option("basePath", f"{self.path}/_versions").parquet(*folders)

    def _without_replaced(self, rows: DataFrame, oldest: int) -> DataFrame:
        upserted_keys = (
            rows.where(F.col(_VERSION) > oldest)
            .groupBy(*(F.col(name).alias(f"new_{name}") for name in self.key))
            .agg(F.max(_VERSION).alias("new_version"))
        )
        # Without a hint, AQE may shuffle all rows and then switch to a broadcast join, leaving
        # one task to read the shuffle output of all the largest files.
        broadcast_enabled = not self.spark.conf.get(_BROADCAST_SETTING).startswith("-")
        if broadcast_enabled and fits_broadcast(upserted_keys):
            upserted_keys = F.broadcast(upserted_keys)
        else:
            # Give the join its own shuffle so that AQE can split skewed keys.
            upserted_keys = upserted_keys.hint("rebalance").hint("merge")
        key_conditions = [
            F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in self.key
        ]
        return rows.join(
            upserted_keys,
            [*key_conditions, F.col(_VERSION) < F.col("new_version")],
            "left_anti",
        )

    def _write(
        self, rows: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> None:
        # Derive the next version from folders rather than markers to skip uncommitted writes.
        version = next(self._started_versions(), 0) + 1
        rows = rows.sortWithinPartitions(*self.key) if self.key else rows
        rows.write.partitionBy(*partition_by).parquet(self._folder(version))
        marker = f"{self.path}/_markers/{version:010d}.{kind}"
        files.write_text(self.spark, marker, rows.schema.json())

    def _folder(self, version: int) -> str:
        return f"{self.path}/_versions/{_VERSION}={version:010d}"

    def _started_versions(self) -> Iterator[int]:
        names = files.list_matching_names(
            self.spark, f"{self.path}/_versions", f"{_VERSION}=*"
        )
        return (int(name.partition("=")[2]) for name in names)

    def _markers(self, suffix: str = "") -> Iterator[str]:
        return files.list_matching_names(
            self.spark, f"{self.path}/_markers", f"[0-9]*{suffix}"
        )

    def _live_markers(self) -> list[str]:
        """Return markers from newest back to the last overwrite, omitting those compacted away."""
        live_markers, min_compacted_version = [], math.inf
        for marker in self._markers():
            if _parse_marker_version(marker) >= min_compacted_version:
                continue
            live_markers.append(marker)
            _, kind, *detail = marker.split(".")
            if kind == _WHOLE:
                break
            if kind == _FOLD:
                min_compacted_version = int(detail[0])
        return live_markers


def _parse_marker_version(marker: str) -> int:
    return int(marker.partition(".")[0])


def _hash_batch_id(batch_id: str) -> str:
    return hashlib.sha256(batch_id.encode()).hexdigest()[:32]
