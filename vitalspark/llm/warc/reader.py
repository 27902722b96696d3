"""Read WARC records from ZIP packages, such as WACZ files, without extracting them."""

import json
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.arrow import arrow_schema, iter_record_batches, iter_rows
from vitalspark.llm.frames import checkpoint_table, skew_aware_join
from vitalspark.llm.warc import records
from vitalspark.llm.warc.storage import ArchiveError, open_random_access, read_range
from vitalspark.llm.warc.zip_directory import (
    STORED,
    ZipMember,
    list_members,
    iter_member_lines,
)

RANGE_BYTES = 4 * 1024 * 1024
_LOCATIONS_SCHEMA = "path string, offset long, length long"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ZIP or WACZ file in a folder. Use when there is no manifest."""
    files = spark.read.load(folder, format="binaryFile", pathGlobFilter="*.{zip,wacz}")
    return files.select("path")


def read_records(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all indexed records from the package at each ``path`` into ``WarcRecord`` columns.

    The ZIP central directory locates a package's stored WARC files and CDXJ indexes, and the
    indexes give the record offsets. Records are bucketed into byte ranges of ``range_bytes`` and
    distributed across tasks, so a single large package is read in parallel. Paths are deduplicated.
    Corrupt input is never skipped: it raises ``ArchiveError`` with the package path.
    """
    range_id = F.call_function("div", F.col("offset"), F.lit(range_bytes))
    paths = packages.select("path").dropna().distinct()
    # Both DataFrames are small but expensive to process, so prevent partition coalescing.
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = _map_packages(
        paths.repartition(num_partitions, "path"), _locate_records, _LOCATIONS_SCHEMA
    )
    sorted_locations = locations.repartition(
        num_partitions, "path", range_id
    ).sortWithinPartitions("path", "offset")
    return _map_packages(
        sorted_locations, _read_records_at_offsets, records.RECORD_SCHEMA
    )


def resolve_revisits(captures: DataFrame, inherited_col: str = "payload") -> DataFrame:
    """Copy each response's ``inherited_col`` and page ID (as ``refers_to``) to its revisits.

    Both columns are null if the referenced response is missing from ``captures``.
    """
    captures = checkpoint_table(captures.drop("refers_to"))
    is_revisit = F.col("record_type").eqNullSafe(records.REVISIT)
    originals = captures.where(~is_revisit)
    targets = originals.select("record_id", "page_id", inherited_col)
    # Force a sort-merge join: Spark estimates size from the small package list and would otherwise
    # broadcast all the records.
    targets = targets.toDF("refers_to_record", "refers_to", inherited_col).hint("merge")
    revisits = captures.where(is_revisit).drop(inherited_col)
    resolved = skew_aware_join(revisits, targets, "refers_to_record", "left")
    return originals.unionByName(resolved, allowMissingColumns=True)


def _map_packages(
    df: DataFrame, read_fn: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply ``read_fn`` to consecutive rows with the same ``path``, opening it once per group."""
    schema = arrow_schema(schema_ddl)

    def read_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for path, group in groupby(rows, itemgetter(0)):
            with open_random_access(path) as file:
                try:
                    yield from read_fn(file, path, group)
                except ArchiveError as error:
                    raise ArchiveError(f"{path}: {error}") from error

    return df.mapInArrow(
        lambda batches: iter_record_batches(
            read_partition(iter_rows(batches)), schema, batch_rows=256
        ),
        schema_ddl,
    )


def _locate_records(file, path: str, _: Iterable[tuple]) -> Iterator[tuple]:
    members = {member.name: member for member in list_members(file)}
    indexes = [
        member for member in members.values() if member.name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise ArchiveError("the package has no CDXJ index")
    for index in indexes:
        for name, offset, length in _read_index_entries(file, index):
            warc = members.get(f"archive/{name}") or members.get(name)
            if warc is None or warc.method != STORED:
                raise ArchiveError(f"{name} is not a stored member")
            if not 0 <= offset <= warc.length - length:
                raise ArchiveError(f"the index points outside {name}")
            yield path, warc.offset + offset, length


def _read_index_entries(file, index: ZipMember) -> Iterator[tuple[str, int, int]]:
    try:
        for line in iter_member_lines(file, index):
            if line and not line.startswith(b"!"):
                entry = json.loads(line.split(b" ", 2)[-1])
                yield entry["filename"], int(entry["offset"]), int(entry["length"])
    except (zlib.error, KeyError, TypeError, ValueError) as error:
        raise ArchiveError(f"{index.name} is not a CDXJ index: {error}") from error


def _read_records_at_offsets(
    file, _: str, locations: Iterable[tuple]
) -> Iterator[records.WarcRecord]:
    for _, offset, length in locations:
        yield records.decode_record(read_range(file, offset, length))
