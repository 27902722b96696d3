"""Helpers for small control files and folder listings on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from vitalspark.errors import StorageError

# Column metadata key that records the source path when the query plan no longer exposes it.
READ_FROM = "read_from"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_names(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield the names in a folder that match a glob pattern, in descending order."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_folder}/{pattern}")
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source = _get_filesystem_and_path(spark, path)
    _, target = _get_filesystem_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise StorageError(f"could not rename {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise StorageError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so that readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, staging_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(staging_path, hadoop_path):
        raise StorageError(f"could not create {path}")


def claim_export_folder(rows: DataFrame, folder: str) -> None:
    """Ensure that writing ``rows`` to a folder can only overwrite a previous export.

    The first export requires a new or empty folder and creates a hidden marker file beside it.
    Later exports require that marker, and reject a folder that contains unrelated files or is a
    source of ``rows``.
    """
    spark = rows.sparkSession
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    parent, _, name = qualify_path(spark, folder).rpartition("/")
    marker_path = f"{parent}/_{name}.export"
    has_marker = exists(spark, marker_path)
    entries = set(list_matching_names(spark, folder, "*"))
    only_spark_output = all(entry.startswith(("part-", "_")) for entry in entries)
    if fs.isFile(hadoop_path) or (entries and not (has_marker and only_spark_output)):
        raise StorageError(f"{folder} holds something other than an earlier export")
    source_paths = {field.metadata.get(READ_FROM) for field in rows.schema}
    is_source = any(
        f"{source}/".startswith(f"{parent}/{name}/") for source in source_paths
    )
    if entries and (
        is_source
        or any(path.rpartition("/")[2] in entries for path in rows.inputFiles())
    ):
        raise StorageError(f"{folder} cannot be replaced by rows that are read from it")
    if not has_marker:
        write_text(
            spark, marker_path, "The next export overwrites the folder of this name.\n"
        )
