"""Ingest CSV extracts as their upload notifications arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalspark.jobs.ingest import BucketMirror
from vitalspark.streaming.runner import LiveTable, start_foreach_batch


def mirror_buckets(
    notifications: DataFrame,
    read_lines: Callable[[], DataFrame],
    folder: str,
    interval: str | None = None,
) -> LiveTable:
    """Replace changed objects' stored rows after each batch; return a table of one row per object.

    ``read_lines`` is called for every batch to pick up files uploaded after the stream started.
    """
    mirror = BucketMirror(notifications.sparkSession, f"{folder}/uploads")
    query = start_foreach_batch(
        notifications,
        lambda batch_df, batch_name: mirror.apply(batch_df, read_lines(), batch_name),
        folder,
        interval,
    )
    return LiveTable(query, mirror.contents)
