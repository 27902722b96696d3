"""Deduplicate the feed of measurements that arrive after an extract was taken."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_feed(
    feed: DataFrame, dataset: str | None, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``feed_id`` and select ``columns``, for one dataset or all if it is None.

    Streaming keeps every ID in state with no watermark, because a row can be redelivered after any
    delay. Rows with the same ID are identical, so batch mode can use ``distinct``, which runs as a
    hash aggregate where ``dropDuplicates`` by ID would require a sort.
    """
    if dataset is not None:
        feed = feed.where(F.col("dataset_name") == dataset)
    df = feed.select(F.col("feed_id").alias("delivery"), *columns)
    if feed.isStreaming:
        return (
            _deduplicate_within_partitions(df)
            .dropDuplicates(["delivery"])
            .drop("delivery")
        )
    return df.distinct().drop("delivery")


def _deduplicate_within_partitions(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch to reduce shuffle skew.

    Streaming deduplication would otherwise shuffle every copy of a row to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["delivery"], return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema)
