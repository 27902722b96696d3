"""Helpers for converting between Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROW_CONVERSION_BATCH_SIZE = 256


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to Arrow. Requires a SparkSession, so call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort by ``keys`` so a task can stream many contiguous groups."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def iter_rows(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    """Yield rows as tuples, converting in chunks to avoid holding all text in memory twice."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_CONVERSION_BATCH_SIZE):
            chunk = batch.slice(start, _ROW_CONVERSION_BATCH_SIZE)
            yield from zip(*(column.to_pylist() for column in chunk.columns))


def iter_record_batches(
    rows: Iterable[Sequence], schema: pa.Schema, batch_rows: int = 8192
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, batch_rows):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)


def pack_binary_array(values: np.ndarray, end_offsets: np.ndarray) -> pa.BinaryArray:
    """Split an array at ``end_offsets`` and pack each slice into one binary value."""
    byte_offsets = (np.append(0, end_offsets) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.BinaryArray.from_buffers(pa.binary(), len(end_offsets), buffers)


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the values of a packed binary column into one NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )
