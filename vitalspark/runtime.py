"""Shared scratch space, reliable checkpoints, and bounded data transfer to and from the driver."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitalspark.errors import SizeLimitError, StorageError

MAX_CONCURRENT_ACTIONS = 8


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-process session may fall back on a temporary folder when it is unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise StorageError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="vitalspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def with_fixed_partitions(table: DataFrame) -> DataFrame:
    """Plan a DataFrame now so that every use gets the same file splits. Nothing is persisted."""
    spark, jdf = table.sparkSession, table._jdf
    # Equivalent to createDataFrame(table.rdd, table.schema), without serializing rows to Python.
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def collect_bounded(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``SizeLimitError`` instead of truncating beyond ``limit``."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SizeLimitError(f"found more than {limit} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Convert Python rows to a local relation, which has a known size and needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], object]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
