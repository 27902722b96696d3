"""DataFrame utilities shared by the corpus operators. All are designed to handle skewed keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.operators.joins import BROADCAST_THRESHOLD_BYTES, fits_broadcast
from vitalspark.runtime import materialize, create_local_dataframe
from vitalspark.schema import quoted

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# monotonically_increasing_id stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        df = df.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename the columns that no operator reads so they cannot collide with result columns."""
    inputs = ("doc_id", "text", "source")
    return docs.toDF(
        *(c if c.lower() in inputs else f"own_{i}" for i, c in enumerate(docs.columns))
    )


def restore_original_columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Undo ``alias_passthrough_columns(docs)`` on ``rows``, keeping only the original columns."""
    return rows.select(*alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all columns for use as a deterministic tiebreaker."""
    return F.xxhash64(*(F.col(quoted(name)).cast("string") for name in df.columns))


def uniform_hash(*columns: str) -> Column:
    """Hash columns to a pseudorandom number between 0 and 1 that is stable across task retries."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, allowing AQE to split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle, which an aggregate
    on the same key does not. Adding the key's hash to the join keys forces a separate shuffle.
    """
    hash_col = unique_column_name(rows, "route")
    left, right = (df.withColumn(hash_col, F.xxhash64(key)) for df in (rows, lookup))
    return left.join(right, [hash_col, key], how).drop(hash_col)


def join_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which has one row per ``key``, replacing columns of the same name."""
    key_col = unique_column_name(rows, "key")
    result_cols = [column for column in results.columns if column != "key"]
    keyed_df = rows.withColumn(key_col, key).drop(*result_cols)
    return skew_aware_join(
        keyed_df, results.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def filter_by_keys(
    rows: DataFrame,
    key: Column,
    keys: DataFrame,
    how: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the rows, unchanged, whose ``key`` is (``semi``) or is not (``anti``) in ``keys``.

    If ``keys`` fits in ``broadcast_bytes``, it is broadcast to avoid shuffling ``rows``.
    Otherwise both sides are shuffled and skewed partitions are split.
    """
    key_col = unique_column_name(rows, "key")
    keyed_df = rows.withColumn(key_col, key)
    keys = checkpoint_table(keys.toDF(key_col))
    if fits_broadcast(keys, broadcast_bytes):
        return keyed_df.join(F.broadcast(keys), key_col, how).drop(key_col)
    return skew_aware_join(keyed_df, keys, key_col, how).drop(key_col)


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Number rows from 0 by ``order_by``, nulls first, and return them with the row count.

    Ties are broken by row hash, so the numbering is independent of the input partitioning.
    Each range partition is numbered by its own task; only partition sizes are collected.
    """
    rows = rows.drop(output_col)
    hash_col, origin_col, partition_col, offset_col = (
        unique_column_name(rows, n) for n in ("tie", "origin", "part", "start")
    )
    # Identical rows are interchangeable, so their input partition ID can spread them across ranges.
    sort_keys = [*order_by, hash_col, origin_col]
    sorted_df = checkpoint_table(
        rows.withColumns({hash_col: row_hash(rows), origin_col: F.spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop(hash_col, origin_col)
        .withColumn(output_col, F.monotonically_increasing_id())
    ).withColumn(partition_col, F.shiftright(output_col, _ROW_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy(partition_col).count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    offsets_df = create_local_dataframe(
        rows.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
    )
    row_num = F.col(offset_col) + F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    result = sorted_df.join(F.broadcast(offsets_df), partition_col).withColumn(
        output_col, row_num
    )
    return result.drop(partition_col, offset_col), sum(partition_sizes.values())


def with_leaders(
    rows: DataFrame, key: str, rank: str, *, leader: str, size: str, leads: str
) -> DataFrame:
    """Flag exactly one row with the highest ``rank`` for each non-null ``key``.

    Adds the highest rank as ``leader``, the group's row count as ``size`` and the flag as
    ``leads``. Null ranks sort lowest. Keys are salted to handle skew, so a task sees a whole group
    only as one aggregated row per salt.
    """
    rows = rows.drop(leader, size, leads)
    salt_col = unique_column_name(rows, "salt")
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn(salt_col, F.pmod(F.xxhash64(rank), F.lit(num_salts)))
    key_window = Window.partitionBy(key)
    group_stats = (
        salted_df.groupBy(key, salt_col)
        .agg(F.max(rank).alias(leader), F.count("*").alias(size))
        .withColumns(
            {leader: F.max(leader).over(key_window), size: F.sum(size).over(key_window)}
        )
    )
    salted_window = Window.partitionBy(key, salt_col).orderBy(
        F.desc(rank), row_hash(rows)
    )
    is_leader = (F.row_number().over(salted_window) == 1) & F.col(rank).eqNullSafe(
        F.col(leader)
    )
    return salted_df.join(group_stats, [key, salt_col]).select(
        *map(quoted, rows.columns), leader, size, is_leader.alias(leads)
    )
