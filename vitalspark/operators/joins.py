"""Skew-resistant joins between raw data and lookup tables with one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.runtime import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
ROWS_PER_SALT_BUCKET = 1_000_000
MAX_HOT_KEYS = 10_000


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES) -> bool:
    """Return whether ``df`` fits in ``max_bytes``, measured as JSON to account for long strings."""
    (size_bytes,) = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small, which Spark would only detect after a shuffle."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Perform a skew-resistant inner, left, semi or anti join against a lookup table.

    A small lookup is broadcast to avoid shuffling ``df``; a larger one uses a salted join.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df, broadcast_bytes):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    rows_per_piece: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key (including null) into roughly equal buckets.

    Only lookup rows for hot keys are replicated. The salt is derived from the input partition ID,
    so it also spreads identical rows and is deterministic across task retries.
    """
    # A hot key holds more than 1 / MAX_HOT_KEYS of the rows, which bounds the broadcast size.
    bucket_size = max(rows_per_piece, df.count() / MAX_HOT_KEYS)
    hot_keys_df = materialize(
        df.groupBy(F.xxhash64(join_key).alias("hot_key"))
        .agg(F.ceil(F.count("*") / bucket_size).cast("int").alias("pieces"))
        .where(F.col("pieces") > 1)
    )
    is_hot_key = F.xxhash64(join_key) == F.col("hot_key")
    num_buckets = F.coalesce("pieces", F.lit(1))
    salted_df = df.join(F.broadcast(hot_keys_df), is_hot_key, "left").select(
        *df.columns, (F.spark_partition_id() % num_buckets).alias("piece")
    )
    replicated_lookup_df = lookup_df.join(
        F.broadcast(hot_keys_df), is_hot_key, "left"
    ).select(
        *lookup_df.columns,
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("piece"),
    )
    return salted_df.join(replicated_lookup_df, [join_key, "piece"], how).drop("piece")
