"""Deterministically shuffle a corpus into balanced shards using a Feistel permutation of rows."""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.frames import add_row_numbers

FEISTEL_ROUNDS = 6


def permute_index(
    index: Column, count: int, seed: int, inverse: bool = False
) -> Column:
    """Map an index through a seeded permutation of 0 to ``count - 1``, or through its inverse.

    A Feistel network permutes the smallest perfect-square domain that holds ``count`` values,
    treating each value as two digits. Out-of-range results are permuted again until they are in
    range (cycle walking). The walk is bounded by the number of out-of-range values, so it always
    produces a valid index.
    """
    radix = isqrt(max(count - 1, 0)) + 1
    base = F.lit(radix).cast("long")
    rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))

    def feistel_round(value: Column, round_index: Column) -> Column:
        high = F.call_function("div", value, base)
        low = value % base
        if inverse:
            return (
                F.pmod(low - F.xxhash64(F.lit(seed), round_index, high) % base, base)
                * base
                + high
            )
        return low * base + F.pmod(
            high + F.xxhash64(F.lit(seed), round_index, low) % base, base
        )

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(
            F.reverse(rounds) if inverse else rounds, value, feistel_round
        )

    def cycle_walk(value: Column, _: Column) -> Column:
        return F.when(value < count, value).otherwise(apply_feistel(value))

    permuted = apply_feistel(index.cast("long"))
    walk_steps = F.sequence(F.lit(0), F.lit(radix * radix - count))
    return F.when(permuted < count, permuted).otherwise(
        F.aggregate(walk_steps, permuted, cycle_walk)
    )


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based ``row_number`` (ordered by ``doc_id``), ``shard`` and contiguous ``slot``.

    Shuffled position p maps to slot ``p div num_shards`` of shard ``p mod num_shards``, so shard
    row counts differ by at most one and ``permute_index`` can find any slot's row without a lookup
    table. The result depends only on the rows and the seed. Null IDs are numbered first, and
    duplicate rows get separate slots.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, row_count = add_row_numbers(
        docs.drop("shard", "slot"), ["doc_id"], "row_number"
    )
    shuffled = numbered.withColumn(
        "shard", permute_index(F.col("row_number"), row_count, seed)
    )
    position = F.col("shard")
    return shuffled.withColumns(
        {
            "shard": (position % num_shards).cast("int"),
            "slot": F.call_function("div", position, F.lit(num_shards)),
        }
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet files to a new directory, partitioned by ``shard`` and sorted by ``slot``.

    Large shards are written by multiple tasks, each handling a range of slots.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
