"""Two-pass exact deduplication that shuffles only candidate duplicate rows."""

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.frames import (
    checkpoint_table,
    restore_original_columns,
    with_leaders,
    alias_passthrough_columns,
)
from vitalspark.llm.text import text_or_empty

FILTER_BYTES = 64 * 1024 * 1024
ROWS_PER_SHARD = 250_000
# Each key sets five bits in one 64-bit word. Four keys per word gives about 0.5% false positives.
_BITS_PER_KEY, _KEYS_PER_WORD = 5, 4
_RESULT_COLUMNS = ("text_sha256", "keep_id", "group_size", "kept")


def mark_exact_duplicates(
    docs: DataFrame,
    filter_bytes: int = FILTER_BYTES,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty.
    Exactly one row per group is kept: the one with the largest ``doc_id`` (null sorts lowest),
    even if that row is itself duplicated.

    The first pass streams 8-byte hashes through a sharded Bloom filter. Hashes that may have been
    seen before go into a second filter, capped at roughly ``filter_bytes``, which is broadcast. In
    the second pass, rows not in that filter are unique and skip the shuffle; the rest are grouped
    by SHA-256. A saturated filter causes more rows to be shuffled but never changes the result.
    """
    hashed_df = docs.drop(*_RESULT_COLUMNS).withColumn(
        "text_sha256", _normalised_sha256()
    )
    key = F.xxhash64("text_sha256")
    num_rows = docs.count()
    num_shards = max(
        ceil(num_rows / rows_per_shard),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    filters = _build_duplicate_filters(
        hashed_df.select(key.alias("key")), num_rows, num_shards, filter_bytes
    )
    is_candidate = _might_contain(docs, filters, key)

    unique_df = hashed_df.where(~is_candidate).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    candidates = checkpoint_table(hashed_df.where(is_candidate))
    grouped_df = with_leaders(
        candidates,
        "text_sha256",
        "doc_id",
        leader="keep_id",
        size="group_size",
        leads="kept",
    )
    return unique_df.unionByName(grouped_df)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with their original columns unchanged."""
    return restore_original_columns(
        mark_exact_duplicates(alias_passthrough_columns(docs)).where("kept"), docs
    )


def _normalised_sha256() -> Column:
    """Return the SHA-256 of the ASCII-lowercased text.

    ``bytes.lower`` affects only A to Z and is several times faster than Spark's ``translate``.
    """

    @F.arrow_udf("string")
    def normalised_sha256(texts: pa.Array) -> pa.Array:
        digests = [hashlib.sha256(text.as_py().lower()).hexdigest() for text in texts]
        return pa.array(digests, pa.string())

    return normalised_sha256(text_or_empty().cast("binary"))


def _bloom_positions(
    keys: np.ndarray, words: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask in a blocked Bloom filter of ``words`` words."""
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mask = np.zeros(len(keys), np.uint64)
    for shift in range(58, 58 - 6 * _BITS_PER_KEY, -6):
        mask |= np.uint64(1) << (keys.view(np.uint64) >> shift & 63)
    return (mixed >> 32).astype(np.int64) % words, mask


def _build_duplicate_filters(
    keys: DataFrame, rows: int, num_shards: int, filter_bytes: int
) -> list[np.ndarray]:
    """Build a Bloom filter per shard that contains every duplicated key (first pass)."""
    seen_words = ceil((rows + 1) / num_shards / _KEYS_PER_WORD)
    max_words = max(filter_bytes // 8 // num_shards, 1)

    def preaggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Combine keys map-side so a task emits a hot key once rather than once per row."""
        hot_keys = np.empty(0, np.int64)
        for batch in batches:
            distinct, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
            is_new = ~np.isin(distinct, hot_keys, assume_unique=True)
            hot_keys = distinct[counts > 1]
            columns = [
                distinct[is_new] % num_shards,
                distinct[is_new],
                counts[is_new] > 1,
            ]
            yield pa.record_batch(columns, ["shard", "key", "twice"])

    def build_filter(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(seen_words, np.uint64)
        candidates = np.empty(0, np.int64)
        for batch in batches:
            hashes = batch["key"].to_numpy()
            is_duplicate = batch["twice"].to_numpy(zero_copy_only=False)
            distinct, counts = np.unique(
                np.append(hashes, hashes[is_duplicate]), return_counts=True
            )
            idx, mask = _bloom_positions(distinct, seen_words)
            candidates = np.union1d(
                candidates, distinct[(counts > 1) | (seen[idx] & mask == mask)]
            )
            np.bitwise_or.at(seen, idx, mask)
        bloom_filter = np.zeros(
            min(len(candidates) // _KEYS_PER_WORD + 1, max_words), np.uint64
        )
        np.bitwise_or.at(bloom_filter, *_bloom_positions(candidates, len(bloom_filter)))
        yield pa.record_batch(
            [[key[0].as_py()], [bloom_filter.tobytes()]], ["shard", "words"]
        )

    sharded_keys = keys.mapInArrow(preaggregate, "shard long, key long, twice boolean")
    filter_df = sharded_keys.groupBy("shard").applyInArrow(
        build_filter, "shard long, words binary"
    )
    filters = dict(filter_df.collect())
    return [
        np.frombuffer(filters.get(shard, bytes(8)), np.uint64)
        for shard in range(num_shards)
    ]


def _might_contain(docs: DataFrame, filters: list[np.ndarray], key: Column) -> Column:
    """Test whether each key may be in its shard's Bloom filter (second pass)."""
    sizes = np.array([len(words) for words in filters])
    packed_filters = (np.concatenate(filters), np.cumsum(sizes) - sizes, sizes)
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(packed_filters)

    @F.arrow_udf("boolean")
    def might_be_duplicate(keys: pa.Array) -> pa.Array:
        words, offsets, lengths = broadcast_filters.value
        hashes = keys.to_numpy()
        shard = hashes % len(offsets)
        idx, mask = _bloom_positions(hashes, lengths[shard])
        return pa.array(words[offsets[shard] + idx] & mask == mask)

    return might_be_duplicate(key)
