"""Prefix filtering to build the initial candidate regions for the similarity join.

Unrelated texts are all at distance 1 from each other and from any pivot, so pivot partitioning
cannot separate them: every window would contain the whole corpus. However, two matching texts must
share one of their rarest shingles (the prefix filtering principle of Chaudhuri et al., 2006). Each
connected component of texts with overlapping prefixes forms a candidate region. Matches never
cross regions, but the pairs within a region still need to be verified.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.arrow import (
    arrow_schema,
    iter_record_batches,
    iter_rows,
    pack_binary_array,
    unpack,
)
from vitalspark.llm.components import connected_components
from vitalspark.llm.frames import checkpoint_table, skew_aware_join
from vitalspark.llm.jaccard.sets import shingle_set

# Approximate amount of text per processing block and per shingle-counting bucket.
BLOCK_BYTES = 4 * 1024 * 1024
_BLOCKS_PER_BUCKET = 2

_BLOCK_COUNTS_SCHEMA = "block long, bucket long, slots binary, holders binary"
_SHINGLE_SETS_SCHEMA = "node long, first_id long, digest binary, n_shingles long, prefix array<long>, shingles binary"


def build_shingle_sets(
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace the ``text`` of each ``node`` with ``n_shingles``, ``prefix`` and ``shingles``.

    ``prefix`` contains those of a text's rarest shingles that also occur in another text. If it is
    empty, the text cannot match any other and ``shingles`` is null.

    Shingle frequencies are counted across all texts by *slot*: a bucket ID plus 32 more hash bits.
    Each block pre-aggregates its counts into one packed row per bucket, so even the most frequent
    shingle costs one entry per block. Slot collisions only inflate frequencies and cannot cause
    false negatives.
    """
    num_texts, total_bytes = texts.agg(
        F.count("*"), F.sum(F.octet_length("text") + 1)
    ).first()
    num_blocks = ceil((total_bytes or 1) / block_bytes)
    num_buckets = ceil(num_blocks / _BLOCKS_PER_BUCKET)
    # Node IDs follow the physical row order, so each block is read by one task.
    texts = texts.withColumn("block", F.expr(f"node div {num_texts // num_blocks + 1}"))
    schema = arrow_schema(_SHINGLE_SETS_SCHEMA)

    def compute_slots(shingles: np.ndarray) -> np.ndarray:
        return ((shingles >> 32) % num_buckets << 32 | shingles & 0xFFFFFFFF).view(
            np.int64
        )

    def count_slots_per_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, rows in groupby(iter_rows(batches), itemgetter(0)):
            shingles = np.concatenate(
                [shingle_set(text, shingle_words) for _, text in rows]
            )
            yield _count_block_slots(block_id, compute_slots(shingles))

    def compute_prefixes(block: pa.Table, slot_counts: pa.Table) -> pa.Table:
        slot_counts = slot_counts.sort_by("bucket")
        shared_slots = np.append(
            unpack(slot_counts["slots"], np.int64), np.iinfo(np.int64).max
        )
        frequencies = unpack(slot_counts["holders"], np.uint32)
        rows = []
        for *id_fields, text in iter_rows(
            [block.select(["node", "first_id", "digest", "text"])]
        ):
            shingles = shingle_set(text, shingle_words)
            prefix = _select_shared_prefix(
                compute_slots(shingles), shared_slots, frequencies, threshold
            )
            packed = shingles.tobytes() if len(prefix) else None
            rows.append((*id_fields, len(shingles), prefix, packed))
        return pa.Table.from_batches(iter_record_batches(rows, schema), schema)

    block_counts = texts.select("block", "text").mapInArrow(
        count_slots_per_block, _BLOCK_COUNTS_SCHEMA
    )
    shared_counts = checkpoint_table(
        block_counts.groupBy("bucket").applyInArrow(
            _find_shared_slots, _BLOCK_COUNTS_SCHEMA
        )
    )
    cogrouped = texts.groupBy("block").cogroup(shared_counts.groupBy("block"))
    return cogrouped.applyInArrow(compute_prefixes, _SHINGLE_SETS_SCHEMA)


def build_candidate_regions(shingle_sets: DataFrame) -> DataFrame:
    """Return the ``region``, ``node`` and ``shingles`` of each text that shares a prefix slot."""
    postings = shingle_sets.select("node", F.explode("prefix").alias("slot"))
    slot_stats = postings.groupBy("slot").agg(
        F.min("node").alias("first"), F.count("*").alias("texts")
    )
    edges = skew_aware_join(postings, slot_stats.where("texts > 1"), "slot").select(
        "node", "first"
    )
    regions = connected_components(edges).toDF("node", "region")
    return shingle_sets.select("node", "shingles").dropna().join(regions, "node")


def _count_block_slots(block_id: int, slots: np.ndarray) -> pa.RecordBatch:
    """Count a block's slots and pack them into one row per bucket.

    Counts are only used to rank shingles by rarity, so it is safe to cap them.
    """
    slots, frequencies = np.unique(slots, return_counts=True)
    buckets, bucket_sizes = np.unique(slots >> 32, return_counts=True)
    end_offsets = np.cumsum(bucket_sizes)
    return pa.record_batch(
        {
            "block": np.full(len(buckets), block_id),
            "bucket": buckets,
            "slots": pack_binary_array(slots.astype(np.uint32), end_offsets),
            "holders": pack_binary_array(
                np.minimum(frequencies, 255).astype(np.uint8), end_offsets
            ),
        }
    )


def _find_shared_slots(bucket: pa.Table) -> pa.Table:
    """Return each block's slots that occur in multiple texts, with their corpus frequencies."""
    slots = unpack(bucket["slots"], np.uint32)
    inverse_indices = np.unique(slots, return_inverse=True)[1]
    frequencies = np.bincount(inverse_indices, unpack(bucket["holders"], np.uint8))[
        inverse_indices
    ]
    shared_indices = np.flatnonzero(frequencies > 1)
    end_offsets = shared_indices.searchsorted(
        np.cumsum([len(counts) for counts in bucket["holders"].to_pylist()])
    )
    full_slots = (
        slots[shared_indices].astype(np.int64) | bucket["bucket"][0].as_py() << 32
    )
    return pa.table(
        {
            "block": bucket["block"],
            "bucket": bucket["bucket"],
            "slots": pack_binary_array(full_slots, end_offsets),
            "holders": pack_binary_array(
                np.minimum(frequencies[shared_indices], 2**32 - 1).astype(np.uint32),
                end_offsets,
            ),
        }
    )


def _select_shared_prefix(
    slots: np.ndarray,
    shared_slots: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a text's shared slots, minus the most frequent ones that alone cannot give a match."""
    slots = np.sort(slots)
    indices = shared_slots.searchsorted(slots)
    indices = indices[shared_slots[indices] == slots]
    prefix_length = len(indices) - ceil(threshold * len(slots)) + 1
    if prefix_length <= 0:
        return slots[:0]
    return shared_slots[
        indices[np.argsort(frequencies[indices], kind="stable")[:prefix_length]]
    ]
