"""The Spark job that finds and removes every long substring that occurs more than once."""

import struct
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm import spans
from vitalspark.llm.arrow import (
    arrow_schema,
    iter_record_batches,
    iter_rows,
    cluster_by_keys,
    concat_ranges,
)
from vitalspark.llm.frames import (
    join_results,
    checkpoint_table,
    unique_column_name,
    skew_aware_join,
)
from vitalspark.llm.suffixes.buckets import iter_anchor_runs, compute_bucket_pointers
from vitalspark.llm.text import document_key, text_or_empty

MIN_DUPLICATE_BYTES = 200
BUCKET_BYTES = 1024 * 1024
_INITIAL_QGRAM_BYTES = 32
# Small buckets are refined together in batches sized to fit the CPU cache.
_CHUNK_BYTES = 48 * 1024

_DOCUMENT_KEY = ("id_hash", "text_hash")
_CHUNK_KEY = (*_DOCUMENT_KEY, "offset")
_RUNS_SCHEMA = (
    "id_hash long, text_hash long, offset int, start int, windows int, "
    "anchor long, digest_high long, digest_low long, recurs boolean, repeated boolean"
)
_UNIQUE_RUNS_SCHEMA = "id_hash long, text_hash long, start int, end int"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_duplicate_bytes: int = MIN_DUPLICATE_BYTES,
    max_bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove duplicate substrings, adding merged ``removed_spans`` and the remaining ``kept_bytes``.

    Spans are UTF-8 byte offsets. A byte is removed if it lies in a substring of
    ``min_duplicate_bytes`` bytes that also occurs elsewhere in the input, including in the same
    document. All occurrences are removed, even overlapping ones, and matches never cross document
    boundaries. Duplicate rows count as separate occurrences; nothing is removed from null or short
    texts. Removal can split a multi-byte character, which becomes U+FFFD in ``kept_text``.

    Suffixes are bucketed by q-gram and processed in consecutive runs. The only run in a bucket is
    unique unless its anchor recurs, and runs with equal 128-bit digests are duplicates. Only the
    remaining runs have their bytes shuffled for bucket-pointer refinement. To handle skew from
    very common passages, buckets larger than ``max_bucket_bytes`` are first split by longer
    q-grams, and finally by whole windows.
    """
    if min_duplicate_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    text_bytes = text_or_empty().cast("binary")
    text_size = F.octet_length(text_or_empty())
    chunks = docs.where(text_size >= min_duplicate_bytes).select(
        *(document_key()[name].alias(name) for name in _DOCUMENT_KEY),
        F.lit(0).alias("offset"),
        F.lit(False).alias("repeated"),
        text_bytes.alias("data"),
    )
    temp_column = unique_column_name(docs, "unique")
    unique_runs = (
        _find_unique_windows(chunks, min_duplicate_bytes, max_bucket_bytes)
        .groupBy(F.struct(*_DOCUMENT_KEY).alias("key"))
        .agg(
            spans.merge_adjacent(F.collect_list("start"), F.collect_list("end")).alias(
                temp_column
            )
        )
    )
    retained_spans = F.col(temp_column)
    retained_text = F.concat_ws(
        "", spans.slice_bytes(text_bytes, retained_spans).cast("array<string>")
    )
    return (
        join_results(docs, document_key(), unique_runs)
        .withColumn(
            temp_column,
            _compute_retained_spans(F.col(temp_column), text_size, min_duplicate_bytes),
        )
        .withColumns(
            {
                "removed_spans": spans.find_gaps(retained_spans, text_size),
                "kept_bytes": retained_text.cast("binary"),
            }
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
        .drop(temp_column)
    )


def _compute_retained_spans(
    unique_runs: Column, text_size: Column, window_bytes: int
) -> Column:
    """Convert maximal runs of unique windows into byte spans that no duplicate window covers."""

    def to_retained_span(run: Column) -> Column:
        start = F.when(run["start"] > 0, run["start"] + window_bytes - 1).otherwise(0)
        return spans.span(
            start,
            F.when(run["end"] + window_bytes <= text_size, run["end"]).otherwise(
                text_size
            ),
        )

    full_span = F.array(spans.span(F.lit(0), text_size))
    retained_spans = F.coalesce(F.transform(unique_runs, to_retained_span), F.array())
    return spans.drop_empty_spans(
        F.when(text_size < window_bytes, full_span).otherwise(retained_spans)
    )


def _find_unique_windows(
    chunks: DataFrame, window_bytes: int, max_bucket_bytes: int
) -> DataFrame:
    """Find all windows that occur exactly once, as disjoint (``start``, ``end``) runs."""
    unique_run_dfs = []
    for qgram_bytes in sorted(
        {
            min(_INITIAL_QGRAM_BYTES, window_bytes // 2 + 1),
            window_bytes - window_bytes // 10,
            window_bytes,
        }
    ):
        # Whole-window buckets need no limit: their runs are equal and get deduplicated by digest.
        size_limit = max_bucket_bytes if qgram_bytes < window_bytes else float("inf")
        classified = checkpoint_table(
            _classify_runs(
                _split_into_runs(chunks, window_bytes, qgram_bytes),
                window_bytes,
                size_limit,
            )
        )
        unique_run_dfs.append(classified.select(*_DOCUMENT_KEY, F.inline("unique")))
        unresolved = checkpoint_table(
            _fetch_unresolved_runs(chunks, classified, window_bytes)
        )
        unique_run_dfs.append(
            checkpoint_table(
                _refine_buckets(unresolved.where(~F.col("oversized")), window_bytes)
            )
        )
        chunks = unresolved.where("oversized")
        if classified.where(F.array_contains("contested.oversized", True)).count() == 0:
            break
    return reduce(DataFrame.union, unique_run_dfs)


def _split_into_runs(
    chunks: DataFrame, window_bytes: int, qgram_bytes: int
) -> DataFrame:
    """Split text chunks into runs of windows, each with its bucket anchor and content digest."""
    schema = arrow_schema(_RUNS_SCHEMA)

    def iter_runs(rows: Iterable[tuple]) -> Iterator[tuple]:
        unpack_longs = struct.Struct("<qq").unpack
        for id_hash, text_hash, offset, is_duplicate, data in rows:
            for anchor, start, num_windows, anchor_recurs in iter_anchor_runs(
                data, window_bytes, qgram_bytes
            ):
                digest = xxhash.xxh3_128_digest(
                    data[start : start + num_windows + window_bytes - 1]
                )
                location = (id_hash, text_hash, offset, start, num_windows)
                yield *location, anchor, *unpack_longs(
                    digest
                ), anchor_recurs, is_duplicate

    return chunks.select(*_CHUNK_KEY, "repeated", "data").mapInArrow(
        lambda batches: iter_record_batches(iter_runs(iter_rows(batches)), schema),
        _RUNS_SCHEMA,
    )


def _classify_runs(
    runs: DataFrame, window_bytes: int, max_bucket_bytes: float
) -> DataFrame:
    """Return each chunk's ``unique`` windows and the ``contested`` runs that need refinement.

    Identical runs are deduplicated before the shuffle. All their windows are duplicates, so any
    one run can represent the group. The checkpoint prevents a retried task from choosing a
    different representative mid-job.
    """
    distinct_runs = checkpoint_table(
        runs.groupBy("anchor", "digest_high", "digest_low")
        .agg(
            *(F.first(name).alias(name) for name in (*_CHUNK_KEY, "start", "windows")),
            F.max("recurs").alias("recurs"),
            (F.max("repeated") | (F.count("*") > 1)).alias("repeated"),
        )
        .drop("digest_high", "digest_low")
    )
    is_duplicate = F.col("repeated")
    needs_refinement = F.max(~is_duplicate) & ((F.count("*") > 1) | F.max("recurs"))
    is_oversized = F.sum(F.col("windows") + window_bytes - 1) > max_bucket_bytes
    buckets = distinct_runs.groupBy("anchor").agg(
        needs_refinement.alias("open"), is_oversized.alias("oversized")
    )
    is_unresolved = F.col("open").isNotNull()
    unique_start = F.when(~is_unresolved, F.col("offset") + F.col("start"))
    run = F.struct("anchor", "start", "windows", "repeated", "oversized")
    unique_runs = spans.merge_adjacent(
        F.collect_list(unique_start), F.collect_list(unique_start + F.col("windows"))
    )
    return (
        skew_aware_join(distinct_runs, buckets.where("open"), "anchor", "left")
        .where(is_unresolved | ~is_duplicate)
        .repartition(*_CHUNK_KEY)
        .groupBy(*_CHUNK_KEY)
        .agg(
            unique_runs.alias("unique"),
            F.collect_list(F.when(is_unresolved, run)).alias("contested"),
        )
    )


def _fetch_unresolved_runs(
    chunks: DataFrame, classified: DataFrame, window_bytes: int
) -> DataFrame:
    """Fetch the bytes of each unresolved run and return each run as a separate chunk."""
    unresolved = classified.where(F.size("contested") > 0).select(
        *_CHUNK_KEY, "contested"
    )
    runs = F.col("contested")
    byte_spans = F.transform(
        runs,
        lambda run: spans.span(
            run["start"], run["start"] + run["windows"] + window_bytes - 1
        ),
    )
    run_data = spans.slice_bytes(F.col("data"), byte_spans)
    runs_with_data = F.zip_with(
        runs, run_data, lambda run, data: run.withField("data", data)
    )
    return (
        chunks.select(*_CHUNK_KEY, "data")
        .join(unresolved, list(_CHUNK_KEY))
        .select(*_CHUNK_KEY, F.inline(runs_with_data))
        .withColumn("offset", F.col("offset") + F.col("start"))
        .drop("start", "windows")
    )


def _refine_buckets(unresolved: DataFrame, window_bytes: int) -> DataFrame:
    """Refine buckets to the full window length and return the runs of unique windows."""
    schema = arrow_schema(_UNIQUE_RUNS_SCHEMA)

    def refine_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_batches = _batch_complete_buckets(iter_rows(batches))
        return iter_record_batches(
            (
                run
                for batch in bucket_batches
                for run in _iter_unique_runs(batch, window_bytes)
            ),
            schema,
        )

    buckets = cluster_by_keys(
        unresolved.select("anchor", *_CHUNK_KEY, "repeated", "data"), "anchor"
    )
    return buckets.mapInArrow(refine_partition, _UNIQUE_RUNS_SCHEMA)


def _batch_complete_buckets(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, batch_bytes = [], 0
    for _, bucket in groupby(rows, itemgetter(0)):
        for row in bucket:
            batch.append(row)
            batch_bytes += len(row[-1])
        if batch_bytes >= _CHUNK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_unique_runs(batch: list[tuple], window_bytes: int) -> Iterator[tuple]:
    _, id_hashes, text_hashes, offsets, is_duplicate, texts = zip(*batch)
    sizes = np.array([len(text) for text in texts])
    text_starts = np.cumsum(sizes) - sizes
    window_counts = sizes - window_bytes + 1
    window_starts = concat_ranges(text_starts, window_counts)
    row_indices = np.repeat(np.arange(len(batch)), window_counts)
    buckets = compute_bucket_pointers(b"".join(texts), window_bytes).view(np.int64)[
        window_starts
    ]
    is_unique = (np.bincount(buckets)[buckets] == 1) & ~np.repeat(
        is_duplicate, window_counts
    )
    is_boundary = (is_unique[1:] != is_unique[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    run_starts = bounds[:-1]
    run_lengths = np.diff(bounds)
    run_starts, run_lengths = (
        run_starts[is_unique[run_starts]],
        run_lengths[is_unique[run_starts]],
    )
    local_offsets = (
        window_starts[run_starts] - text_starts[row_indices[run_starts]]
    ).tolist()
    for row_index, local_offset, run_length in zip(
        row_indices[run_starts].tolist(), local_offsets, run_lengths.tolist()
    ):
        start = offsets[row_index] + local_offset
        yield id_hashes[row_index], text_hashes[row_index], start, start + run_length
