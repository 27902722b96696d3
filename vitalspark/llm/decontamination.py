"""Detection and removal of benchmark contamination in training documents."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm import spans
from vitalspark.llm.frames import (
    join_results,
    checkpoint_table,
    filter_by_keys,
    unique_column_name,
)
from vitalspark.llm.text import WORD_CHARACTERS, document_key, tokenize

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 64 * 1024 * 1024
# Memory overhead in bytes per indexed word and row, excluding the text itself.
_WORD_OVERHEAD, _ROW_OVERHEAD = 16, 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the maximal ``spans`` of matched words and matched ``item_ids``.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is an n-gram of
    ``window_words`` words from an item, or the whole item if it is shorter. Every document word
    inside a matching window counts as a hit. Window hashes are broadcast and probed at every
    document position, and matches are verified word by word. An index larger than ``index_bytes``
    is split across multiple passes, so the benchmark can be any size.

    Null texts have no words. Item IDs are deduplicated and sorted as strings; an item with a null
    ID still matches but is not listed.
    """
    return join_results(
        docs,
        document_key(),
        _aggregate_matches(docs, benchmark, window_words, index_bytes),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no benchmark matches, unchanged. Null and empty texts are kept.

    The anti join uses only contaminated documents' keys; if they fit in a broadcast, no text is
    shuffled.
    """
    matches = _find_window_matches(
        docs, benchmark, window_words, MAX_INDEX_BYTES
    ).dropna(subset="positions")
    return filter_by_keys(
        docs, document_key(), matches.select("key").distinct(), "anti"
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with matched words and their trailing separators removed from ``text``.

    Texts without matches (including nulls) and all other columns are unchanged.
    """
    spans_col = unique_column_name(docs, "found")
    tokens_col = unique_column_name(docs, "pieces")
    word = f"[{WORD_CHARACTERS}]"
    separator = f"[^{WORD_CHARACTERS}]"
    has_match = F.col(spans_col).isNotNull()
    tokens = F.when(
        has_match, F.regexp_extract_all("text", F.lit(f"{word}+{separator}*"), 0)
    )
    clean_spans = spans.find_gaps(F.col(spans_col), F.size(tokens_col))
    segments = F.transform(
        clean_spans, lambda span: spans.slice_array(F.col(tokens_col), span)
    )
    clean_text = F.concat_ws(
        "", F.regexp_extract("text", f"^{separator}*", 0), F.flatten(segments)
    )
    return (
        _with_contaminated_spans(docs, benchmark, window_words, spans_col)
        .withColumn(tokens_col, tokens)
        .withColumn("text", F.when(has_match, clean_text).otherwise(F.col("text")))
        .drop(spans_col, tokens_col)
    )


def _with_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, output_col: str
) -> DataFrame:
    """Add the spans of matched words as ``output_col``, which is null for clean documents."""
    matches = _aggregate_matches(docs, benchmark, window_words, MAX_INDEX_BYTES).where(
        F.col("n_hit") > 0
    )
    return join_results(
        docs, document_key(), matches.select("key", F.col("spans").alias(output_col))
    )


def _aggregate_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, index_bytes: int
) -> DataFrame:
    """Aggregate window matches into the result columns for each document key."""
    positions = F.col("covered")
    return (
        _find_window_matches(docs, benchmark, window_words, index_bytes)
        .groupBy("key", "n_words")
        .agg(
            F.array_distinct(F.flatten(F.collect_set("positions"))).alias("covered"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select(
            "key",
            "n_words",
            F.size(positions).cast("long").alias("n_hit"),
            spans.merge_adjacent(
                positions, F.transform(positions, lambda x: x + 1)
            ).alias("spans"),
            "item_ids",
        )
    )


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, index_bytes: int
) -> DataFrame:
    """Run ``_scan`` once per index shard of about ``index_bytes`` and union the results."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    windows = checkpoint_table(_build_benchmark_windows(benchmark, window_words))
    text_bytes = F.octet_length(F.concat_ws("", "item_id", "window"))
    total_bytes, lengths = windows.agg(
        F.sum(text_bytes + _WORD_OVERHEAD * F.size("window") + _ROW_OVERHEAD),
        F.collect_set(F.size("window")),
    ).first()
    num_shards = ceil((total_bytes or 1) / index_bytes)
    shard_id = F.pmod(F.xxhash64("hash", "item_id"), F.lit(num_shards))
    matches = [
        checkpoint_table(
            _scan(docs, windows.where(shard_id == i), lengths or [window_words])
        )
        for i in range(num_shards)
    ]
    return reduce(DataFrame.union, matches)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(F.col("item_id").cast("string"), tokenize().alias("words"))
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        items.select("*", F.explode(F.sequence(F.lit(1), last_start)).alias("start"))
        .select("item_id", F.slice("words", "start", window_words).alias("window"))
        .where(F.size("window") > 0)
        .distinct()
        .withColumn("hash", F.xxhash64("window"))
    )


def _scan(docs: DataFrame, windows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return one row per verified match. Position 0 always emits a row to preserve ``n_words``."""
    start, length = F.col("start"), F.col("length")
    last_start = F.greatest(F.size("words") - min(lengths), F.lit(0))
    candidates = (
        docs.select(document_key().alias("key"), tokenize().alias("words"))
        .select("*", F.explode(F.sequence(F.lit(0), last_start)).alias("start"))
        .select("*", F.explode(F.lit(sorted(lengths))).alias("length"))
    )
    ngram = F.slice("words", start + 1, length)
    # A plain equality would become part of the join key; array_contains runs only on hash matches.
    condition = (F.xxhash64(ngram) == F.col("hash")) & F.array_contains(
        F.array("window"), ngram
    )
    is_match = F.col("window").isNotNull()
    return (
        candidates.join(F.broadcast(windows), condition, "left")
        .where(is_match | (start == 0))
        .select(
            "key",
            F.size("words").cast("long").alias("n_words"),
            F.when(is_match, F.sequence(start, start + F.size("window") - 1)).alias(
                "positions"
            ),
            "item_id",
        )
    )
