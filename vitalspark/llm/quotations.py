"""Reconstruct conversations from quoted replies, as in email and forum threads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.arrays import bind_once
from vitalspark.llm.frames import checkpoint_table, add_row_numbers, skew_aware_join
from vitalspark.llm.spans import slice_array, span
from vitalspark.llm.text import text_or_empty

MESSAGES_PER_PART = 64
# Passage lookups are partitioned into slices of this many messages to limit skew.
MESSAGES_PER_SLICE = 4096

# A line's quote prefix, the attribution line that introduces a quote, and one ChatML turn.
_QUOTE_PREFIX_PATTERN = r"^[ \t>]*>"
_ATTRIBUTION_PATTERN = r"(wrote|writes|said):\s*$"
_CHATML_TURN_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"


def link_replies(
    messages: DataFrame, messages_per_slice: int = MESSAGES_PER_SLICE
) -> DataFrame:
    """Link each message to its parent using only its quoted text.

    ``messages`` must have ``conv_id`` (the mailing list or channel), ``turn`` (arrival order),
    ``role`` and ``text``; other columns are ignored. Each leading ``>`` adds one quote level.
    Lines and paragraphs are matched ignoring case, whitespace and line wrapping. A quote is
    attributed to the latest earlier message in the channel that contains it unquoted. The parent
    is the message quoted at the lowest level, with ties broken by longest quote, then recency.

    Returns one row per message with ``message`` (row number ordered by ``conv_id`` and ``turn``),
    ``conv_id``, ``turn``, ``role``, ``body`` (the text without quotes or attribution lines),
    ``parent`` and its ``quote_level`` (both null if no quote matches), ``thread`` (the root
    message) and ``depth`` in the thread. Null IDs form one channel, null turns sort first, and
    null text is treated as empty. Tied or duplicate rows remain separate messages and are ordered
    deterministically.
    """
    selected = messages.select("conv_id", "turn", "role", "text")
    parsed = checkpoint_table(
        _parse_messages(add_row_numbers(selected, ["conv_id", "turn"], "message")[0])
    )
    parents = checkpoint_table(_find_parents(parsed, messages_per_slice))
    return (
        parsed.drop("passages")
        .join(parents, "message", "left")
        .join(_find_thread_roots(parents), "message", "left")
        .withColumns(
            {"thread": F.coalesce("thread", "message"), "depth": F.zeroifnull("depth")}
        )
    )


def format_conversations(
    linked: DataFrame, messages_per_part: int = MESSAGES_PER_PART
) -> DataFrame:
    """Format the threads from ``link_replies`` as ChatML, with parents before their replies.

    Messages are ordered by depth, then by arrival. Long threads are split into parts of up to
    ``messages_per_part`` messages rather than truncated. Returns ``conv_id``, ``thread``,
    ``part``, ``messages`` and ``text``. A null role is written as ``unknown``.
    """
    ranked, _ = add_row_numbers(linked, ["thread", "depth", "message"], "rank")
    root_ranks = ranked.where(F.col("depth") == 0).select(
        "thread", F.col("rank").alias("opener")
    )
    position = F.col("rank") - F.col("opener")
    part = F.call_function("div", position, F.lit(messages_per_part))
    entry = F.struct(
        position.alias("position"), "message", "turn", "parent", "role", "body"
    )
    turns = F.transform(
        "messages",
        lambda msg: F.format_string(
            _CHATML_TURN_TEMPLATE, F.nvl(msg["role"], F.lit("unknown")), msg["body"]
        ),
    )
    return (
        skew_aware_join(ranked, root_ranks, "thread")
        .groupBy("conv_id", "thread", part.alias("part"))
        .agg(F.sort_array(F.collect_list(entry)).alias("messages"))
        .withColumn("text", F.concat_ws("", turns))
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Replace ``text`` with its unquoted ``body`` and hashed ``passages`` (lines and paragraphs)."""
    lines = F.col("lines")

    def parse_line(line: Column) -> Column:
        quote_prefix = F.when(
            line.contains(">"), F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        ).otherwise("")
        return bind_once(quote_prefix, lambda prefix: _parse_line(line, prefix))

    def is_attribution(line: Column, index: Column) -> Column:
        next_line = F.get(lines, index + 1)
        quote_offset = F.when(
            (next_line["level"] <= line["level"]) & (next_line["normal"] == ""), 2
        )
        precedes_quote = (
            F.get(lines, index + quote_offset.otherwise(1))["level"] > line["level"]
        )
        matches_pattern = line["normal"].endswith(":") & line["content"].rlike(
            _ATTRIBUTION_PATTERN
        )
        return matches_pattern & precedes_quote.eqNullSafe(True)

    def find_paragraph_bounds(direction: int) -> Column:
        def is_boundary(index: Column) -> Column:
            line = F.get(lines, index)
            adjacent_line = F.get(lines, index + direction)
            same_paragraph = (adjacent_line["level"] == line["level"]) & (
                adjacent_line["normal"] != ""
            )
            return (line["normal"] != "") & ~same_paragraph.eqNullSafe(True)

        return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), is_boundary)

    def build_passage(level: Column, normalised: Column) -> Column:
        digest = F.xxhash64("conv_id", normalised)
        return F.struct(
            level.alias("level"),
            digest.alias("hash"),
            F.length(normalised).alias("chars"),
        )

    def build_paragraph(first: Column, last: Column) -> Column:
        """Build a multi-line passage. Return null for a single line, which is already a passage."""
        normalised = F.concat_ws(
            " ", slice_array(lines, span(first, last + 1))["normal"]
        )
        return F.when(
            first < last, build_passage(F.get(lines, first)["level"], normalised)
        )

    passages = F.concat(
        F.transform(lines, lambda line: build_passage(line["level"], line["normal"])),
        F.zip_with(
            find_paragraph_bounds(-1), find_paragraph_bounds(1), build_paragraph
        ),
    )
    unquoted_text = F.concat_ws(
        "\n", F.filter(lines, lambda line: line["level"] == 0)["content"]
    )
    raw_lines = F.split(F.replace(text_or_empty(), F.lit("\r\n"), F.lit("\n")), "\n")
    return (
        messages.withColumn("lines", F.transform(raw_lines, parse_line))
        .withColumn(
            "lines", F.filter(lines, lambda line, index: ~is_attribution(line, index))
        )
        .withColumn("body", F.btrim(unquoted_text, F.lit(" \t\n")))
        .withColumn(
            "passages", F.filter(passages, lambda passage: passage["chars"] > 0)
        )
        .drop("text", "lines")
    )


def _parse_line(line: Column, quote_prefix: Column) -> Column:
    """Parse a line into its quote ``level``, unprefixed ``content`` and ``normal`` match key.

    Whitespace is only collapsed when needed: most lines are already single-spaced, and the check
    is much cheaper than the replacement.
    """
    content = F.substr(line, F.length(quote_prefix) + 1)
    has_irregular_spacing = line.contains("  ") | line.rlike(r"[\t-\r]")
    single_spaced = F.when(
        has_irregular_spacing, F.regexp_replace(content, r"\s+", " ")
    ).otherwise(content)
    return F.struct(
        (F.length(quote_prefix) - F.length(F.replace(quote_prefix, F.lit(">")))).alias(
            "level"
        ),
        content.alias("content"),
        F.lower(F.trim(single_spaced)).alias("normal"),
    )


def _find_parents(parsed: DataFrame, messages_per_slice: int) -> DataFrame:
    """Match each quote to its latest earlier source message and pick the best match as the parent.

    The lookup checks the quote's own slice of messages first, then falls back to earlier slices.
    This avoids skew by keeping very common passages from being processed in a single task.
    """
    passages = parsed.select(
        "conv_id",
        "message",
        F.call_function("div", F.col("message"), F.lit(messages_per_slice)).alias(
            "slice"
        ),
        F.inline("passages"),
    ).withColumn("passage", F.struct("hash", "conv_id"))
    latest_source = F.max(F.when(F.col("level") == 0, F.col("message")))

    def preceding_window(order_column: str, *partition_keys: str) -> Window:
        return (
            Window.partitionBy(*partition_keys)
            .orderBy(order_column)
            .rangeBetween(Window.unboundedPreceding, -1)
        )

    prior_slice_sources = (
        passages.groupBy("passage", "slice")
        .agg(latest_source.alias("carried"))
        .withColumn(
            "carried", F.max("carried").over(preceding_window("slice", "passage"))
        )
        .dropna(subset="carried")
    )
    source_message = F.coalesce(
        latest_source.over(preceding_window("message", "passage", "slice")), "carried"
    )
    best_match = F.max(F.struct((-F.col("level")).alias("height"), "chars", "original"))
    return (
        passages.join(prior_slice_sources, ["passage", "slice"], "left")
        .withColumn("original", source_message)
        .where((F.col("level") > 0) & F.col("original").isNotNull())
        .groupBy("message", "level", "original")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("message")
        .agg(
            best_match["original"].alias("parent"),
            (-best_match["height"]).alias("quote_level"),
        )
    )


def _find_thread_roots(parents: DataFrame) -> DataFrame:
    """Find each reply's root ``thread`` and ``depth`` by pointer jumping, in O(log depth) rounds."""
    unresolved = parents.select("message", "parent", F.lit(1).cast("long")).toDF(
        "message", "thread", "depth"
    )
    resolved = unresolved.limit(0)
    while True:
        ancestors = unresolved.union(resolved).toDF("thread", "higher", "further")
        joined = checkpoint_table(
            skew_aware_join(unresolved, ancestors, "thread", "left")
        )
        has_ancestor = F.col("higher").isNotNull()
        resolved = resolved.union(
            joined.where(~has_ancestor).select("message", "thread", "depth")
        )
        unresolved = joined.where(has_ancestor).select(
            "message", "higher", F.col("depth") + F.col("further")
        )
        unresolved = unresolved.toDF(*resolved.columns)
        if unresolved.count() == 0:
            return resolved
