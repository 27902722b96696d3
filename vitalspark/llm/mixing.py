"""Temperature sampling: smooth the token distribution over sources, then sample each to budget."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.llm.frames import (
    checkpoint_table,
    restore_original_columns,
    alias_passthrough_columns,
)
from vitalspark.llm.text import text_or_empty
from vitalspark.operators.joins import join_lookup
from vitalspark.schema import quoted

# Each pass over the sources evaluates every midpoint that this many bisection steps can reach.
_STEPS_PER_PASS, _PASSES = 6, 4
_TOLERANCE = 1e-12
# Capped because a single task sorts all blocks of a source (one small row per block).
MAX_BLOCKS = 2**18
# A block's rank in an epoch is 32 random bits, followed by the block number as a tiebreaker.
_RANK_UPPER_BOUND = 2**32 * MAX_BLOCKS


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for a data mixture.

    ``entropy`` is the normalised entropy of the source weights, so 1 means uniform weights.
    ``max_epochs`` limits how often a source is repeated and takes precedence over ``entropy``.
    ``budget`` is the number of tokens to sample, as a multiple of the corpus size.
    """

    entropy: float = 0.995
    max_epochs: float = 2.0
    budget: float = 1.0

    def __post_init__(self) -> None:
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError("need 0 <= entropy <= 1 and 0 < budget <= max_epochs")


def token_count(name: str = "text") -> Column:
    """Count the tokens in a text column, splitting on ASCII whitespace."""
    return F.regexp_count(text_or_empty(name), F.lit(r"\S+")).cast("long")


def compute_source_weights(
    source_totals: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a DataFrame of per-source ``tokens`` totals.

    Weights are proportional to each source's token share raised to the exponent. The exponent is
    the largest value in [0, 1] that meets the entropy target, increased if necessary to satisfy
    ``max_epochs``. Sources with no tokens are dropped.
    """
    source_totals = checkpoint_table(source_totals.where(F.col("tokens") > 0))
    exponent = _bisect_exponent(source_totals, target)
    raw_weight = F.pow("tokens", F.lit(exponent))
    total_tokens, raw_weight_sum = source_totals.agg(
        F.sum("tokens"), F.sum(raw_weight)
    ).first()
    weight = raw_weight / F.lit(raw_weight_sum)
    budget = F.round(weight * target.budget * F.lit(total_tokens)).cast("long")
    return source_totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    block_rows: int = 1024,
) -> DataFrame:
    """Return one row per sample, adding ``n_tokens``, ``weight``, ``epoch`` and ``progress``.

    Each source's documents are hashed into blocks, and each epoch reads the blocks in a new seeded
    order. Sampling stops when the source's token budget is exhausted, overshooting by less than
    one document. No document is repeated until all documents in its source have been sampled.
    ``progress`` is the block's relative position (0 to 1) among its source's samples, so sorting
    by it interleaves the sources.

    Block ranks are computed per row, so each document only needs its source's budget cutoff. Only
    the documents in the block containing the cutoff are shuffled.

    A null source is treated as a separate source. Null and empty texts count as zero tokens and
    are sampled with their block, but sources with no tokens are dropped. Duplicate rows are
    treated as separate documents.
    """
    docs = docs.drop("n_tokens", "weight", "epoch", "progress")
    num_blocks = min(max(ceil(docs.count() / block_rows), 1), MAX_BLOCKS)
    bucketed = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(num_blocks)).alias(
            "block"
        ),
    )
    n_tokens = token_count("row.text")
    block_sizes = checkpoint_table(
        bucketed.groupBy("origin", "block").agg(F.sum(n_tokens).alias("size"))
    )
    weights = compute_source_weights(
        block_sizes.groupBy("origin").agg(F.sum("size").alias("tokens")), target
    )
    with_cutoffs = join_lookup(
        bucketed,
        _find_budget_cutoffs(block_sizes.join(weights, "origin"), seed),
        "origin",
    )

    full_epochs = F.col("epochs")
    epoch = F.col("epoch")
    cutoff_rank = F.col("stop")
    last_epoch_rank = _block_rank(full_epochs, seed)
    num_samples = full_epochs + F.when(last_epoch_rank < cutoff_rank, 1).otherwise(0)
    full_blocks = (
        with_cutoffs.where(num_samples > 0)
        .withColumn("n_tokens", n_tokens)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_samples - 1)))
    )
    cutoff_blocks = _filter_within_budget(
        with_cutoffs.where(last_epoch_rank == cutoff_rank)
    ).withColumn("epoch", full_epochs)
    total_epochs = full_epochs + F.zeroifnull(
        cutoff_rank / _RANK_UPPER_BOUND + 1 / num_blocks
    )
    progress = (epoch + _block_rank(epoch, seed) / _RANK_UPPER_BOUND) / total_epochs
    return full_blocks.unionByName(cutoff_blocks).select(
        "row.*", "n_tokens", "weight", "epoch", progress.alias("progress")
    )


def resample(
    docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Sample documents with ``mix_sources``, returning only the input columns."""
    return restore_original_columns(
        mix_sources(alias_passthrough_columns(docs), target, seed), docs
    )


def _block_rank(epoch: Column, seed: int) -> Column:
    """Return a block's sort key within its source for an epoch, below ``_RANK_UPPER_BOUND``."""
    block_hash = F.xxhash64("origin", "block", epoch, F.lit(seed))
    return F.shiftrightunsigned(block_hash, 32) * MAX_BLOCKS + F.col("block")


def _find_budget_cutoffs(blocks: DataFrame, seed: int) -> DataFrame:
    """Find each source's number of full ``epochs`` and the block that exhausts its budget.

    ``stop`` is the cutoff block's rank and ``allowance`` is the token budget remaining for it.
    Both are null if the full epochs consume the entire budget.
    """
    rank_window = Window.partitionBy("origin").orderBy("stop")
    preceding_tokens = F.zeroifnull(
        F.sum("size").over(rank_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    cutoff = F.max(F.when(F.col("allowance") > 0, F.struct("stop", "allowance")))
    return (
        blocks.withColumn("epochs", F.expr("budget div tokens").cast("int"))
        .withColumn("stop", _block_rank(F.col("epochs"), seed))
        .withColumn("allowance", F.col("budget") % F.col("tokens") - preceding_tokens)
        .groupBy("origin", "weight", "epochs")
        .agg(cutoff["stop"].alias("stop"), cutoff["allowance"].alias("allowance"))
    )


def _filter_within_budget(cutoff_blocks: DataFrame) -> DataFrame:
    """Keep the rows of each source's cutoff block that start within its token ``allowance``.

    To avoid skew, identical rows are collapsed to a count per input partition before sorting,
    then repartitioned before being exploded again. Even a row that makes up a third of the input
    is never concentrated in one task.
    """
    n_tokens = F.col("n_tokens")
    copies = F.col("count")
    remaining_tokens = F.col("left")
    source_window = Window.partitionBy("origin").orderBy(
        F.xxhash64(F.col("row").cast("string")), "piece"
    )
    preceding_tokens = F.sum(n_tokens * copies).over(
        source_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    num_partitions = int(
        cutoff_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        cutoff_blocks.withColumn("piece", F.spark_partition_id())
        .groupBy(*cutoff_blocks.columns, "piece")
        .count()
        .withColumn("n_tokens", token_count("row.text"))
        .withColumn("left", F.col("allowance") - F.zeroifnull(preceding_tokens))
        .where(remaining_tokens > 0)
        .withColumn(
            "count", F.least(copies, F.ceil(F.try_divide(remaining_tokens, n_tokens)))
        )
        .repartition(num_partitions, "origin", F.when(copies > 1, F.col("piece")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .select(*cutoff_blocks.columns, "n_tokens")
    )


def _bisect_exponent(source_totals: DataFrame, target: MixTarget) -> float:
    """Find the exponent by bisection; lowering it increases both entropy and repetition."""
    low, high, intervals = 0.0, 1.0, 2**_STEPS_PER_PASS
    for _ in range(_PASSES):
        grid = [low + (high - low) * step / intervals for step in range(intervals + 1)]
        results = {
            row.exponent: row
            for row in _evaluate_exponents(source_totals, grid, target).collect()
        }
        if not results or results[high].flat_enough:
            return high
        for _ in range(_STEPS_PER_PASS):
            middle = (low + high) / 2
            if results[middle].flat_enough or results[middle].repeats_too_often:
                low = middle
            else:
                high = middle
    return high if results[low].repeats_too_often else low


def _evaluate_exponents(
    source_totals: DataFrame, exponents: list[float], target: MixTarget
) -> DataFrame:
    """Check each exponent against the entropy target and epoch limit, one row per exponent."""
    tokens = F.col("tokens")
    exponent = F.col("exponent")
    raw_weight = F.pow(tokens, exponent)
    entropy = F.log(F.sum(raw_weight)) - F.sum(raw_weight * F.log(raw_weight)) / F.sum(
        raw_weight
    )
    max_source_epochs = (
        target.budget * F.sum(tokens) * F.max(raw_weight / tokens) / F.sum(raw_weight)
    )
    return (
        source_totals.select(tokens, F.explode(F.lit(exponents)).alias("exponent"))
        .groupBy(exponent)
        .agg(
            (entropy >= target.entropy * F.log(F.count("*")) - _TOLERANCE).alias(
                "flat_enough"
            ),
            (max_source_epochs > target.max_epochs + _TOLERANCE).alias(
                "repeats_too_often"
            ),
        )
    )
