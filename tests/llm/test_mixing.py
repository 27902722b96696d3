from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from vitalspark.llm.mixing import (
    MixTarget,
    mix_sources,
    resample,
    compute_source_weights,
)
from vitalspark.runtime import create_local_dataframe

TOKEN_COUNTS = np.array([9e12, 8e11, 1.5e11, 5e10])
SCHEMA = "doc_id long, text string, source string"


def compute_weights(spark, target):
    totals_df = create_local_dataframe(
        spark, enumerate(map(int, TOKEN_COUNTS)), "source int, tokens long"
    )
    rows = sorted(compute_source_weights(totals_df, target).collect())
    weights = np.array([row.weight for row in rows])
    scaled_counts = TOKEN_COUNTS ** rows[0].exponent
    assert weights == pytest.approx(scaled_counts / scaled_counts.sum())
    return weights


def test_exponent_achieves_target_entropy(spark):
    weights = compute_weights(spark, MixTarget(entropy=0.8, max_epochs=1000))
    assert -(weights * np.log(weights)).sum() / np.log(4) == pytest.approx(
        0.8, abs=1e-6
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights = compute_weights(spark, MixTarget(entropy=1, max_epochs=3, budget=0.5))
    assert (
        3 - 1e-5 < (weights * 0.5 * TOKEN_COUNTS.sum() / TOKEN_COUNTS).max() <= 3 + 1e-9
    )


def test_fills_each_source_budget_with_full_epochs_and_one_partial_epoch(spark):
    sources = ["big"] * 400 + ["small"] * 40 + [None] * 25
    rows = [(n, random_text(n, 1 + n % 30), source) for n, source in enumerate(sources)]
    docs = create_local_dataframe(spark, [*rows, (999, " ", "blank")], SCHEMA)
    target = MixTarget(0.9, 4.5)
    samples = mix_sources(docs, target, block_rows=50).collect()
    total_tokens = sum(len(text.split()) for _, text, _ in rows)
    assert {row.source for row in samples} == set(sources)
    for source in set(sources):
        source_samples = [row for row in samples if row.source == source]
        assert (
            -1
            <= sum(row.n_tokens for row in source_samples)
            - source_samples[0].weight * total_tokens
            < 31
        )
        counts_by_doc = Counter(row.doc_id for row in source_samples)
        counts = [
            counts_by_doc[n]
            for n, doc_source in enumerate(sources)
            if doc_source == source
        ]
        assert max(counts) - min(counts) == 1 and (max(counts) == 1) == (
            source == "big"
        )
        assert len({(row.doc_id, row.epoch) for row in source_samples}) == len(
            source_samples
        )
        epochs = [
            row.epoch for row in sorted(source_samples, key=lambda row: row.progress)
        ]
        assert epochs == sorted(epochs) and all(
            0 <= row.progress < 1 for row in source_samples
        )
    assert_same_rows(mix_sources(docs.repartition(3), target, block_rows=50), samples)


def test_budget_cutoff_within_identical_rows_avoids_partition_skew(spark):
    docs = spark.range(6000, numPartitions=12).select(
        F.lit(1).alias("doc_id"),
        F.lit("one two three").alias("text"),
        F.lit("web").alias("source"),
    )
    samples_df = mix_sources(docs, MixTarget(budget=0.7001))
    partition_sizes = [
        count
        for _, count in samples_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4201 and max(partition_sizes) < 4201 / 2


def test_shuffles_only_block_containing_budget_cutoff(spark):
    docs = spark.range(4000, numPartitions=4).select(
        F.col("id").alias("doc_id"),
        F.lit("word").alias("text"),
        F.lit("web").alias("source"),
    )
    samples_df = mix_sources(docs, MixTarget(budget=1.5), block_rows=20)
    doc_partitions = samples_df.select("doc_id", F.spark_partition_id()).collect()
    assert len(doc_partitions) == 6000
    assert (
        sum(partition_id != doc_id // 1000 for doc_id, partition_id in doc_partitions)
        < 50
    )


def test_samples_are_unchanged_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    rows = [
        (n, random_text(n, 1 + n % 9), ["big", "big", "small", None][n % 4])
        for n in range(200)
    ]
    docs = create_local_dataframe(spark, rows, SCHEMA)
    samples = mix_sources(docs, block_rows=20).collect()
    monkeypatch.setattr(
        "vitalspark.operators.joins.fits_broadcast", lambda df, limit: False
    )
    assert_same_rows(mix_sources(docs, block_rows=20), samples)


def test_resample_keeps_every_row_once_when_target_is_already_met(spark):
    rows = [
        (*row, [None, "web"][index % 2]) for index, row in enumerate(EDGE_CASE_ROWS)
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "weight", "block", "epoch"
    )
    resampled_df = resample(docs, MixTarget(entropy=0)).cache()
    assert resampled_df.columns == docs.columns
    assert_same_rows(resampled_df.select("doc_id", "text", "source"), rows)
    assert_columns_preserved(resampled_df, "weight", "block", "epoch")


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=2, budget=3)
