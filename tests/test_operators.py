import random
from contextlib import contextmanager
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import to_rows, assert_same_rows, roc_area
from vitalspark.operators.joins import join_lookup, salted_join
from vitalspark.operators.metrics import compute_risk_metrics
from vitalspark.operators.ordering import with_global_rank, with_running_totals
from vitalspark.runtime import create_local_dataframe
from vitalspark.sources.stored_table import StoredTable


@contextmanager
def as_if_large(spark):
    """Lower Spark's size thresholds so that small tables are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@pytest.fixture
def skewed_rows(spark):
    """Create a DataFrame where a third of the rows are duplicates with key 0 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(0, 9000, numPartitions=24).select(
        key.alias("key"), F.lit("x").alias("text")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 600, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_and_salted_joins_match_standard_join(spark, skewed_rows, lookup, how):
    expected = to_rows(skewed_rows.join(lookup, "key", how))
    with as_if_large(spark):
        assert_same_rows(join_lookup(skewed_rows, lookup, "key", how), expected)
        assert_same_rows(
            join_lookup(skewed_rows, lookup, "key", how, broadcast_bytes=0), expected
        )
        assert_same_rows(
            salted_join(skewed_rows, lookup, "key", how, rows_per_piece=100), expected
        )


def test_salting_distributes_hot_and_null_keys_across_partitions(
    spark, skewed_rows, lookup
):
    with as_if_large(spark):
        joined_df = salted_join(skewed_rows, lookup, "key", "left", rows_per_piece=100)
        partition_ids_df = joined_df.withColumn("task", F.spark_partition_id())
        partitions_per_key = dict(
            partition_ids_df.groupBy("key").agg(F.count_distinct("task")).collect()
        )
    assert min(partitions_per_key[0], partitions_per_key[None]) >= 6
    assert partitions_per_key[1] == 1


def test_reading_upserted_table_with_hot_key_uses_skew_join(spark, tmp_path):
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 5 = 0, id, 1) AS key", "id"
    )
    table = StoredTable(spark, str(tmp_path), key=["key"])
    table.add(df, "all")
    table.add(df.where("key % 10 = 0"), "some again")
    with as_if_large(spark):
        execution = table.read()._jdf.queryExecution()
        assert execution.toRdd().count() == 30_000
        assert "skew=true" in execution.executedPlan().toString()


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(3)
    group_sizes = {"hot": 400, "cold": 30, "single": 1}
    amounts = {
        name: [rng.randint(0, 9) for _ in range(size)]
        for name, size in group_sizes.items()
    }
    expected = [
        (name, position, amount, running_total, sum(values))
        for name, values in amounts.items()
        for position, (amount, running_total) in enumerate(
            zip(values, accumulate(values))
        )
    ]
    shuffled = rng.sample([row[:3] for row in expected], len(expected))
    df = create_local_dataframe(spark, shuffled, "name string, place int, amount int")
    with as_if_large(spark):
        assert_same_rows(
            with_running_totals(df, ["place"], ["amount"], ["name"]), expected
        )


def test_global_rank_is_exact_with_ties_on_first_sort_key(spark):
    df = spark.range(500).withColumn("risk", (F.col("id") % 50 == 7).cast("int"))
    with as_if_large(spark):
        result = sorted(
            with_global_rank(df, [F.desc("risk"), "id"]).collect(),
            key=lambda row: row.rank,
        )
    assert [row.id for row in result] == sorted(
        range(500), key=lambda row_id: row_id % 50 != 7
    )
    assert [(row.rank, row.row_count) for row in result] == [
        (n, 500) for n in range(1, 501)
    ]


def test_roc_auc_handles_ties_within_and_across_bins(spark):
    rng = random.Random(5)
    risks = [
        rng.choice([0.0, 1.0, 0.5, round(rng.uniform(0.498, 0.503), 5)])
        for _ in range(900)
    ]
    outcomes = [int(rng.random() < 0.1 + 0.6 * risk) for risk in risks]
    labelled_df = create_local_dataframe(
        spark, zip(risks, outcomes), "risk double, outcome int"
    )
    with as_if_large(spark):
        assert compute_risk_metrics(labelled_df).first().roc_area == pytest.approx(
            roc_area(risks, outcomes)
        )
