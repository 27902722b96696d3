"""Tests for physical plan properties that determine whether queries scale to large, skewed tables."""

import re
from itertools import pairwise
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import setting
from vitalspark.errors import StorageError
from vitalspark.operators.features import PACKED_COLUMN
from vitalspark.plans import accuracy, care, extracts, features, quality
from vitalspark.runtime import materialize, get_shared_folder
from vitalspark.streaming.feed import monitor_codes, track_statistics
from vitalspark.streaming.runner import replay


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_query_plans(query, spark, data_dir) -> str:
    """Return the physical plans of a query's checkpoints and final result as one string."""
    plans = []
    original_checkpoint = DataFrame.checkpoint

    def record_checkpoint(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    with mock.patch.object(DataFrame, "checkpoint", record_checkpoint):
        plans.append(get_executed_plan(query(spark, data_dir)))
    return "\n".join(plans)


@pytest.mark.parametrize(
    "query",
    [
        features.patient_code_statistics,
        features.patient_features,
        features.vital_sign_table,
        features.aligned_scoring_features,
        features.patient_holdout_split,
        quality.upload_validation_report,
        quality.extract_column_profile,
        quality.code_coverage_profile,
        quality.label_leakage_screen,
        quality.feature_drift,
        quality.measurement_drift,
        quality.readmission_rate_cube,
        accuracy.prediction_outcome_metrics,
        accuracy.subgroup_performance,
        accuracy.catalog_backtest,
        accuracy.early_warning_accuracy,
        care.high_risk_worklist,
        care.expected_readmissions,
        care.daily_risk_trajectory,
        care.model_swap_impact,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(spark, small_dir, query):
    plan = collect_query_plans(query, spark, small_dir)
    assert not re.findall(
        r"Cartesian|NestedLoop|EvalPython|InPandas|InArrow|SinglePartition", plan
    )


@pytest.mark.parametrize(
    "job, first_key",
    [(track_statistics, "dataset_name"), (monitor_codes, "observed_day")],
)
def test_stream_preaggregates_before_each_shuffle(
    spark, small_dir, tmp_path, job, first_key
):
    feed = replay(
        spark, f"{small_dir}/observation_feed.parquet", f"{tmp_path}/copy", batches=1
    )
    query = job(feed, str(tmp_path)).query
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    shuffle_inputs = dict(re.findall(r"Exchange hashpartitioning\((\w+).*\n(.*)", plan))
    assert list(shuffle_inputs) == [first_key, "delivery"]
    assert (
        "partial_" in shuffle_inputs[first_key]
        and "MapInArrow" in shuffle_inputs["delivery"]
    )
    assert not re.findall(r"EvalPython|InPandas|SinglePartition|patient_name", plan)


def test_backtest_does_not_shuffle_on_code_or_input_name(spark, small_dir):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = collect_query_plans(accuracy.catalog_backtest, spark, small_dir)
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {
        "patient_num",
        "model_no",
    }


@pytest.mark.parametrize(
    "query", [accuracy.early_warning_accuracy, quality.approx_patient_counts]
)
def test_observation_scans_feed_directly_into_hash_aggregate(spark, small_dir, query):
    nodes = [
        line.lstrip(" :+-")
        for line in get_executed_plan(query(spark, small_dir)).splitlines()
    ]
    nodes = [node for node in nodes if not node.startswith(("Project", "Filter"))]
    scan_parents = [
        node
        for node, child in pairwise(nodes)
        if re.match("FileScan.*obsv_value", child)
    ]
    assert scan_parents and all(
        node.startswith("HashAggregate") for node in scan_parents
    )


def test_correlations_stay_distributed(spark, small_dir):
    assert "hashpartitioning(first" in get_executed_plan(
        quality.feature_correlations(spark, small_dir)
    )


def test_statistics_prune_columns_and_preaggregate_before_single_shuffle(
    spark, small_dir
):
    plan = get_executed_plan(features.patient_code_statistics(spark, small_dir))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "partial_count" in before_shuffle and "partial_count" not in after_shuffle
    assert (
        "PushedFilters: [IsNotNull(patient_num), IsNotNull(observation_code)]"
        in before_shuffle
    )
    columns = "patient_num:bigint,observation_code:string,obsv_value_numeric:double"
    assert f"ReadSchema: struct<{columns}>" in before_shuffle


def test_wide_rows_are_never_shuffled(spark, small_dir):
    plan = get_executed_plan(features.pivot_stats(spark, small_dir))
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning")
    assert PACKED_COLUMN in after_shuffle and PACKED_COLUMN not in before_shuffle


@pytest.mark.parametrize("query", [care.model_swap_impact, care.daily_risk_trajectory])
def test_risk_queries_use_single_file_scan(spark, small_dir, query):
    assert get_executed_plan(query(spark, small_dir)).count("FileScan") == 1


def test_top_n_limit_is_applied_per_partition(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        extracts.preview_rows(spark, small_dir)
    )
    worklist_plan = get_executed_plan(care.high_risk_worklist(spark, small_dir))
    assert re.search(r"WindowGroupLimit.*Partial", worklist_plan)


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpoint_path = (
        materialize(spark.range(3))._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    assert get_shared_folder(spark) in checkpoint_path


def test_cluster_without_shared_folder_raises_storage_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
