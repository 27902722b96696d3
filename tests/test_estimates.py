"""Test sketch-based, resampled and fitted estimates against brute-force reference implementations."""

import numpy as np
import pytest

from tests.support import to_rows, create_observations_df, roc_area, run_sql
from vitalspark.models.logistic import LogisticModel
from vitalspark.plans import accuracy, quality
from vitalspark.plans import shared_sql as shared
from vitalspark.reports.calibration import recalibrate
from vitalspark.reports.importance import compute_permutation_importance
from vitalspark.reports.quality import (
    estimate_monthly_patient_counts,
    estimate_value_quantiles,
)
from vitalspark.reports.uncertainty import bootstrap_confidence_intervals
from vitalspark.runtime import create_local_dataframe


def create_risk_outcome_df(spark, risks, outcomes):
    rows = zip(map(float, risks), map(int, outcomes))
    return create_local_dataframe(spark, rows, "risk double, outcome int")


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    usable_pdf = run_sql(
        f"FROM {shared.BOTH_EXTRACTS} WHERE {shared.IS_USABLE}", data_dir
    ).to_pandas()
    groups = usable_pdf.groupby(["extract_name", "observation_code"]).obsv_value_numeric
    rows = to_rows(quality.approx_value_quantiles(spark, data_dir))
    assert len(rows) == 7 * groups.ngroups
    for extract, code, percentile, count, quantile in rows:
        values = groups.get_group((extract, code)).to_numpy()
        fraction = percentile / 100
        assert count == len(values) and quantile in values
        assert (values <= quantile).sum() >= (fraction - 0.001) * count - 1
        assert (values < quantile).sum() <= (fraction + 0.001) * count + 1


def test_quantiles_remain_accurate_after_sketch_compression(spark):
    df = spark.range(0, 2_000_000, numPartitions=9).selectExpr(
        "1 AS patient_num",
        "'A' AS observation_code",
        "double(id) AS obsv_value_numeric",
    )
    for row in estimate_value_quantiles({"all": df}).collect():
        assert row.value_count == 2_000_000
        assert row.quantile_value == pytest.approx(row.percentile_no * 20_000, abs=2000)


def test_approx_patient_counts_are_accurate_and_ignore_duplicates_and_order(spark):
    df = spark.range(300_000).selectExpr(
        "id AS patient_num",
        "if(id % 4 = 0, 'A', 'B') AS observation_code",
        "1.0D AS obsv_value_numeric",
        "TIMESTAMP_NTZ '2024-05-05' AS observed_at",
    )
    baseline = {row[:2]: row for row in estimate_monthly_patient_counts(df).collect()}
    for row in estimate_monthly_patient_counts(df.union(df).repartition(5)).collect():
        assert row.patients == baseline[row[:2]].patients
        assert row.patients == pytest.approx(row.row_count / 2, rel=0.03)


@pytest.mark.parametrize("separation, decimals", [(1.0, 6), (1.0, 1), (4.0, 6)])
def test_confidence_intervals_match_patient_level_bootstrap(
    spark, separation, decimals
):
    rng = np.random.default_rng(1)
    outcomes = (rng.random(1500) < 0.2).astype(int)
    risks = (1 / (1 + np.exp(-rng.normal(separation * (outcomes - 0.6))))).round(
        decimals
    )

    def compute_metrics(indices):
        is_correct = (risks[indices] > 0.5) == outcomes[indices]
        recall = is_correct[outcomes[indices] == 1].mean()
        return is_correct.mean(), recall, roc_area(risks[indices], outcomes[indices])

    bootstrap_metrics = [
        compute_metrics(rng.integers(0, 1500, 1500)) for _ in range(1000)
    ]
    lower, upper = np.percentile(bootstrap_metrics, [2.5, 97.5], axis=0)
    risk_outcome_df = create_risk_outcome_df(spark, risks, outcomes)
    rows = bootstrap_confidence_intervals(risk_outcome_df).collect()
    assert [row.estimate for row in rows] == pytest.approx(
        compute_metrics(np.arange(1500)), abs=1e-12
    )
    for row, low, high in zip(rows, lower, upper, strict=True):
        assert row[2:] == pytest.approx((low, high), abs=(high - low) / 8)
    assert (
        bootstrap_confidence_intervals(risk_outcome_df.repartition(7)).collect() == rows
    )


def test_undefined_metrics_have_no_interval(spark, empty_dir):
    undefined_metrics = [("recall", None, None, None), ("roc_area", None, None, None)]
    empty_input_rows = to_rows(accuracy.metric_confidence_intervals(spark, empty_dir))
    assert empty_input_rows == [("accuracy", None, None, None), *undefined_metrics]
    all_negative_rows = to_rows(
        bootstrap_confidence_intervals(
            create_risk_outcome_df(spark, [0.5, 0.1], [0, 0])
        )
    )
    assert all_negative_rows == [("accuracy", 1.0, 1.0, 1.0), *undefined_metrics]


@pytest.mark.parametrize(
    "risks, outcomes",
    [
        ([0.0, 0.1, 0.3, 0.3, 0.6, 0.9, 1.0], [0, 0, 1, 0, 0, 1, 0]),
        ([0.1, 0.49, 0.51, 0.9], [0, 0, 1, 1]),
        ([0.0, 0.0, 1.0], [1, 1, 0]),
        ([0.2, 0.2, 0.2], [0, 1, 0]),
        ([0.7], [0]),
    ],
    ids=["mixed", "separated", "reversed", "constant", "single"],
)
def test_recalibration_minimizes_regularized_log_loss(spark, risks, outcomes):
    fit = recalibrate(create_risk_outcome_df(spark, risks, outcomes)).first()
    clipped_risks = np.clip(risks, 1e-6, 1 - 1e-6)
    y = np.array(outcomes)
    x = np.column_stack([np.log(clipped_risks / (1 - clipped_risks)), np.ones(len(y))])
    coefficients = np.array([fit.slope, fit.intercept])
    p = 1 / (1 + np.exp(-x @ coefficients))
    gradient = x.T @ (p - y) / len(y) + 2e-6 * coefficients
    hessian = (x.T * p * (1 - p)) @ x / len(y) + 2e-6 * np.eye(2)
    assert np.abs(np.linalg.solve(hessian, gradient)).max() < 1e-5
    losses = [
        np.logaddexp(0, (1 - 2 * y) * logit).mean()
        for logit in (x[:, 0], x @ coefficients)
    ]
    assert [fit.log_loss_before, fit.log_loss_after] == pytest.approx(losses)
    assert fit.patients == len(y)


def test_recalibration_reduces_log_loss_and_handles_empty_input(
    spark, small_dir, empty_dir
):
    (fit,) = accuracy.probability_recalibration(spark, small_dir).collect()
    assert fit.log_loss_after < fit.log_loss_before
    assert accuracy.probability_recalibration(spark, empty_dir).count() == 0


def test_permutation_importance_matches_numpy_reference(spark):
    rng = np.random.default_rng(2)
    values = rng.normal(size=(1200, 3))
    weights = np.array([2.0, 0.7, -0.1])
    outcomes = (rng.logistic(values @ weights) > 0).astype(int)
    rows = [
        (n, 50, "F", "ABC"[c], float(v), None) for (n, c), v in np.ndenumerate(values)
    ]
    reports_df = create_local_dataframe(
        spark,
        [(n, n, int(outcome), 0) for n, outcome in enumerate(outcomes)],
        "report_id bigint, patient_num bigint, readmission_flg int, reported_at int",
    )
    terms = {f"OBS_MEAN_{code}": float(weight) for code, weight in zip("ABC", weights)}
    model = LogisticModel(0.0, {**terms, "OBS_MAX_ABSENT": 1.0, "OBS_MAX_READ": 1.0})
    result = sorted(
        to_rows(
            compute_permutation_importance(
                create_observations_df(spark, rows), reports_df, model
            )
        )
    )

    baseline_auc = roc_area(values @ weights, outcomes)
    auc_drops = {"ABSENT": 0}
    for code, contribution in zip("ABC", (values * weights).T):
        permuted_logits = (
            values @ weights - contribution + rng.permutation(contribution)
            for _ in range(60)
        )
        permuted_auc = np.mean(
            [roc_area(logits, outcomes) for logits in permuted_logits]
        )
        auc_drops[code] = pytest.approx(baseline_auc - permuted_auc, abs=0.02)
    assert result == [
        (code, pytest.approx(baseline_auc, abs=1e-5), auc_drops[code])
        for code in sorted(auc_drops)
    ]
    rerun_df = compute_permutation_importance(
        create_observations_df(spark, rows[::-1]), reports_df, model
    )
    assert sorted(to_rows(rerun_df)) == result


def test_permutation_importance_lists_model_codes_even_for_empty_input(
    spark, awkward_dir, empty_dir
):
    rows = accuracy.permutation_importance(spark, awkward_dir).collect()
    auc_drops = {row.observation_code: row.roc_area_drop for row in rows}
    assert auc_drops["RETIRED"] == 0 and "BP_READING" not in auc_drops
    empty_input_rows = to_rows(accuracy.permutation_importance(spark, empty_dir))
    assert sorted(empty_input_rows) == [
        (code, None, None) for code in sorted(auc_drops)
    ]
