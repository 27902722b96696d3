"""Tests for reports, using small datasets with hand-computed expected results."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tests import sample_data
from tests.support import (
    assert_same_rows,
    create_observations_df,
    create_outcome_reports_df,
)
from vitalspark.models.classifier import BOOSTED, Candidate, fit_classifier
from vitalspark.models.explanations import get_top_contributions
from vitalspark.models.inputs import prepare_examples
from vitalspark.models.logistic import LogisticModel
from vitalspark.operators.features import build_feature_rows
from vitalspark.operators.patients import summarize
from vitalspark.plans.incremental import outcome_merge
from vitalspark.reports.accuracy import compute_decile_calibration
from vitalspark.reports.care import compute_daily_risks
from vitalspark.reports.dependence import compute_partial_dependence
from vitalspark.reports.drift import compute_feature_drift, compute_measurement_drift
from vitalspark.reports.history import compute_correlations, build_readmission_rate_cube
from vitalspark.reports.importance import compute_permutation_importance
from vitalspark.runtime import create_local_dataframe

# A single boosted tree that separates the classes outputs margins of -1 and 1, giving these risks.
LOW, HIGH = (round(1 / (1 + math.exp(-2 * margin)), 6) for margin in (-1, 1))


def create_readings_df(spark, *rows):
    """Create an observations DataFrame from (patient, code, value) tuples."""
    return create_observations_df(
        spark, [(patient, 50, "F", *reading, 0) for patient, *reading in rows]
    )


@pytest.fixture(scope="module")
def ward(spark):
    """Create observations where odd-numbered patients are readmitted and only max heart rate is predictive."""
    heart_rates = {0: (70.0, 70.0, 40.0), 1: (100.0, 40.0, 40.0)}
    rows = [
        (n, 50, "F", "HR", rate, n % 2)
        for n in range(400)
        for rate in heart_rates[n % 2]
    ]
    rows += [(n, 50, "F", "BP", float(n // 2), n % 2) for n in range(400)]
    return create_observations_df(spark, rows)


@pytest.fixture(scope="module")
def boosted(ward):
    return fit_classifier(
        prepare_examples(summarize(ward)), Candidate(BOOSTED, {"maxIter": 1})
    )


@pytest.mark.parametrize("family", ["logistic", "boosted"])
def test_daily_risk_uses_all_observations_to_date(spark, boosted, family):
    model = boosted if family == "boosted" else LogisticModel(-8.0, {"OBS_MAX_HR": 0.1})
    readings = [
        (1, "HR", 60.0),
        (2, "HR", None),
        (3, "HR", 100.0),
        (4, "BP", 9.0),
        (5, "HR", 50.0),
    ]
    rows = [
        (7, 50, "F", code, value, datetime(2025, 1, day))
        for day, code, value in readings
    ]
    schema = (
        "patient_num long, age int, gender_name string, observation_code string,"
        " obsv_value_numeric double, observed_at timestamp_ntz"
    )
    observations_df = create_local_dataframe(
        spark, [*rows, (7, 50, "F", "HR", 999.0, None)], schema
    )
    expected = [(1, LOW, None, False), (3, HIGH, LOW, True)]
    expected += [(4, HIGH, HIGH, False), (5, HIGH, HIGH, False)]
    assert_same_rows(
        compute_daily_risks(observations_df, model),
        [(7, date(2025, 1, day), *rest) for day, *rest in expected],
    )


def test_permuting_only_predictive_code_drops_boosted_auc_to_chance(
    spark, ward, boosted
):
    importance_df = compute_permutation_importance(
        ward, create_outcome_reports_df(spark, [0, 1] * 200), boosted
    )
    assert sorted(importance_df.collect()) == [
        ("BP", 1, 0),
        ("HR", 1, pytest.approx(0.5, abs=0.05)),
    ]


def test_boosted_partial_dependence_varies_only_with_used_feature(ward, boosted):
    curves_df = compute_partial_dependence(summarize(ward), boosted, [50, 55])
    assert_same_rows(
        curves_df.where(
            "feature_name IN ('AGE', 'OBS_MAX_HR', 'OBS_MAX_BP')"
        ).selectExpr("* EXCEPT (mean_probability)", "round(mean_probability, 6)"),
        [
            ("AGE", 50, 400, 50.0, 0.5),
            ("AGE", 55, 400, 50.0, 0.5),
            ("OBS_MAX_BP", 50, 400, 99.0, 0.5),
            ("OBS_MAX_BP", 55, 400, 109.0, 0.5),
            ("OBS_MAX_HR", 50, 400, 70.0, LOW),
            ("OBS_MAX_HR", 55, 400, 100.0, HIGH),
        ],
    )


def test_partial_dependence_preserves_other_terms_with_extreme_value(spark):
    readings_df = create_readings_df(
        spark, (1, "A", 1e30), (1, "B", 2.0), (2, "A", 1.0), (3, "B", 2.0)
    )
    model = LogisticModel(
        -1.0, {"OBS_MAX_A": 1.0, "OBS_MAX_B": 1.0, "OBS_MAX_NEVER": 1.0}
    )
    higher_risk, lower_risk = (1 / (1 + math.exp(-logit)) for logit in (2, 1))
    assert_same_rows(
        compute_partial_dependence(summarize(readings_df), model, [50]),
        [
            ("OBS_MAX_A", 50, 2, 1.0, (higher_risk + 0.5 + higher_risk) / 3),
            ("OBS_MAX_B", 50, 2, 2.0, (1 + higher_risk + lower_risk) / 3),
        ],
    )


def test_top_contributions_are_positive_weighted_deviations_from_mean(spark):
    readings_df = create_readings_df(
        spark, (1, "A", 10.0), (1, "B", 4.0), (2, "A", 2.0), (2, "C", 6.0)
    )
    model = LogisticModel(-10.0, {"OBS_MAX_A": 1.0, "OBS_MAX_B": 3.0, "OBS_MAX_C": 0.5})
    assert_same_rows(
        get_top_contributions(summarize(readings_df, labelled=False), model),
        [(1, 1, "OBS_MAX_B", 4.0, 6.0), (1, 2, "OBS_MAX_A", 10.0, 4.0)],
    )


def test_measurement_and_feature_drift(spark):
    training_df = create_readings_df(
        spark, (1, "A", 1.0), (2, "A", 2.0), (3, "A", 3.0), (3, "GONE", 3.0)
    )
    inference_df = create_readings_df(
        spark, (4, "A", 3.0), (5, "A", 5.0), (5, "NEW", 8.0)
    )
    assert_same_rows(
        compute_measurement_drift(training_df, inference_df),
        [("A", 3, 2, 2 / 3), ("GONE", 1, 0, None), ("NEW", 0, 1, None)],
    )
    assert_same_rows(
        compute_feature_drift(training_df, inference_df).where(
            "feature_name LIKE 'OBS_MAX%'"
        ),
        [
            ("OBS_MAX_A", "both", 3, 2, 2.0, 4.0, 2.0),
            ("OBS_MAX_GONE", "training_only", 1, 0, 1.0, 0.0, -1 / math.sqrt(3)),
            ("OBS_MAX_NEW", "inference_only", 0, 1, 0.0, 4.0, None),
        ],
    )


def test_decile_calibration_for_twenty_patients(spark):
    rows = [(n, 1 - n / 20, int(n in (0, 1, 2, 19))) for n in range(20)]
    labelled_df = create_local_dataframe(
        spark, rows, "patient_num int, risk double, outcome int"
    )
    assert_same_rows(
        compute_decile_calibration(labelled_df).where("decile IN (1, 2, 3, 10)"),
        [
            (1, 2, 2, 0.975, 1.0, 5.0, 0.5),
            (2, 2, 1, 0.875, 0.5, 2.5, 0.75),
            (3, 2, 0, 0.775, 0.0, 0.0, 0.75),
            (10, 2, 1, 0.075, 0.5, 2.5, 1.0),
        ],
    )


def test_cube_counts_distinct_patients_per_group(spark):
    rows = [(1, 69, "F", "flu", 1), (1, 70, "F", "flu", 0), (2, 71, "F", "flu", 0)]
    schema = "patient_num int, age int, gender_name string, condition_name string, readmission_flg int"
    cube_df = build_readmission_rate_cube(
        create_local_dataframe(spark, [*rows, (3, 72, "F", "flu", None)], schema)
    )
    assert_same_rows(
        cube_df.where("rolled_up IN (3, 7)").drop("gender_name", "condition_name"),
        [(3, 60, 1, 1, 1, 1.0), (3, 70, 3, 2, 1, 0.5), (7, None, 3, 2, 1, 0.5)],
    )


def test_outcome_merge_relabels_training_rows_and_inserts_inference_rows(
    spark, tmp_path
):
    def make_row(patient, label):
        return (patient, 50, "F", "HR", 70.0, label)

    tables = {
        "train_observations": [make_row(1, 0), make_row(1, 1), make_row(2, 0)],
        "infer_observations": [make_row(3, None), make_row(4, None)],
        "outcome_reports": [
            (report_id, patient, flag, datetime(2025, 3, report_id))
            for report_id, (patient, flag) in enumerate(
                [(1, 1), (3, 1), (3, 0), (4, None)], 1
            )
        ],
    }
    merged_df = outcome_merge(spark, sample_data.write_tables(tmp_path, tables))
    assert_same_rows(merged_df, [(1, 1, 2, 1, 0), (2, 0, 1, 0, 0), (3, 0, 1, 0, 1)])


def test_correlations_across_multiple_blocks(spark):
    ages = [30, 50, 40, 80]
    heart_rates = [60.0, 90.0, 65.0, 70.0]
    observations_df = create_observations_df(
        spark, [(n, ages[n], "F", "HR", heart_rates[n], 0) for n in range(4)]
    )
    correlations = compute_correlations(
        build_feature_rows(summarize(observations_df)), block_cells=10
    ).collect()
    by_pair = {row[:2]: row.correlation for row in correlations}
    assert len(correlations) == len(by_pair) == 10
    assert by_pair["AGE", "OBS_MIN_HR"] == pytest.approx(
        np.corrcoef(ages, heart_rates)[0, 1]
    )
    assert by_pair["OBS_MEAN_HR", "OBS_MIN_HR"] == pytest.approx(1)
    assert by_pair["AGE", "READMISSION_FLG"] is None
