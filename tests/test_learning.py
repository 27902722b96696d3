"""Tests for fitted models, using NumPy reference implementations and holdout metrics."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import sample_data
from tests.support import (
    Stopped,
    to_rows,
    assert_same_rows,
    assert_scores_match_feature_rows,
    compute_holdout_auc,
    create_observations_df,
    roc_area,
    run_sql,
    setting,
    stop_before_completing,
)
from vitalspark.functions.sampling import assign_fold
from vitalspark.models import classifier as families
from vitalspark.models.classifier import Candidate, Classifier, fit_classifier
from vitalspark.models.explanations import explain_predictions
from vitalspark.models.inputs import InputLayout, prepare_examples
from vitalspark.models.registry import Registry, Version
from vitalspark.models.trees import BOOSTING_PARAMS, fit_boosted_trees, count_trees
from vitalspark.models.validation import (
    predict_out_of_fold,
    predict_unlabelled_patients,
)
from vitalspark.operators.patients import summarize
from vitalspark.plans import learning
from vitalspark.plans import shared_sql as shared
from vitalspark.schema import ROW_COLUMNS
from vitalspark.sources.inputs import DataFolder

PARAMETRIZE_FAMILIES = pytest.mark.parametrize(
    "candidate",
    [
        Candidate(families.LOGISTIC, {"regParam": 0.1, "maxIter": 10}),
        Candidate(families.TREE),
        Candidate(families.FOREST, {"numTrees": 3}),
        Candidate(families.BOOSTED, {"maxIter": 2}),
        Candidate(families.BASELINE),
    ],
    ids=lambda candidate: candidate.family,
)


def build_input_matrix(data_dir: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Build the model input matrix and labels without Spark."""
    rows = run_sql(
        shared.select_feature_rows("train_observations"), data_dir
    ).to_pandas()
    long_pdf = run_sql(
        shared.select_patient_features("train_observations"), data_dir
    ).to_pandas()
    wide_pdf = long_pdf.pivot(
        index="patient_num", columns="feature_name", values="feature_value"
    )
    gender_dummies = pd.get_dummies(
        rows.gender_name, prefix="GENDER_NAME", prefix_sep="="
    )
    parts = [
        rows.age.rename("AGE"),
        gender_dummies,
        wide_pdf.loc[rows.patient_num].reset_index(drop=True),
    ]
    return pd.concat(parts, axis=1).astype(float), (rows.readmission_flg == 1).to_numpy(
        int
    )


def fit_reference_ridge(inputs: pd.DataFrame, labels: np.ndarray) -> dict[str, float]:
    scaled = (
        (inputs - inputs.mean()) / inputs.std().where(lambda s: s >= 1e-9)
    ).fillna(0)
    design = scaled.assign(INTERCEPT=1.0)
    x = design.to_numpy()
    weights = np.zeros(design.shape[1])
    penalty = np.diag([0.01] * scaled.shape[1] + [0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - labels) / len(x) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + penalty, gradient)
    return dict(zip(design.columns, weights))


def create_noise_observations(spark, num_patients=300):
    """Create observations with random labels that are independent of the measurements."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, num_patients).tolist()
    rows = [
        (n, 50, "F", code, rng.normal(), y)
        for n, y in enumerate(labels)
        for code in "ABCDE"
    ]
    return create_observations_df(spark, rows)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_logistic_weights_match_numpy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    weights = dict(to_rows(learning.logistic_regression_fit(spark, data_dir)))
    assert weights == pytest.approx(
        fit_reference_ridge(*build_input_matrix(data_dir)), abs=2e-4
    )


def test_feature_elimination_halves_inputs_until_top_ten_remain(spark, small_dir):
    inputs, labels = build_input_matrix(small_dir)
    remaining = set(inputs.columns)
    for _, step in (
        learning.feature_elimination(spark, small_dir).toPandas().groupby("round_no")
    ):
        assert set(step.input_name) == remaining
        reference_weights = fit_reference_ridge(inputs[step.input_name], labels)
        expected = [reference_weights[name] for name in step.input_name]
        assert step.weight.tolist() == pytest.approx(expected, abs=2e-4)
        remaining = set(step.input_name[step.kept])
        assert len(remaining) == max(10, -(-len(step) // 2))
        assert not (
            step.weight[~step.kept].abs() > step.weight[step.kept].abs().min()
        ).any()
    assert len(step) == 10


@pytest.mark.parametrize(
    "folder, has_signal", [("awkward_dir", False), ("medium_dir", True)]
)
def test_tree_node_counts_match_split_rules(spark, request, folder, has_signal):
    data_dir = request.getfixturevalue(folder)
    inputs, labels = build_input_matrix(data_dir)
    node_masks = {1: np.ones(len(labels), bool)}
    probabilities = np.zeros(len(labels))
    for node in sorted(learning.decision_tree_rules(spark, data_dir).collect()):
        mask = node_masks.pop(node.node_id)
        assert (node.row_count, node.positives) == (mask.sum(), labels[mask].sum())
        probabilities[mask] = node.positives / node.row_count
        if node.input_name is not None:
            left = inputs[node.input_name].to_numpy() <= node.threshold
            node_masks[2 * node.node_id], node_masks[2 * node.node_id + 1] = (
                mask & left,
                mask & ~left,
            )
    assert not node_masks and node.node_id < 64
    if has_signal:
        assert roc_area(probabilities, labels) > 0.7


def test_leaderboard_selects_highest_auc_across_families(spark, medium_dir):
    leaderboard = learning.model_selection_leaderboard(spark, medium_dir).toPandas()
    assert leaderboard.candidate_no.tolist() == list(range(len(leaderboard)))
    assert (leaderboard.family[0], leaderboard.mean_roc_area[0]) == ("baseline", 0.5)
    assert leaderboard[1:].groupby("family").settings.nunique().tolist() == [2, 2, 2, 2]
    assert leaderboard.index[leaderboard.selected].tolist() == [
        leaderboard.mean_roc_area.idxmax()
    ]
    assert 0.72 < leaderboard.mean_roc_area.max() < 0.9


@pytest.mark.parametrize(
    "query", [learning.random_forest_model, learning.boosted_trees_model]
)
def test_ensembles_replace_previous_model_and_exceed_min_auc(
    spark, empty_dir, medium_dir, tmp_path, query
):
    query(spark, empty_dir, str(tmp_path))
    scores_df = query(spark, medium_dir, str(tmp_path))
    assert_scores_match_feature_rows(scores_df, "train_observations", medium_dir)
    assert compute_holdout_auc(scores_df) > 0.7
    assert "OBS_MAX_HR " in max(tmp_path.glob("*/inputs.json")).read_text()


def test_boosting_stops_early_on_random_labels(spark):
    boosted = fit_boosted_trees(
        prepare_examples(summarize(create_noise_observations(spark)))
    )
    assert 1 <= count_trees(boosted) < BOOSTING_PARAMS["maxIter"] / 2


@PARAMETRIZE_FAMILIES
def test_extreme_value_predictions_match_after_save_and_load(
    spark, tmp_path, candidate
):
    outliers = [
        (0, 50, "F", "A", value, 0) for value in (1.7e308, 1.7e308, -1.7e308, 1.0)
    ]
    summary = summarize(
        create_noise_observations(spark, 40).union(
            create_observations_df(spark, outliers)
        )
    ).materialized()
    classifier = fit_classifier(prepare_examples(summary), candidate)
    predictions = classifier.predict(summary).collect()
    assert sum(0 <= row.probability <= 1 for row in predictions) == 40
    registry = Registry(spark, str(tmp_path))
    version = Version()
    registry.register(version, classifier, "absurd")
    assert_same_rows(
        registry.catalog().load(version.model_id).model.predict(summary), predictions
    )


def test_interrupted_save_preserves_previous_model(spark, tmp_path):
    first, second = (
        Classifier(InputLayout((), ()), constant=probability)
        for probability in (0.0, 1.0)
    )
    model_dir = str(tmp_path / "model")
    first.save(spark, model_dir)
    with stop_before_completing("model"), pytest.raises(Stopped):
        second.save(spark, model_dir)
    assert Classifier.load(spark, model_dir) == first
    second.save(spark, model_dir)
    assert Classifier.load(spark, model_dir) == second


def test_random_forest_is_independent_of_cluster_size(spark, monkeypatch):
    def fit_and_predict(cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with setting(spark, "spark.sql.shuffle.partitions", cores):
            summary = summarize(create_noise_observations(spark).repartition(cores))
            return to_rows(fit_classifier(prepare_examples(summary)).predict(summary))

    assert_same_rows(fit_and_predict(1), fit_and_predict(7))


def test_training_reads_cached_vectors_without_reconversion(spark):
    with families.training_set(
        prepare_examples(summarize(create_noise_observations(spark, 30)))
    ) as training:
        plan = training.vectors.select("*")._jdf.queryExecution().optimizedPlan()
        assert (
            plan.nodeName() == "InMemoryRelation"
            and "inputs" not in training.vectors.columns
        )


def create_sparse_observations(spark):
    """Create observations where each patient has only one of twelve codes."""
    rows = [(n, 50, "F", f"C{n % 12}", n % 7 - 3.0, int(n % 7 > 3)) for n in range(120)]
    return create_observations_df(spark, rows)


def test_sparse_training_vectors_omit_unmeasured_codes(spark):
    examples = prepare_examples(summarize(create_sparse_observations(spark)))
    with families.training_set(examples) as training:
        vectors = dict(training.vectors.select("patient_num", "features").collect())
    assert max(len(vector.values) for vector in vectors.values()) == 5
    inputs = dict(examples.rows.select("patient_num", "inputs").collect())
    assert {
        patient: vector.toArray().tolist() for patient, vector in vectors.items()
    } == inputs


@PARAMETRIZE_FAMILIES
def test_sparse_and_dense_vectors_produce_same_predictions(
    spark, monkeypatch, candidate
):
    examples = prepare_examples(summarize(create_sparse_observations(spark)))
    sparse_model = fit_classifier(examples, candidate)
    monkeypatch.setattr(
        families,
        "_compact_vectors",
        lambda dataset: families.with_feature_vectors(dataset.rows),
    )
    dense_model = fit_classifier(examples, candidate)
    assert_same_rows(
        sparse_model.apply(examples.rows), dense_model.apply(examples.rows)
    )


def test_inputs_are_imputed_and_clipped_without_elementwise_transform(spark):
    rows = [(1, None, "F", "A", 1e200, 0), (2, 50, None, "B", -2.0, 1)]
    summary = summarize(create_observations_df(spark, rows))
    encoded_df = Classifier(InputLayout.discover(summary)).encode(summary)
    assert dict(encoded_df.select("patient_num", "inputs").collect()) == {
        1: [0.0, 0.0, 1.0, *[1e100, 0.0] * 3],
        2: [50.0, 1.0, 0.0, *[0.0, -2.0] * 3],
    }
    plan = encoded_df._jdf.queryExecution().optimizedPlan().toString()
    assert "lambdafunction(greatest" not in plan and "coalesce(lambda" not in plan


def test_out_of_fold_predictions_cover_every_row(spark, medium_dir):
    scores_df = learning.out_of_fold_predictions(spark, medium_dir)
    expected = run_sql(shared.select_feature_rows("train_observations"), medium_dir)
    assert_same_rows(scores_df.select(*ROW_COLUMNS), expected)
    scores_pdf = scores_df.toPandas()
    assert set(scores_pdf.fold_no) == {0, 1, 2}
    assert scores_pdf.groupby("patient_num").fold_no.nunique().max() == 1
    assert 0.72 < roc_area(scores_pdf.probability, scores_pdf.readmission_flg) < 0.9


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    observations_df = create_noise_observations(spark, 3000)
    scores_df = predict_out_of_fold(observations_df)
    scores_pdf = scores_df.toPandas()
    assert roc_area(
        scores_pdf.probability, scores_pdf.readmission_flg
    ) == pytest.approx(0.5, abs=0.05)

    label = F.col("readmission_flg")
    flipped_label = F.when(assign_fold(3) == 0, 1 - label).otherwise(label)
    rescored_df = predict_out_of_fold(
        observations_df.withColumn("readmission_flg", flipped_label)
    )
    before_df, after_df = (
        df.where("fold_no = 0").drop("readmission_flg")
        for df in (scores_df, rescored_df)
    )
    assert_same_rows(after_df, before_df)


def test_null_labels_are_not_treated_as_negative(spark):
    rows = [(1, 5, "F", "HR", 1.0, 1), (1, 5, "F", "HR", 1.0, None)]
    rows += [(2, None, None, "HR", 1.0, None), (2, 0, "0", "HR", 1.0, None)]
    assert (
        to_rows(predict_unlabelled_patients(create_observations_df(spark, rows)))
        == [(2, 0, "0", 1.0, 1)] * 2
    )


def test_known_outcome_training_scores_only_unlabelled_patients(spark, large_dir):
    expected_sql = f"""
        SELECT * EXCLUDE (readmission_flg) FROM {shared.select_feature_rows("train_observations")}
        ANTI JOIN (FROM train_observations WHERE readmission_flg IS NOT NULL) USING (patient_num)"""
    scores_df = learning.known_outcome_training(spark, large_dir)
    assert_same_rows(
        scores_df.drop("probability", "prediction"), run_sql(expected_sql, large_dir)
    )
    labelled_pdf = scores_df.toPandas().merge(
        run_sql(shared.LATEST_OUTCOMES, large_dir).to_pandas()
    )
    assert roc_area(labelled_pdf.probability, labelled_pdf.outcome) > 0.62


def test_backtest_trains_only_on_earlier_quarters(spark, tmp_path):
    def make_row(patient, label, month):
        observed_at = month and datetime(2024, month, 1)
        return (
            patient,
            50,
            "F",
            "HR",
            70.0,
            label,
            None,
            None,
            None,
            None,
            observed_at,
        )

    rows = [
        make_row(1, 1, 3),
        make_row(2, 1, 1),
        make_row(2, 1, 4),
        make_row(3, 0, 12),
        make_row(4, 0, None),
    ]
    data_dir = sample_data.write_tables(tmp_path, {"train_observations": rows})
    scored = sorted(learning.scheduled_retraining_backtest(spark, data_dir).collect())
    actual = [
        (r.quarter_start.month, r.patient_num, r.training_rows, r.probability)
        for r in scored
    ]
    assert actual == [(4, 2, 1, 1.0), (10, 3, 2, 1.0)]


def test_quarterly_retraining_exceeds_min_auc(spark, medium_dir):
    scores_pdf = learning.scheduled_retraining_backtest(spark, medium_dir).toPandas()
    assert roc_area(scores_pdf.probability, scores_pdf.readmission_flg) > 0.7


@PARAMETRIZE_FAMILIES
def test_registry_round_trip_preserves_predictions(
    spark, awkward_dir, tmp_path, candidate
):
    data = DataFolder(spark, awkward_dir)
    registry = Registry(spark, str(tmp_path))
    version = Version()
    classifier = fit_classifier(prepare_examples(summarize(data.training())), candidate)
    registry.register(version, classifier, "round trip")
    summary = summarize(data.inference().replace("Male", "Never seen"), labelled=False)
    loaded = registry.catalog().load(version.model_id).model
    assert_same_rows(loaded.predict(summary), classifier.predict(summary))
    assert (
        registry.catalog().load_classifier(version.model_id).layout == classifier.layout
    )


def test_selected_model_contributions_sum_to_delta_from_baseline(spark, small_dir):
    explanations_pdf = learning.selected_model_explanations(spark, small_dir).toPandas()
    grouped = explanations_pdf.groupby(["patient_num", "age", "gender_name"])
    deltas = grouped.probability.first() - grouped.typical_probability.first()
    assert grouped.contribution.sum().tolist() == pytest.approx(
        deltas.tolist(), abs=1e-9
    )
    expected_count = run_sql(
        shared.select_measured_patients("infer_observations"), small_dir
    ).num_rows
    assert explanations_pdf.patient_num.nunique() == expected_count


def test_only_code_used_by_model_has_nonzero_contribution(spark):
    rows = [
        (n, 50, "F", "SIGNAL", float(n % 4 == 0), int(n % 4 == 0)) for n in range(40)
    ]
    rows += [(n, 50, "F", "OTHER", float(n % 7), int(n % 4 == 0)) for n in range(40)]
    summary = summarize(create_observations_df(spark, rows))
    examples = prepare_examples(summary)
    tree = fit_classifier(examples, Candidate(families.TREE))
    explanations_df = explain_predictions(
        summary, tree, [mean for mean, _ in examples.moments()]
    )
    nonzero_df = explanations_df.where(F.col("contribution") != 0)
    assert_same_rows(
        nonzero_df.select("patient_num", "factor_name", "contribution", "probability"),
        [(n, "SIGNAL", 1.0, 1.0) for n in range(0, 40, 4)],
    )


def test_logistic_explanations_match_numpy_reference(spark):
    summary = summarize(create_noise_observations(spark, 30))
    examples = prepare_examples(summary)
    classifier = fit_classifier(
        examples, Candidate(families.LOGISTIC, {"regParam": 0.1})
    )
    baseline_inputs = np.array([mean for mean, _ in examples.moments()])
    patient_inputs = np.array(examples.rows.where("patient_num = 3").first().inputs)
    codes = np.array(["", "", *(feature.code for feature in classifier.features)])

    def predict_probability(active_codes):
        inputs = np.where(
            np.isin(codes, list(active_codes)), patient_inputs, baseline_inputs
        )
        return 1 / (
            1
            + np.exp(
                -classifier.model.intercept - classifier.model.coefficients.dot(inputs)
            )
        )

    def compute_contribution(code):
        paths = (order[: order.index(code) + 1] for order in ("ABCDE", "EDCBA"))
        return float(
            np.mean(
                [
                    predict_probability(path) - predict_probability(path[:-1])
                    for path in paths
                ]
            )
        )

    explanations_df = explain_predictions(summary, classifier, baseline_inputs.tolist())
    assert "UDF" not in explanations_df._jdf.queryExecution().optimizedPlan().toString()
    assert_same_rows(
        explanations_df.where("patient_num = 3").select("factor_name", "contribution"),
        [
            ("age", 0.0),
            ("gender_name", 0.0),
            *((code, compute_contribution(code)) for code in "ABCDE"),
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        learning.logistic_regression_fit,
        learning.feature_elimination,
        learning.random_forest_model,
        learning.boosted_trees_model,
        learning.out_of_fold_predictions,
        learning.known_outcome_training,
        learning.scheduled_retraining_backtest,
        learning.selected_model_explanations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert to_rows(query(spark, empty_dir)) == []


def test_empty_input_returns_root_only_tree_and_selects_baseline(spark, empty_dir):
    assert to_rows(learning.decision_tree_rules(spark, empty_dir)) == [
        (1, None, None, 0, 0)
    ]
    leaderboard = learning.model_selection_leaderboard(spark, empty_dir).collect()
    assert {row.mean_roc_area for row in leaderboard} == {None}
    assert [row.family for row in leaderboard if row.selected] == ["baseline"]
