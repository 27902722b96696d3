"""End-to-end tests for training, publishing and scoring, including the state left after a failure."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import sample_data
from tests.support import (
    to_rows,
    assert_same_rows,
    create_observations_df,
    roc_area,
    run_sql,
)
from vitalspark.cli import main
from vitalspark.errors import MissingColumnError, ModelNotFoundError
from vitalspark.models.catalog import Catalog
from vitalspark.models.classifier import LOGISTIC, TREE, Candidate, fit_classifier
from vitalspark.models.inputs import prepare_examples
from vitalspark.models.logistic import LogisticModel
from vitalspark.models.registry import Registry, Version
from vitalspark.operators.patients import summarize
from vitalspark.plans import registry as registry_plans
from vitalspark.plans import shared_sql as shared
from vitalspark.plans.scoring import scoring_job
from vitalspark.reports.accuracy import evaluate_by_horizon, evaluate_by_version
from vitalspark.reports.care import find_changed_alerts
from vitalspark.sources.inputs import DataFolder
from vitalspark.sources.warehouse import CatalogTable, JdbcTable

CONSTANT_MODEL = LogisticModel(0.5, {})


def create_single_class_observations(spark, label):
    return create_observations_df(
        spark, [(patient, 50, "F", "HR", 70.0, label) for patient in range(30)]
    )


def test_reports_compare_tree_and_logistic_model_versions(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("vitalspark.reports.accuracy.VERSIONS_AT_ONCE", 4)
    data = DataFolder(spark, awkward_dir)
    registry = Registry.copy_of(Catalog.in_folder(data), str(tmp_path))
    version = Version()
    tree = fit_classifier(prepare_examples(summarize(data.training())), Candidate(TREE))
    registry.register(version, tree, "tree")
    catalog = registry.catalog()
    inference_df = data.inference()
    reports_df = data.read("outcome_reports")
    stored_model = catalog.load(version.model_id)

    def predict_risks(observations_df):
        predictions_pdf = tree.predict(summarize(observations_df)).toPandas()
        return (
            predictions_pdf.groupby("patient_num")
            .probability.max()
            .round(6)
            .reset_index()
        )

    def compute_expected_auc(observations_df):
        labelled_pdf = predict_risks(observations_df).merge(
            run_sql(shared.LATEST_OUTCOMES, awkward_dir).to_pandas()
        )
        return pytest.approx(roc_area(labelled_pdf.probability, labelled_pdf.outcome))

    auc_by_id = {
        row.model_id: row.roc_area
        for row in evaluate_by_version(inference_df, reports_df, catalog).collect()
    }
    assert len(auc_by_id) == 7 and auc_by_id[version.model_id] == compute_expected_auc(
        inference_df
    )
    for row in evaluate_by_horizon(
        inference_df, reports_df, stored_model, [3, 14]
    ).collect():
        assert row.roc_area == compute_expected_auc(
            inference_df.where(F.col("days_since_discharge") <= row.horizon_days)
        )
    joined_pdf = predict_risks(inference_df).merge(
        run_sql(shared.risks(), awkward_dir).to_pandas()
    )
    changed_pdf = joined_pdf[(joined_pdf.probability > 0.5) != (joined_pdf.risk > 0.5)]
    alerts_pdf = find_changed_alerts(
        inference_df, catalog.published(), stored_model
    ).toPandas()
    assert sorted(alerts_pdf.patient_num) == sorted(changed_pdf.patient_num) != []


def test_missing_weight_column_fails_before_any_write(spark, tmp_path):
    data_dir = sample_data.write_tables(tmp_path, sample_data.generate_model_tables())
    terms_path = tmp_path / "model_terms.parquet"
    pq.write_table(pq.read_table(terms_path).drop_columns("weight"), terms_path)
    with pytest.raises(MissingColumnError, match="lacks weight"):
        scoring_job(spark, data_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize("kind", ["stored", "catalog", "jdbc"])
def test_publish_overwrites_or_upserts_pointers(spark, tmp_path, kind):
    # Derby cannot compare CLOB columns, which Spark uses for strings by default.
    options = {
        "createTableColumnTypes": "model_name VARCHAR(200), latest_model_id VARCHAR(200)"
    }
    pointer_table = {
        "stored": None,
        "catalog": CatalogTable.scratch(spark, "models_info"),
        "jdbc": JdbcTable(
            spark, "jdbc:derby:memory:models;create=true", "MODELS_INFO", options
        ),
    }[kind]
    registry = Registry(spark, str(tmp_path), pointer_table)
    first = Version("Cardiac", "a")
    second = Version("Readmission", "b")
    with pytest.raises(ModelNotFoundError, match="before publishing"):
        registry.publish(first)
    for version in (first, second):
        registry.register(version, CONSTANT_MODEL, "constant")
    registry.publish(first, keep_other_names=True)
    registry.publish(second, keep_other_names=True)
    assert [
        registry.catalog().resolve(name) for name in ("Cardiac", "Readmission")
    ] == ["a", "b"]
    registry.publish(second)
    assert to_rows(registry.catalog().pointers) == [("Readmission", "b")]


def test_publish_baseline_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = to_rows(
        registry_plans.publish_baseline_model(spark, awkward_dir, str(tmp_path))
    )
    assert_same_rows(
        registry_plans.publish_baseline_model(spark, awkward_dir, str(tmp_path)),
        first_run,
    )


def test_pointer_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = registry_plans.publish_pointers_by_name(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    second_run = registry_plans.publish_pointers_by_name(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    assert sorted(row[:2] for row in second_run) == sorted(row[:2] for row in first_run)
    assert {row.change_kind for row in second_run} == {"unchanged", "kept"}


@pytest.mark.parametrize("warehouse", ["catalog", "jdbc"])
def test_train_and_score_commands_share_warehouse_pointer_table(
    spark, tmp_path, capsys, monkeypatch, warehouse
):
    monkeypatch.setattr("vitalspark.cli.build_session", lambda: spark)
    source_path = tmp_path / "extract.csv"
    jdbc_config_path = tmp_path / "connection.json"
    # The second record is intentionally malformed.
    source_path.write_text(
        f"{sample_data.HEADER}\n1,50,F,HR,70,1\n2,50,F,HR,high,1\n3,50,F,HR,80,1\n"
    )
    url = "jdbc:derby:memory:commands;create=true"
    jdbc_config_path.write_text(json.dumps({"url": url}))
    common_args = [
        str(source_path),
        str(tmp_path / "output"),
        "--format",
        "csv",
        "--pointer-table",
        "in_use",
    ]
    common_args += ["--jdbc", str(jdbc_config_path)] if warehouse == "jdbc" else []
    main(["train", *common_args, "--keep-other-names", "--run-id", "first"])
    main(["score", *common_args, "--results-table", "scored"])

    assert capsys.readouterr().out.count("Set 1 unreadable records aside") == 2
    read_table = (
        spark.table
        if warehouse == "catalog"
        else lambda name: spark.read.jdbc(url, name)
    )
    assert to_rows(read_table("in_use")) == [("Readmission", "model.first")]
    scored_df = read_table("scored").select("patient_num", "model_id")
    assert_same_rows(scored_df, [(1, "model.first"), (3, "model.first")])
