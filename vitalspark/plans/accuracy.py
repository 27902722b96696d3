"""Evaluation of the published model on the inference extract against reported outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.jobs.baseline import count_classes
from vitalspark.models.catalog import Catalog
from vitalspark.operators.metrics import compare_scorers
from vitalspark.operators.outcomes import with_outcomes
from vitalspark.reports import accuracy
from vitalspark.reports.calibration import recalibrate
from vitalspark.reports.importance import compute_permutation_importance
from vitalspark.reports.uncertainty import bootstrap_confidence_intervals
from vitalspark.sources.inputs import DataFolder


def _load_labelled_risks(data: DataFolder) -> DataFrame:
    risks = Catalog.in_folder(data).published().risks(data.inference())
    return with_outcomes(risks, data.read("outcome_reports"))


def prediction_outcome_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, ratios and ROC AUC for the model and majority-class baseline."""
    data = DataFolder(spark, data_dir)
    risk_exprs = {
        "model": F.col("risk"),
        "baseline": F.lit(count_classes(data.training()).majority),
    }
    return compare_scorers(
        _load_labelled_risks(data).withColumns(risk_exprs), list(risk_exprs)
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for choosing an alert threshold."""
    return accuracy.compute_roc_curve(_load_labelled_risks(DataFolder(spark, data_dir)))


def risk_decile_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed readmission rates per risk decile."""
    return accuracy.compute_decile_calibration(
        _load_labelled_risks(DataFolder(spark, data_dir))
    )


def subgroup_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate model performance by gender, age band and condition."""
    data = DataFolder(spark, data_dir)
    return accuracy.evaluate_by_subgroup(_load_labelled_risks(data), data.inference())


def catalog_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every stored model version on the same patients."""
    data = DataFolder(spark, data_dir)
    catalog = Catalog.in_folder(data)
    return accuracy.evaluate_by_version(
        data.inference(), data.read("outcome_reports"), catalog
    )


def early_warning_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the observations available at each post-discharge horizon."""
    data = DataFolder(spark, data_dir)
    model = Catalog.in_folder(data).published()
    return accuracy.evaluate_by_horizon(
        data.inference(), data.read("outcome_reports"), model
    )


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for accuracy, recall and ROC AUC."""
    return bootstrap_confidence_intervals(
        _load_labelled_risks(DataFolder(spark, data_dir))
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in ROC AUC when each code's features are permuted across patients."""
    data = DataFolder(spark, data_dir)
    model = Catalog.in_folder(data).published().model
    return compute_permutation_importance(
        data.inference(), data.read("outcome_reports"), model
    )


def probability_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the slope and intercept that calibrate predicted probabilities to observed outcomes."""
    return recalibrate(_load_labelled_risks(DataFolder(spark, data_dir)))
