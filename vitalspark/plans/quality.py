"""Profiles and audits of the extracts and uploads, and drift between the two extracts."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.operators.features import build_feature_rows
from vitalspark.operators.patients import summarize
from vitalspark.reports import drift, history, quality
from vitalspark.sources.inputs import DataFolder


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload is current, with its accepted and rejected record counts."""
    data = DataFolder(spark, data_dir)
    return quality.validate_uploads(
        data.read("upload_events"), data.read("upload_lines")
    )


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every column of both extracts."""
    return quality.profile_columns(DataFolder(spark, data_dir).extracts())


def code_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the measured patient count and the fraction of zero-filled patients per code."""
    return quality.compute_code_coverage(DataFolder(spark, data_dir).extracts())


def patient_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training patients whose conflicting attributes or labels cause feature row fan-out."""
    return quality.find_conflicting_patients(DataFolder(spark, data_dir).training())


def dropped_patient_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients in either extract with no feature row or prediction, along with the reason."""
    return quality.find_dropped_patients(DataFolder(spark, data_dir).extracts())


def label_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for label leakage by correlating each code's presence with the label."""
    return quality.screen_label_leakage(DataFolder(spark, data_dir).training())


def heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient IDs that account for at least 0.1% of the training rows."""
    return quality.find_heavy_hitter_patients(DataFolder(spark, data_dir).training())


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate central and tail quantiles for every measurement in both extracts."""
    return quality.estimate_value_quantiles(DataFolder(spark, data_dir).extracts())


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct measured patients per month and code, with totals."""
    return quality.estimate_monthly_patient_counts(
        DataFolder(spark, data_dir).training()
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report features that are missing or new at inference, and the mean shift of the rest."""
    data = DataFolder(spark, data_dir)
    return drift.compute_feature_drift(data.training(), data.inference())


def measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each code's raw value distribution between training and inference."""
    data = DataFolder(spark, data_dir)
    return drift.compute_measurement_drift(data.training(), data.inference())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the training feature table."""
    return history.compute_correlations(
        build_feature_rows(summarize(DataFolder(spark, data_dir).training()))
    )


def readmission_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of historical readmission rates by age band, gender and condition."""
    return history.build_readmission_rate_cube(DataFolder(spark, data_dir).training())
