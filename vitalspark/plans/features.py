"""Plans for the training feature table and its intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.sampling import assign_split
from vitalspark.models.inputs import describe_inputs, encode_examples
from vitalspark.operators import patients
from vitalspark.operators.features import (
    discover_features,
    explode_features,
    build_feature_inventory,
    build_feature_table,
    build_feature_vectors,
    fill_missing_values,
    join_features,
    pack_features,
    build_panel_table,
    unpack_features,
)
from vitalspark.operators.statistics import compute_code_statistics
from vitalspark.runtime import materialize, make_scratch_path
from vitalspark.schema import PATIENT
from vitalspark.sources.inputs import DataFolder
from vitalspark.sources.stored_table import StoredTable

VITAL_SIGNS = ("DBP", "HR", "RR", "SBP", "SPO2", "TEMP")


def _load_training_summary(
    spark: SparkSession, data_dir: str
) -> patients.PatientSummary:
    return patients.summarize(DataFolder(spark, data_dir).training())


def patient_code_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, min, max, mean and sample standard deviation per patient and code."""
    return compute_code_statistics(DataFolder(spark, data_dir).training())


def distinct_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (age, gender) pairs for each patient."""
    return patients.get_distinct_attributes(DataFolder(spark, data_dir).training())


def distinct_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct labels for each patient."""
    return patients.get_distinct_labels(DataFolder(spark, data_dir).training())


def patient_outcome_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each patient's labels with their (age, gender) pairs."""
    return patients.join_labels_with_attributes(
        _load_training_summary(spark, data_dir).details
    )


def pivot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per measured patient and one column per statistic and code.

    Includes codes that leak the label.
    """
    statistics = materialize(patient_code_statistics(spark, data_dir))
    return unpack_features(
        build_feature_vectors(
            statistics, discover_features(statistics, keep_leaking=True)
        )
    )


def join_wide_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table before zero-filling, leaving missing measurements null."""
    return unpack_features(join_features(_load_training_summary(spark, data_dir)))


def patient_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide feature table: patient, label, age, gender and all non-leaking features."""
    return build_feature_table(_load_training_summary(spark, data_dir))


def training_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the wide feature table at ``output`` and read it back in long format."""
    table = StoredTable(spark, output or make_scratch_path(spark, "features"))
    table.replace(patient_features(spark, data_dir))
    return explode_features(pack_features(table.read())).drop("feature_no")


def vital_sign_table(
    spark: SparkSession, data_dir: str, panel: tuple[str, ...] = VITAL_SIGNS
) -> DataFrame:
    """Build the feature table for a fixed panel of codes to keep its schema stable."""
    table = build_panel_table(DataFolder(spark, data_dir).training(), panel)
    return table.toDF(*(name.lower() for name in table.columns))


def feature_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the training features with their positions and exclusion flags."""
    return build_feature_inventory(patient_code_statistics(spark, data_dir))


def aligned_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inference patient's feature values, aligned to the training feature set."""
    data = DataFolder(spark, data_dir)
    features = discover_features(compute_code_statistics(data.training()))
    return explode_features(
        fill_missing_values(
            build_feature_vectors(compute_code_statistics(data.inference()), features)
        )
    )


def encoded_model_input(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write labels and encoded inputs without patient IDs, and return per-input statistics."""
    dataset = StoredTable(spark, output or make_scratch_path(spark, "examples"))
    examples = encode_examples(
        _load_training_summary(spark, data_dir), fill=F.zeroifnull
    )
    dataset.replace(examples.rows.select("label", "inputs"))
    return describe_inputs(dataset.read())


def patient_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measured patient's train/test assignment and feature row count."""
    variant_counts = patients.count_record_variants(
        DataFolder(spark, data_dir).training()
    )
    measured_patients = variant_counts.where(F.col("feature_rows") > 0)
    return measured_patients.select(
        PATIENT, "feature_rows", assign_split().alias("side")
    )
