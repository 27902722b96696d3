"""Patient-level aggregations of observation rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.values import fill_missing, is_valid_observation
from vitalspark.operators.statistics import (
    PATIENT_CODE_KEY,
    STATISTIC_COLUMNS,
    accumulate_statistics,
    compute_code_statistics,
    is_measured,
)
from vitalspark.runtime import run_concurrently, materialize
from vitalspark.schema import (
    AGE,
    CODE,
    GENDER,
    LABEL,
    PATIENT,
    ROW_COLUMNS,
    SCORING_COLUMNS,
    TRAINING_COLUMNS,
    require_columns,
)


@dataclass(frozen=True)
class PatientSummary:
    """Aggregated observations containing all inputs for feature building and prediction.

    ``statistics`` has one row per patient and code. ``details`` has the distinct combinations of
    patient, age, gender and, for training, label. Neither grows with repeated measurements, so
    both can be joined and grouped by patient regardless of skew in the observations.
    """

    statistics: DataFrame
    details: DataFrame

    def materialized(self) -> "PatientSummary":
        """Materialize both DataFrames so downstream steps do not rescan the input."""
        actions = [
            lambda: materialize(self.statistics),
            lambda: materialize(self.details),
        ]
        return PatientSummary(*run_concurrently(self.details.sparkSession, actions))

    def unlabelled(self) -> "PatientSummary":
        """Drop the label column so conflicting labels cannot cause row fan-out."""
        return PatientSummary(self.statistics, self.details.drop(LABEL))

    def with_filled_attributes(self) -> "PatientSummary":
        """Fill missing ages and genders up front, so later deduplication uses the filled values."""
        fill_exprs = {name: fill_missing(name) for name in (AGE, GENDER)}
        return PatientSummary(self.statistics, self.details.withColumns(fill_exprs))

    def measured_details(self) -> DataFrame:
        """Return the details of patients with at least one valid observation."""
        return self.details.join(
            self.statistics.where(is_measured()), PATIENT, "left_semi"
        )

    def only(self, patients: DataFrame) -> "PatientSummary":
        """Filter the summary to the given patients."""
        tables = (self.statistics, self.details)
        return PatientSummary(
            *(table.join(patients, PATIENT, "left_semi") for table in tables)
        )

    def without(self, patients: DataFrame) -> "PatientSummary":
        """Exclude the given patients from the summary."""
        tables = (self.statistics, self.details)
        return PatientSummary(
            *(table.join(patients, PATIENT, "left_anti") for table in tables)
        )


def summarize(observations: DataFrame, labelled: bool = True) -> PatientSummary:
    """Aggregate observations per patient. The label is required and read only if ``labelled``."""
    require_columns(observations, TRAINING_COLUMNS if labelled else SCORING_COLUMNS)
    details = _select_distinct(
        observations, ROW_COLUMNS if labelled else (PATIENT, AGE, GENDER)
    )
    return PatientSummary(compute_code_statistics(observations), details)


def summarize_as_of(
    observations: DataFrame, period_col: str, cutoffs: DataFrame
) -> PatientSummary:
    """Build a point-in-time summary for each (patient, ``cutoff``) pair in ``cutoffs``.

    Includes rows with ``period_col`` at or before the cutoff. The patient key becomes a struct of
    patient and cutoff, so any model can score the summary. Rows are aggregated once per period,
    and those statistics are then merged and carried forward.
    """
    require_columns(observations, SCORING_COLUMNS)
    dated_rows = observations.where(F.col(period_col).isNotNull())
    next_period = F.lead(period_col).over(
        Window.partitionBy(*PATIENT_CODE_KEY).orderBy(period_col)
    )
    cutoff = F.col("cutoff")
    composite_key = F.struct(PATIENT, "cutoff").alias(PATIENT)
    statistics = (
        accumulate_statistics(
            compute_code_statistics(dated_rows, [period_col]), period_col
        )
        .withColumn("following", next_period)
        .join(cutoffs, PATIENT)
        .where(
            (F.col(period_col) <= cutoff)
            & ~(F.col("following") <= cutoff).eqNullSafe(True)
        )
    )
    first_seen = dated_rows.groupBy(PATIENT, AGE, GENDER).agg(
        F.min(period_col).alias(period_col)
    )
    details = first_seen.join(cutoffs, PATIENT).where(F.col(period_col) <= cutoff)
    return PatientSummary(
        statistics.select(composite_key, CODE, *STATISTIC_COLUMNS),
        details.select(composite_key, AGE, GENDER),
    )


def get_distinct_patients(df: DataFrame) -> DataFrame:
    """Return the distinct non-null patient numbers."""
    return _select_distinct(df, (PATIENT,))


def get_distinct_attributes(df: DataFrame) -> DataFrame:
    """Return the distinct (age, gender) pairs per patient, including nulls."""
    return _select_distinct(df, (PATIENT, AGE, GENDER))


def get_distinct_labels(df: DataFrame) -> DataFrame:
    """Return the distinct labels per patient, including null."""
    return _select_distinct(df, (PATIENT, LABEL))


def join_labels_with_attributes(details: DataFrame) -> DataFrame:
    """Join each patient's distinct labels with their distinct (age, gender) pairs.

    Conflicting records yield multiple rows instead of being resolved arbitrarily. One repartition
    by patient is reused by both distincts, this join and the downstream join with the features.
    """
    partitioned = details.repartition(PATIENT)
    return get_distinct_labels(partitioned).join(
        get_distinct_attributes(partitioned), PATIENT
    )


def count_record_variants(observations: DataFrame) -> DataFrame:
    """Count each patient's distinct attributes and labels, and the feature rows they produce."""
    details = (
        observations.where(F.col(PATIENT).isNotNull())
        .groupBy(*ROW_COLUMNS)
        .agg(F.bool_or(is_valid_observation()).alias("measured"))
    )
    # Wrap columns in a struct so count_distinct includes nulls.
    variant_counts = details.groupBy(PATIENT).agg(
        F.count_distinct(F.struct(AGE)).alias("ages"),
        F.count_distinct(F.struct(GENDER)).alias("genders"),
        F.count_distinct(F.struct(AGE, GENDER)).alias("attribute_pairs"),
        F.count_distinct(F.struct(LABEL)).alias("label_values"),
        (
            F.bool_or(F.col(LABEL).eqNullSafe(0))
            & F.bool_or(F.col(LABEL).eqNullSafe(1))
        ).alias("opposite_labels"),
        F.bool_or("measured").alias("measured"),
    )
    feature_row_count = F.when(
        F.col("measured"), F.col("attribute_pairs") * F.col("label_values")
    )
    return variant_counts.withColumn(
        "feature_rows", feature_row_count.otherwise(0)
    ).drop("measured")


def compute_record_spans(observations: DataFrame) -> DataFrame:
    """Compute each patient's record count and time span, including invalid records."""
    require_columns(
        observations, (PATIENT, "onset_date", "observed_at", "days_since_discharge")
    )
    return observations.groupBy(PATIENT).agg(
        F.count("*").alias("record_count"),
        F.min("onset_date").alias("first_onset_date"),
        F.max("observed_at").alias("last_observed_at"),
        F.max("days_since_discharge").alias("days_since_discharge"),
    )


def get_latest_details(observations: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest non-null value of each column per patient.

    Null timestamps sort first, and ties resolve to the greatest value. Rows are deduplicated with
    a hash aggregate first, because taking the max over strings forces a sort-based aggregate.
    """
    deduplicated = (
        observations.where(F.col(PATIENT).isNotNull())
        .groupBy(PATIENT, *columns)
        .agg(F.max("observed_at").alias("observed_at"))
    )
    latest_exprs = [
        F.max(F.when(F.col(name).isNotNull(), F.struct("observed_at", name)))[
            name
        ].alias(name)
        for name in columns
    ]
    return deduplicated.groupBy(PATIENT).agg(*latest_exprs)


def _select_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(F.col(PATIENT).isNotNull()).select(*columns).distinct()
