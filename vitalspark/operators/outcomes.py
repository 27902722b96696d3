"""Ground-truth patient outcomes reported after scoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.operators.joins import join_lookup
from vitalspark.schema import LABEL, PATIENT

KEPT = "kept"
RELABELLED = "relabelled"
ADDED = "added"


def get_latest_outcomes(reports: DataFrame) -> DataFrame:
    """Return each patient's latest reported 0/1 label as ``outcome``.

    Reports are ordered by ``reported_at`` (also returned), then by id. Supports streaming input.
    """
    valid_reports = reports.where(F.col(PATIENT).isNotNull() & F.col(LABEL).isin(0, 1))
    latest = F.max(F.struct("reported_at", "report_id", F.col(LABEL).alias("outcome")))
    return (
        valid_reports.groupBy(PATIENT)
        .agg(latest.alias("latest"))
        .select(PATIENT, "latest.outcome", "latest.reported_at")
    )


def with_outcomes(patients: DataFrame, reports: DataFrame) -> DataFrame:
    """Join each patient's latest ``outcome``, dropping patients without one."""
    return patients.join(
        get_latest_outcomes(reports).select(PATIENT, "outcome"), PATIENT
    )


def apply_outcome_labels(
    training: DataFrame, scored: DataFrame, reports: DataFrame
) -> DataFrame:
    """Update training labels from reported outcomes and append scored rows that have an outcome.

    ``label_origin`` records whether each row was kept, relabelled or added.
    """
    outcomes = get_latest_outcomes(reports).select(PATIENT, "outcome")
    combined = training.withColumn("was_scored", F.lit(False)).unionByName(
        scored.withColumn("was_scored", F.lit(True)), allowMissingColumns=True
    )
    outcome = F.col("outcome")
    was_scored = F.col("was_scored")
    label_origin = (
        F.when(was_scored, ADDED)
        .when(outcome.isNull() | (outcome == F.col(LABEL)), KEPT)
        .otherwise(RELABELLED)
    )
    return (
        join_lookup(combined, outcomes, PATIENT, "left")
        .where(~was_scored | outcome.isNotNull())
        .withColumns({"label_origin": label_origin, LABEL: F.coalesce(outcome, LABEL)})
        .drop("outcome", "was_scored")
    )
