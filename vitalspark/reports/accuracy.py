"""Evaluation of predicted risks against the outcomes reported later.

``labelled_risks`` has one row per patient, with the predicted ``risk`` and the 0/1 ``outcome``.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.values import age_band
from vitalspark.models.catalog import Catalog, StoredModel
from vitalspark.models.logistic import LogisticModel, predict_catalog_risks
from vitalspark.operators.metrics import (
    get_max_risk_per_patient,
    join_group_metrics,
    compute_risk_histogram,
    compute_risk_metrics,
)
from vitalspark.operators.ordering import with_global_rank, with_running_totals
from vitalspark.operators.outcomes import get_latest_outcomes
from vitalspark.operators.patients import PatientSummary, summarize, summarize_as_of
from vitalspark.runtime import materialize, create_local_dataframe
from vitalspark.schema import GENDER, PATIENT

_ALERT_COUNTS = ("patients", "readmitted", "flagged", "true_positives")

# Number of model versions loaded and evaluated per batch, since the catalog size is unbounded.
VERSIONS_AT_ONCE = 20
_VERSION_NAMES_SCHEMA = "model_no int, model_id string, model_name string"
_VERSION_METRICS_SCHEMA = (
    "model_id string, model_name string,"
    " patients bigint, accuracy double, brier_score double, roc_area double"
)


def compute_roc_curve(labelled_risks: DataFrame) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one row per distinct risk."""
    true_positives = F.col("running_positives")
    false_positives = F.col("running_negatives")
    cumulative = with_running_totals(
        compute_risk_histogram(labelled_risks),
        [F.desc("risk")],
        ["positives", "negatives"],
    )
    return cumulative.select(
        F.col("risk").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "total_positives").alias("recall_score"),
        F.try_divide(false_positives, "total_negatives").alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("precision_score"),
    )


def compute_decile_calibration(labelled_risks: DataFrame) -> DataFrame:
    """Compute predicted and observed readmission rates per risk decile (1 is the highest risk)."""
    decile = F.expr("int(10 * (rank - 1) div row_count) + 1").alias("decile")
    deciles = (
        with_global_rank(labelled_risks, [F.desc("risk"), PATIENT])
        .groupBy(decile)
        .agg(
            F.count("*").alias("patients"),
            F.sum("outcome").alias("readmitted"),
            F.avg("risk").alias("mean_risk"),
        )
    )
    cumulative_window = Window.orderBy("decile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rate = F.col("readmitted") / F.col("patients")
    readmissions = F.sum("readmitted")
    return deciles.withColumns(
        {
            "observed_rate": rate,
            "lift": F.try_divide(
                rate,
                readmissions.over(full_window) / F.sum("patients").over(full_window),
            ),
            "captured_share": F.try_divide(
                readmissions.over(cumulative_window), readmissions.over(full_window)
            ),
        }
    )


def evaluate_by_subgroup(
    labelled_risks: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute evaluation metrics per gender, condition and age band.

    A patient is counted in every subgroup that appears in their observations.
    """
    dimensions = [GENDER, "condition_name", "age_band"]
    banded = observations.withColumn("age_band", age_band())
    attributes = banded.select(PATIENT, *dimensions).distinct()
    values = F.array(*(F.col(name).cast("string") for name in dimensions))
    group_cols = ["dimension", "group_value"]
    groups = F.explode(F.map_from_arrays(F.lit(dimensions), values)).alias(*group_cols)
    memberships = (
        attributes.join(labelled_risks, PATIENT)
        .select(PATIENT, "risk", "outcome", groups)
        .distinct()
    )
    return compute_risk_metrics(memberships, group_cols).select(
        *group_cols, *_ALERT_COUNTS, "mean_risk", "roc_area"
    )


def evaluate_by_horizon(
    observations: DataFrame,
    reports: DataFrame,
    model: StoredModel,
    horizons: Sequence[int] = (0, 3, 7, 14, 30),
) -> DataFrame:
    """Evaluate the model per horizon, using only rows up to that many days after discharge."""
    # Assign each row to the earliest horizon that includes it, so it is aggregated only once.
    horizon_cases = (
        F.when(F.col("days_since_discharge") <= days, days) for days in sorted(horizons)
    )
    banded = observations.withColumn("band", F.coalesce(*horizon_cases))
    outcomes = get_latest_outcomes(reports).select(PATIENT, "outcome")
    cutoffs = outcomes.select(
        PATIENT, F.explode(F.lit(sorted(set(horizons)))).alias("cutoff")
    )
    risks = get_max_risk_per_patient(
        model.predict(summarize_as_of(banded, "band", cutoffs))
    )
    labelled_risks = risks.select(f"{PATIENT}.*", "risk").join(outcomes, PATIENT)
    labelled_risks = labelled_risks.withColumnRenamed("cutoff", "horizon_days")
    horizons_df = create_local_dataframe(
        labelled_risks.sparkSession, [(days,) for days in horizons], "horizon_days int"
    )
    metrics = join_group_metrics(horizons_df, labelled_risks, "horizon_days")
    return metrics.select("horizon_days", *_ALERT_COUNTS, "roc_area")


def evaluate_by_version(
    observations: DataFrame, reports: DataFrame, catalog: Catalog
) -> DataFrame:
    """Evaluate every model version in the catalog on the same patients."""
    outcomes = materialize(get_latest_outcomes(reports).select(PATIENT, "outcome"))
    summary = summarize(observations, labelled=False).only(outcomes).materialized()
    results = create_local_dataframe(outcomes.sparkSession, [], _VERSION_METRICS_SCHEMA)
    for versions in batched(catalog.versions.toLocalIterator(), VERSIONS_AT_ONCE):
        # Sort logistic versions first so their indices match in the batch and the logistic subset.
        versions = sorted(versions, key=lambda version: version.intercept is None)
        labelled_risks = _score_versions(summary, catalog.load_all(versions)).join(
            outcomes, PATIENT
        )
        version_rows = [
            (index, version.model_id, version.model_name)
            for index, version in enumerate(versions)
        ]
        versions_df = create_local_dataframe(
            labelled_risks.sparkSession, version_rows, _VERSION_NAMES_SCHEMA
        )
        metrics = join_group_metrics(versions_df, labelled_risks, "model_no").select(
            *results.columns
        )
        results = materialize(results).union(metrics)
    return results


def _score_versions(
    summary: PatientSummary, versions: Sequence[StoredModel]
) -> DataFrame:
    logistic_models = [
        version.model
        for version in versions
        if isinstance(version.model, LogisticModel)
    ]
    risks = [predict_catalog_risks(summary, logistic_models)] if logistic_models else []
    for index, version in enumerate(
        versions[len(logistic_models) :], len(logistic_models)
    ):
        risks.append(
            get_max_risk_per_patient(version.predict(summary)).withColumn(
                "model_no", F.lit(index)
            )
        )
    return reduce(DataFrame.unionByName, risks)
