"""Care team reports: patient worklists, expected readmissions, and changes in alerts and risk."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.risk import round_risk, is_flagged, sigmoid
from vitalspark.functions.values import is_valid_observation
from vitalspark.models.catalog import StoredModel, predict_risks
from vitalspark.models.classifier import Classifier
from vitalspark.models.logistic import LogisticModel, compute_scoring_statistics
from vitalspark.operators.metrics import get_max_risk_per_patient
from vitalspark.operators.ordering import get_top_n_per_group
from vitalspark.operators.patients import get_latest_details, summarize_as_of
from vitalspark.operators.statistics import (
    PATIENT_CODE_KEY,
    accumulate_statistics,
    is_measured,
)
from vitalspark.schema import PATIENT


def build_worklist(
    risks: DataFrame, observations: DataFrame, max_per_town: int = 20
) -> DataFrame:
    """Return the highest-risk flagged patients per town, with their latest name and condition."""
    details = get_latest_details(
        observations, ["residence", "patient_name", "condition_name"]
    )
    flagged = risks.where(is_flagged()).join(details, PATIENT)
    worklist = get_top_n_per_group(
        flagged, ["residence"], [F.desc("risk"), PATIENT], max_per_town, "risk_rank"
    )
    return worklist.select(
        PATIENT, "residence", "risk_rank", "patient_name", "condition_name", "risk"
    )


def compute_expected_readmissions(
    risks: DataFrame, observations: DataFrame
) -> DataFrame:
    """Sum risks by each patient's latest town and condition, with town and grand total rollups."""
    group_cols = ["residence", "condition_name"]
    rollup_level = (
        F.when(F.grouping("residence") == 1, "all")
        .when(F.grouping("condition_name") == 1, "residence")
        .otherwise("residence_condition")
    )
    totals = (
        risks.join(get_latest_details(observations, group_cols), PATIENT)
        .rollup(*group_cols)
        .agg(
            rollup_level.alias("level_name"),
            F.count("*").alias("patients"),
            F.count_if(is_flagged()).alias("flagged"),
            F.sum("risk").alias("expected_returns"),
        )
    )
    return totals.select(
        "level_name", *group_cols, "patients", "flagged", "expected_returns"
    )


def find_changed_alerts(
    observations: DataFrame, published: StoredModel, challenger: StoredModel
) -> DataFrame:
    """Return the patients flagged by exactly one of the two models."""
    models = {"published_risk": published, "challenger_risk": challenger}
    risks = predict_risks(models, observations)
    change_kind = F.when(is_flagged("challenger_risk"), "newly_flagged").otherwise(
        "no_longer_flagged"
    )
    changed_alerts = risks.where(
        is_flagged("published_risk") != is_flagged("challenger_risk")
    )
    return changed_alerts.withColumn("change_kind", change_kind)


def compute_daily_risks(
    observations: DataFrame, model: LogisticModel | Classifier
) -> DataFrame:
    """Compute each patient's point-in-time risk as of the end of every day with a measurement.

    Windows and joins operate on daily aggregates rather than individual measurements.
    """
    day_col = "observed_day"
    dated_observations = observations.withColumn(
        day_col, F.col("observed_at").cast("date")
    ).dropna(subset=day_col)
    if isinstance(model, LogisticModel):
        risks = _compute_incremental_risks(dated_observations, model, day_col)
    else:
        cutoffs = (
            dated_observations.where(is_valid_observation())
            .select(PATIENT, F.col(day_col).alias("cutoff"))
            .distinct()
        )
        scored = get_max_risk_per_patient(
            model.predict(summarize_as_of(dated_observations, day_col, cutoffs))
        )
        risks = scored.select(f"{PATIENT}.*", "risk").withColumnRenamed(
            "cutoff", day_col
        )
    previous_risk = F.lag("risk").over(Window.partitionBy(PATIENT).orderBy(day_col))
    was_flagged = F.coalesce(is_flagged("previous_risk"), F.lit(False))
    trajectory = risks.withColumn("previous_risk", previous_risk)
    return trajectory.withColumn("newly_flagged", is_flagged() & ~was_flagged)


def _compute_incremental_risks(
    dated_observations: DataFrame, model: LogisticModel, day_col: str
) -> DataFrame:
    """Compute daily risks from a running sum of logit deltas.

    Log-odds are additive over codes, so each day only needs the deltas of the codes measured on it.
    """
    daily_stats = compute_scoring_statistics(
        dated_observations, [model.attribute_logit()], [day_col]
    )
    cumulative_stats = accumulate_statistics(
        daily_stats.withColumn("measured", is_measured()), day_col
    )
    previous_logit = F.lag("code_logit", default=0.0).over(
        Window.partitionBy(*PATIENT_CODE_KEY).orderBy(day_col)
    )
    daily_deltas = (
        model.with_code_logit(cumulative_stats)
        .withColumn("change", F.col("code_logit") - previous_logit)
        .groupBy(PATIENT, day_col)
        .agg(
            F.sum("change").alias("change"),
            F.max(F.col("attributes")[0]).alias("attributes"),
            F.bool_or("measured").alias("measured"),
        )
    )
    cumulative_window = Window.partitionBy(PATIENT).orderBy(day_col)
    logit = F.max("attributes").over(cumulative_window) + F.sum("change").over(
        cumulative_window
    )
    risks = daily_deltas.withColumn("risk", round_risk(sigmoid(logit)))
    return risks.where("measured").select(PATIENT, day_col, "risk")
