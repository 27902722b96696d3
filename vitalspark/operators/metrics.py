"""Exact classification metrics over rows with a ``risk`` score and a binary ``outcome``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.risk import accuracy, round_risk, is_flagged
from vitalspark.runtime import create_local_dataframe
from vitalspark.schema import PATIENT

# Risks have six decimals: at most 1,000 distinct values per bucket and 1,001 buckets per group.
_NUM_RISK_BUCKETS = 1000

CONFUSION_COUNTS = (
    "true_positives",
    "false_positives",
    "true_negatives",
    "false_negatives",
)
_COUNT_COLUMNS = ("patients", "readmitted", "flagged", *CONFUSION_COUNTS)


def get_max_risk_per_patient(
    predictions: DataFrame, output_col: str = "risk"
) -> DataFrame:
    """Return each patient's maximum predicted probability as a rounded risk score."""
    return predictions.groupBy(PATIENT).agg(
        round_risk(F.max("probability")).alias(output_col)
    )


def compute_risk_histogram(
    labelled_risks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per risk score. All metrics here derive from these."""
    return labelled_risks.groupBy(*by, "risk").agg(
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.count_if(F.col("outcome") == 0).alias("negatives"),
    )


def compute_risk_metrics(
    labelled_risks: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, derived ratios, mean risk, Brier score and ROC AUC per group.

    ROC AUC is the fraction of (readmitted, not readmitted) patient pairs ranked correctly by
    risk, with ties counting as half. Pairs are counted without being materialized, first within
    narrow risk buckets and then across buckets, so no window exceeds about a thousand rows.
    Ratios with a zero denominator are null. Metrics the caller does not select are not computed.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    risk = F.col("risk")
    histogram = compute_risk_histogram(labelled_risks, by).withColumn(
        "band", F.floor(risk * _NUM_RISK_BUCKETS)
    )
    metric_terms = {
        "ordered_pairs": positives
        * (_count_negatives_below([*by, "band"], "risk") + negatives / 2),
        "true_positives": F.when(is_flagged(), positives).otherwise(0),
        "false_positives": F.when(is_flagged(), negatives).otherwise(0),
        "risk_sum": risk * (positives + negatives),
        "squared_error": positives * (1 - risk) ** 2 + negatives * risk**2,
    }
    sum_exprs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("positives", "negatives", *metric_terms)
    ]
    buckets = histogram.withColumns(metric_terms).groupBy(*by, "band").agg(*sum_exprs)
    concordant_pairs = F.col("ordered_pairs") + positives * _count_negatives_below(
        by, "band"
    )
    totals = (
        buckets.withColumn("ordered_pairs", concordant_pairs)
        .groupBy(*by)
        .agg(*sum_exprs)
    )

    true_positives = F.col("true_positives")
    false_positives = F.col("false_positives")
    patient_count = positives + negatives
    flagged_count = true_positives + false_positives
    return totals.select(
        *by,
        patient_count.alias("patients"),
        positives.alias("readmitted"),
        flagged_count.alias("flagged"),
        true_positives,
        false_positives,
        (negatives - false_positives).alias("true_negatives"),
        (positives - true_positives).alias("false_negatives"),
        F.try_divide(true_positives, flagged_count).alias("precision_score"),
        F.try_divide(true_positives, positives).alias("recall_score"),
        F.try_divide(2 * true_positives, flagged_count + positives).alias("f1_score"),
        F.try_divide("risk_sum", patient_count).alias("mean_risk"),
        F.try_divide("squared_error", patient_count).alias("brier_score"),
        F.try_divide("ordered_pairs", positives.cast("double") * negatives).alias(
            "roc_area"
        ),
    ).withColumn("accuracy", accuracy())


def join_group_metrics(
    groups: DataFrame, labelled_risks: DataFrame, join_key: str
) -> DataFrame:
    """Left-join risk metrics onto ``groups``, filling counts with 0 for groups without patients."""
    return groups.join(
        compute_risk_metrics(labelled_risks, [join_key]), join_key, "left"
    ).fillna(0, _COUNT_COLUMNS)


def compare_scorers(labelled_risks: DataFrame, risk_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, ratios and ROC AUC for each risk column, keyed by ``scorer``."""
    scorers = create_local_dataframe(
        labelled_risks.sparkSession, [(name,) for name in risk_cols], "scorer string"
    )
    risk_map = F.map_from_arrays(
        F.lit(list(risk_cols)), F.array(*risk_cols).cast("array<double>")
    )
    unpivoted = labelled_risks.select(
        "outcome", F.explode(risk_map).alias("scorer", "risk")
    )
    metric_cols = [
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        "roc_area",
    ]
    return join_group_metrics(scorers, unpivoted, "scorer").select(
        "scorer", *CONFUSION_COUNTS, *metric_cols
    )


def _count_negatives_below(partition_by: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("negatives").over(preceding_window), F.lit(0.0))
