"""Monitor model accuracy from a stream of outcome reports and their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.risk import accuracy, confusion_counts
from vitalspark.operators.joins import broadcast_if_small
from vitalspark.operators.metrics import CONFUSION_COUNTS
from vitalspark.operators.outcomes import get_latest_outcomes
from vitalspark.runtime import materialize
from vitalspark.schema import PATIENT
from vitalspark.sources.stored_table import StoredTable
from vitalspark.streaming.runner import LiveTable, start_foreach_batch


def monitor_outcomes(
    reports: DataFrame, risk_scores: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Maintain confusion counts and accuracy by the week of each patient's latest report.

    The streaming state holds the latest report per patient. Each batch adds its patients' new
    counts and retracts their previous ones, so other patients are not reaggregated.
    """
    spark = reports.sparkSession
    risk_table = StoredTable(spark, f"{folder}/risks", key=[PATIENT])
    risk_table.replace(risk_scores)
    evaluated_table = StoredTable(spark, f"{folder}/judged_patients", key=[PATIENT])
    weekly_table = StoredTable(spark, f"{folder}/weekly_accuracy", key=["week_start"])

    def process_batch(outcomes_df: DataFrame, batch_name: str) -> None:
        patient_keys_df = broadcast_if_small(outcomes_df.select(PATIENT))
        evaluated_df = materialize(
            outcomes_df.join(risk_table.read(patient_keys_df), PATIENT)
        )
        counts_df = _compute_weekly_counts(evaluated_df)
        if evaluated_table.exists():
            previous_counts_df = _compute_weekly_counts(
                evaluated_table.read(patient_keys_df)
            )
            retractions_df = previous_counts_df.withColumns(
                {name: -F.col(name) for name in CONFUSION_COUNTS}
            )
            counts_df = counts_df.union(retractions_df).union(
                weekly_table.read().drop("accuracy")
            )
        sum_exprs = (F.sum(name).alias(name) for name in CONFUSION_COUNTS)
        # Write the weekly counts first: the retractions read evaluated_table's pre-batch state.
        weekly_table.add(
            counts_df.groupBy("week_start")
            .agg(*sum_exprs)
            .withColumn("accuracy", accuracy()),
            batch_name,
        )
        evaluated_table.add(evaluated_df, batch_name)

    query = start_foreach_batch(
        get_latest_outcomes(reports), process_batch, folder, interval
    )
    return LiveTable(
        query, lambda: weekly_table.read().where(F.col("accuracy").isNotNull())
    )


def _compute_weekly_counts(evaluated_df: DataFrame) -> DataFrame:
    week_start = F.trunc(F.col("reported_at").cast("date"), "week").alias("week_start")
    return evaluated_df.groupBy(week_start).agg(*confusion_counts())
