"""Data drift between the training and inference populations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.values import EPSILON, is_valid_observation
from vitalspark.operators.features import unpivot_statistics
from vitalspark.operators.ordering import with_running_totals
from vitalspark.operators.patients import get_distinct_patients
from vitalspark.operators.statistics import (
    compute_code_statistics,
    sum_squares_between,
    sum_squares_within,
)
from vitalspark.runtime import run_concurrently
from vitalspark.schema import CODE, VALUE


def compute_feature_drift(training: DataFrame, inference: DataFrame) -> DataFrame:
    """Report which datasets contain each feature and the shift in its zero-imputed mean.

    ``mean_shift`` is in training standard deviations. Imputed zeros are accounted for analytically,
    so neither feature table is built and there is no limit on the number of codes.
    """
    datasets = {
        "train": training.where(is_valid_observation()),
        "infer": inference.where(is_valid_observation()),
    }
    count_actions = [get_distinct_patients(df).count for df in datasets.values()]
    train_size, infer_size = run_concurrently(training.sparkSession, count_actions)
    train_stats, infer_stats = (
        _aggregate_feature_values(df, dataset_name)
        for dataset_name, df in datasets.items()
    )

    train_patients = F.col("train_patients")
    train_mean = F.try_divide("train_sum", F.lit(train_size))
    infer_mean = F.try_divide("infer_sum", F.lit(infer_size))
    sum_squares = sum_squares_within(
        train_patients, F.col("train_std")
    ) + sum_squares_between(
        train_patients,
        train_size - train_patients,
        F.try_divide("train_sum", train_patients),
    )
    stddev = F.sqrt(F.try_divide(sum_squares, F.lit(train_size - 1)))
    mean_shift = F.when(stddev >= EPSILON, (infer_mean - train_mean) / stddev)
    presence = (
        F.when(train_patients == 0, "inference_only")
        .when(F.col("infer_patients") == 0, "training_only")
        .otherwise("both")
    )
    return (
        train_stats.join(infer_stats, "feature_name", "full")
        .fillna(0)
        .select(
            "feature_name",
            presence.alias("presence"),
            "train_patients",
            "infer_patients",
            train_mean.alias("train_mean"),
            infer_mean.alias("infer_mean"),
            mean_shift.alias("mean_shift"),
        )
    )


def _aggregate_feature_values(observations: DataFrame, dataset_name: str) -> DataFrame:
    return (
        unpivot_statistics(compute_code_statistics(observations))
        .where(~F.col("excluded"))
        .groupBy("feature_name")
        .agg(
            F.count("*").alias(f"{dataset_name}_patients"),
            F.sum("feature_value").alias(f"{dataset_name}_sum"),
            F.stddev_samp("feature_value").alias(f"{dataset_name}_std"),
        )
    )


def compute_measurement_drift(training: DataFrame, inference: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance per code between the datasets' valid values.

    Duplicate values are pre-aggregated before the shuffle, and frequent codes are spread across
    tasks to avoid skew.
    """

    def select_valid_values(df: DataFrame, is_training: bool) -> DataFrame:
        return df.where(is_valid_observation()).select(
            CODE, VALUE, F.lit(is_training).alias("is_training")
        )

    def empirical_cdf(dataset_name: str) -> Column:
        return F.try_divide(f"running_{dataset_name}", f"total_{dataset_name}")

    value_counts = (
        select_valid_values(training, True)
        .union(select_valid_values(inference, False))
        .groupBy(CODE, VALUE)
        .agg(
            F.count_if("is_training").alias("train"),
            F.count_if(~F.col("is_training")).alias("infer"),
        )
    )
    return (
        with_running_totals(value_counts, [VALUE], ["train", "infer"], group=[CODE])
        .groupBy(CODE)
        .agg(
            F.sum("train").alias("train_values"),
            F.sum("infer").alias("infer_values"),
            F.max(F.abs(empirical_cdf("train") - empirical_cdf("infer"))).alias(
                "max_gap"
            ),
        )
    )
