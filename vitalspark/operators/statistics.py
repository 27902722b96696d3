"""Count, min, max, mean and sample standard deviation of values per patient and code.

Partial aggregation before the shuffle limits skew: even for a patient with a third of all rows,
each task emits at most one row per code. Statistics can be merged without rereading the values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.values import finite_value
from vitalspark.schema import CODE, PATIENT

PATIENT_CODE_KEY = [PATIENT, CODE]
STATISTIC_COLUMNS = ("value_count", "obs_min", "obs_max", "obs_mean", "obs_std")


def build_value_aggregates() -> list[Column]:
    """Build the aggregate expressions over a group's finite values."""
    value = finite_value()
    return [
        F.count(value).alias("value_count"),
        F.min(value).alias("obs_min"),
        F.max(value).alias("obs_max"),
        F.avg(value).alias("obs_mean"),
        F.stddev_samp(value).alias("obs_std"),
    ]


def is_measured() -> Column:
    """Return a predicate matching statistics rows with a non-null code and at least one value."""
    return F.col(CODE).isNotNull() & (F.col("value_count") > 0)


def compute_code_statistics(
    observations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per patient and code, keeping groups with no values. Supports streaming input."""
    keyed_rows = observations.where(
        F.col(PATIENT).isNotNull() & F.col(CODE).isNotNull()
    )
    return keyed_rows.groupBy(*by, *PATIENT_CODE_KEY).agg(*build_value_aggregates())


def merge_statistics(existing_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Merge two statistics tables, equivalent to recomputing over their combined values."""
    old, new = F.col("old"), F.col("new")
    stats_struct = F.struct(*STATISTIC_COLUMNS)
    joined = new_stats.select(*PATIENT_CODE_KEY, stats_struct.alias("new")).join(
        existing_stats.select(*PATIENT_CODE_KEY, stats_struct.alias("old")),
        PATIENT_CODE_KEY,
        "full",
    )
    count = old.value_count + new.value_count
    mean_delta = new.obs_mean - old.obs_mean
    sum_squares = (
        sum_squares_within(old.value_count, old.obs_std)
        + sum_squares_within(new.value_count, new.obs_std)
        + sum_squares_between(old.value_count, new.value_count, mean_delta)
    )
    combined = F.struct(
        count.alias("value_count"),
        F.least(old.obs_min, new.obs_min).alias("obs_min"),
        F.greatest(old.obs_max, new.obs_max).alias("obs_max"),
        (old.obs_mean + mean_delta * F.try_divide(new.value_count, count)).alias(
            "obs_mean"
        ),
        F.sqrt(F.try_divide(sum_squares, count - 1)).alias("obs_std"),
    )
    merged = (
        F.when(mean_delta.isNotNull(), combined)
        .when(old.value_count > 0, old)
        .otherwise(F.coalesce(new, old))
    )
    return joined.select(*PATIENT_CODE_KEY, merged.alias("merged")).select(
        *PATIENT_CODE_KEY, "merged.*"
    )


def accumulate_statistics(period_stats: DataFrame, period_col: str) -> DataFrame:
    """Convert per-period statistics into cumulative statistics for each patient and code.

    Each window holds one row per period, regardless of the number of observations.
    """
    period_window = Window.partitionBy(*PATIENT_CODE_KEY).orderBy(period_col)
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count = F.col("value_count")
    mean = F.col("obs_mean")
    running_count = F.col("count_so_far")
    running_stats = period_stats.withColumn(
        "count_so_far", F.sum(count).over(running_window)
    ).withColumn(
        "mean_so_far",
        F.try_divide(F.sum(count * mean).over(running_window), running_count),
    )
    mean_delta = F.coalesce(mean - F.lag("mean_so_far").over(period_window), F.lit(0.0))
    sum_squares = sum_squares_within(count, F.col("obs_std")) + sum_squares_between(
        running_count - count, count, mean_delta
    )
    cumulative_stats = running_stats.withColumn("squares", sum_squares).withColumns(
        {
            "value_count": running_count,
            "obs_min": F.min("obs_min").over(running_window),
            "obs_max": F.max("obs_max").over(running_window),
            "obs_mean": F.col("mean_so_far"),
            "obs_std": F.sqrt(
                F.try_divide(F.sum("squares").over(running_window), running_count - 1)
            ),
        }
    )
    return cumulative_stats.select(*period_stats.columns)


def sum_squares_within(count: Column, stddev: Column) -> Column:
    """Return a sample's sum of squared deviations from its mean."""
    return F.coalesce(stddev * stddev * (count - 1), F.lit(0.0))


def sum_squares_between(
    first_count: Column, second_count: Column, mean_delta: Column
) -> Column:
    """Return the between-group sum of squares for two samples (Chan, Golub and LeVeque, 1979).

    Unlike a sum of squared values, this is numerically stable when the values are far from zero.
    """
    second_weight = F.try_divide(second_count, first_count + second_count)
    return mean_delta * mean_delta * first_count * second_weight
