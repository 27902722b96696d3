"""Top-N, ranking and running totals that avoid sending a whole table or group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.runtime import materialize


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last. Each task emits at most ``n``."""
    return df.orderBy(*map(F.asc_nulls_last, order_by)).limit(n)


def get_top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, ranked from 1. Spark limits groups before shuffling."""
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add per-group ``running_<col>`` (including the current row) and ``total_<col>`` sums.

    Rows are split into range partitions of similar size. Each partition's running sum is offset by
    the totals of preceding partitions, so the only group-wide window has one row per partition.
    The partitions are checkpointed because their bounds are sampled and both reads must agree.
    Group columns must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    partition_key = [*group, "slice"]
    group_window = Window.partitionBy(*group).orderBy("slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*partition_key)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *partition_key,
            *(
                F.sum(name).over(preceding_window).alias(f"before_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    partition_window = Window.partitionBy(*partition_key).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = [
        (F.zeroifnull(f"before_{name}") + F.sum(name).over(running_window)).alias(
            f"running_{name}"
        )
        for name in value_cols
    ]
    total_cols = [f"total_{name}" for name in value_cols]
    return partitioned.join(offsets, partition_key).select(
        *df.columns, *running_totals, *total_cols
    )


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global ``rank`` and the total ``row_count`` to each row."""
    ranked = with_running_totals(
        df.withColumn("rows", F.lit(1)), order_by, ["rows"]
    ).drop("rows")
    return ranked.withColumnsRenamed(
        {"running_rows": "rank", "total_rows": "row_count"}
    )
