"""Exploratory analysis of the labelled historical data, before any model is trained."""

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.arrays import constant_array
from vitalspark.functions.values import EPSILON, age_band, is_positive
from vitalspark.models.inputs import array_moments
from vitalspark.models.standardized import standardize
from vitalspark.operators.features import PACKED_COLUMN, get_table_features
from vitalspark.runtime import materialize, create_local_dataframe
from vitalspark.schema import AGE, GENDER, LABEL, PATIENT

MAX_BLOCK_CELLS = 4_000_000

_CUBE_COLUMNS = ("age_band", GENDER, "condition_name")


def build_readmission_rate_cube(observations: DataFrame) -> DataFrame:
    """Compute readmission rates for every grouping set of age band, gender and condition.

    A patient is counted once in each group that any of their rows belongs to. Groups are exploded
    and deduplicated while the rows are still partitioned by patient, so the 8x row expansion is
    never shuffled. ``rolled_up`` is a bitmask of the rolled-up columns, like ``grouping_id``.
    """
    flags = {"known": F.col(LABEL).isin(0, 1), "readmitted": is_positive()}
    memberships = (
        observations.where(F.col(PATIENT).isNotNull())
        .withColumn("age_band", age_band())
        .groupBy(PATIENT, *_CUBE_COLUMNS)
        .agg(*(F.bool_or(flag).alias(name) for name, flag in flags.items()))
        .withColumns(
            {name: F.bool_or(name).over(Window.partitionBy(PATIENT)) for name in flags}
        )
    )
    column_masks = product([True, False], repeat=len(_CUBE_COLUMNS))
    cube_keys = [
        _build_cube_key(grouping_id, mask)
        for grouping_id, mask in enumerate(column_masks)
    ]
    return (
        memberships.select(PATIENT, *flags, F.inline(F.array(*cube_keys)))
        .distinct()
        .groupBy("rolled_up", *_CUBE_COLUMNS)
        .agg(
            F.count("*").alias("patients"),
            F.count_if("known").alias("known_patients"),
            F.count_if("readmitted").alias("readmitted_patients"),
        )
        .withColumn(
            "readmission_rate", F.try_divide("readmitted_patients", "known_patients")
        )
    )


def _build_cube_key(grouping_id: int, column_mask: tuple[bool, ...]) -> Column:
    values = [
        F.when(F.lit(include), F.col(name)).alias(name)
        for name, include in zip(_CUBE_COLUMNS, column_mask)
    ]
    return F.struct(F.lit(grouping_id).alias("rolled_up"), *values)


def compute_correlations(
    feature_rows: DataFrame, block_cells: int = MAX_BLOCK_CELLS
) -> DataFrame:
    """Compute pairwise Pearson correlations of label, age and features; null if either is constant.

    Tasks sum cross products in blocks of at most ``block_cells`` pairs. The partial sums are
    aggregated by pair, so no process ever holds the full matrix.
    """
    names = [
        LABEL.upper(),
        AGE.upper(),
        *(feature.name for feature in get_table_features(feature_rows)),
    ]
    values = F.concat(F.array(LABEL, AGE).cast("array<double>"), PACKED_COLUMN)
    vectors = materialize(feature_rows.select(values.alias("values")))
    moments = array_moments(vectors, "values", len(names))
    # A zero row leaves the sums unchanged but ensures every pair is emitted even for empty input.
    zero_row = create_local_dataframe(
        vectors.sparkSession, [([0.0] * len(names),)], "values array<double>"
    )
    standardized = zero_row.union(vectors.select(standardize(F.col("values"), moments)))
    block_rows = max(block_cells // len(names), 1)
    blocks = (
        _sum_cross_products(standardized, start, block_rows)
        for start in range(0, len(names), block_rows)
    )

    has_variance = constant_array(
        (stddev >= EPSILON for _, stddev in moments), "boolean"
    )
    pair = F.array("first", "second")
    pair_names = F.sort_array(
        F.transform(pair, lambda index: constant_array(names, "string")[index])
    )
    pearson = F.greatest(
        F.least(F.sum("total") / max(vectors.count() - 1, 1), F.lit(1)), F.lit(-1)
    )
    return (
        reduce(DataFrame.union, blocks)
        .groupBy("first", "second")
        .agg(
            F.when(F.forall(pair, lambda index: has_variance[index]), pearson).alias(
                "correlation"
            )
        )
        .select(
            pair_names[0].alias("first_name"),
            pair_names[1].alias("second_name"),
            "correlation",
        )
    )


def _sum_cross_products(vectors: DataFrame, start: int, block_rows: int) -> DataFrame:
    """Sum cross products per partition for one block of the matrix's upper triangle.

    The block pairs each of the ``block_rows`` indices from ``start`` with every later index.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            matrix = (
                batch["values"]
                .flatten()
                .to_numpy()
                .reshape(batch.num_rows, -1)[:, start:]
            )
            sums = matrix[:, :block_rows].T @ matrix + (0 if sums is None else sums)
        if sums is not None:
            row_indices, col_indices = np.triu_indices(len(sums), 1, sums.shape[1])
            columns = [
                row_indices + start,
                col_indices + start,
                sums[row_indices, col_indices],
            ]
            yield pa.record_batch(columns, ["first", "second", "total"])

    return vectors.mapInArrow(sum_partition, "first long, second long, total double")
