"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.sample_data import TABLE_FIELDS
from vitalspark.functions.sampling import assign_split
from vitalspark.plans.shared_sql import select_feature_rows
from vitalspark.runtime import create_local_dataframe
from vitalspark.schema import REQUIRED_TYPES, ROW_COLUMNS
from vitalspark.sources import files


def create_observations_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (patient, age, gender, code, value, label) rows."""
    return create_local_dataframe(
        spark, rows, ", ".join(map(" ".join, REQUIRED_TYPES.items()))
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_FIELDS:
            path = Path(data_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return connection.sql(sql).to_arrow_table()


def to_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal as multisets, with a floating-point tolerance of 1e-9."""
    actual, expected = (
        sorted(to_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


def roc_area(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    scores = np.asarray(scores, float)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(scores[is_positive, None] - scores[~is_positive]) + 1).mean() / 2
    )


def compute_holdout_auc(scores_df: DataFrame) -> float:
    holdout_pdf = scores_df.where("side = 'test'").toPandas()
    return roc_area(holdout_pdf.probability, holdout_pdf.readmission_flg)


def assert_scores_match_feature_rows(
    scores_df: DataFrame, observations_sql: str, data_dir: str
) -> None:
    """Assert that each feature row has exactly one valid score, in its patient's train/test split."""
    expected = run_sql(select_feature_rows(observations_sql), data_dir)
    assert_same_rows(scores_df.select(*ROW_COLUMNS), expected)
    probability = F.col("probability")
    is_valid = probability.between(0, 1) & (
        F.col("prediction") == (probability > 0.5).cast("int")
    )
    assert (
        scores_df.where(is_valid & (F.col("side") == assign_split())).count()
        == expected.num_rows
    )


def create_outcome_reports_df(
    spark: SparkSession, outcomes: Iterable[int]
) -> DataFrame:
    """Create one outcome report per patient, numbering patients from 0."""
    schema = (
        "report_id bigint, patient_num bigint, readmission_flg int, reported_at int"
    )
    return create_local_dataframe(
        spark, [(n, n, int(outcome), 0) for n, outcome in enumerate(outcomes)], schema
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_completing(path_part: str, occurrence: int = 1) -> Iterator[None]:
    """Fail a write under a matching path after its data is written but before it is marked complete."""
    write_text = files.write_text
    match_counter = count(1)

    def write_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{path_part}/" in path and next(match_counter) == occurrence:
            raise Stopped(path)
        write_text(spark, path, text)

    with mock.patch.object(files, "write_text", write_or_fail):
        yield


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, round(value, 7)) for value in floats
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
