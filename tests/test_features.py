import statistics
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.sample_data import CODES, INF, NAN
from tests.support import to_rows, assert_same_rows, create_observations_df, setting
from vitalspark.errors import MissingColumnError, SizeLimitError
from vitalspark.functions.sampling import assign_fold, assign_split
from vitalspark.operators.features import (
    Feature,
    build_feature_table,
    get_table_features,
    build_panel_features,
)
from vitalspark.operators.patients import summarize
from vitalspark.operators.statistics import compute_code_statistics, merge_statistics
from vitalspark.runtime import create_local_dataframe
from vitalspark.schema import as_observations

# Synthetic patients, each covering one rule for missing or conflicting data.
SAMPLE_CSV = """\
PATIENT_NUM,AGE,GENDER_NAME,OBSERVATION_CODE,OBSV_VALUE_NUMERIC,READMISSION_FLG
1,70,Female,HR,60,1
1,70,Female,HR,70,1
1,70,Female,HR,80,1
1,70,Female,TEMP,37.5,1
2,55,Male,HR,90,0
2,55,Male,HR,NA,0
2,55,Male,HR,NaN,0
2,55,Male,BP_READING,120,0
3,40,Female,READMIT,1,1
4,62,Male,HR,,0
4,62,Male,O2,,0
5,49,Male,HR,64,0
5,50,Male,HR,64,1
6,,,TEMP,36.5,
7,33,Female,,99,0
8,45,Female,HR,72,
8,45,Female,HR,72,0
,80,Male,HR,100,1
"""


ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, None]),
        st.sampled_from([0, 40, None]),
        st.sampled_from(["F", "0", None]),
        st.sampled_from(["HR", "hr", "READ", "", None]),
        st.sampled_from([0.0, 1.5, -2.0, 70.0, NAN, INF, None]),
        st.sampled_from([0, 1, None]),
    ),
    max_size=25,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rows=ROWS_STRATEGY, partitions=st.integers(1, 5))
def test_feature_table_matches_python_reference(spark, rows, partitions):
    grouped_values = defaultdict(list)
    for patient, _, _, code, value, _ in rows:
        if None not in (patient, code, value) and abs(value) < INF:
            grouped_values[patient, code].append(value)
    aggregations = {
        "MAX": max,
        "MEAN": statistics.fmean,
        "MIN": min,
        "std": statistics.stdev,
    }
    feature_values = {
        (patient, f"OBS_{name}_{code}"): aggregate(sample)
        for (patient, code), sample in grouped_values.items()
        for name, aggregate in aggregations.items()
        if code != "READ" and (name != "std" or len(sample) > 1)
    }
    feature_names = sorted({name for _, name in feature_values})

    def get_feature_vector(patient):
        return [feature_values.get((patient, name), 0.0) for name in feature_names]

    expected = [
        (patient, label or 0, age or 0, gender or "0", *get_feature_vector(patient))
        for patient in {patient for patient, _ in grouped_values}
        for label in {row[5] for row in rows if row[0] == patient}
        for age, gender in {row[1:3] for row in rows if row[0] == patient}
    ]
    features_df = build_feature_table(
        summarize(create_observations_df(spark, rows).repartition(partitions))
    )
    assert [
        feature.name for feature in get_table_features(features_df)
    ] == feature_names
    assert_same_rows(features_df, expected)


@settings(database=None)
@given(st.sets(st.one_of(st.sampled_from(CODES), st.text("Aa_. 1", max_size=4))))
def test_columns_are_unique_identifiers_and_features_sort_by_name(codes):
    features = build_panel_features(codes)
    assert len({feature.column.lower() for feature in features}) == len(features)
    assert all(feature.column.isidentifier() for feature in features)
    assert [
        Feature.parse(name) for name in sorted(f.name for f in features)
    ] == features


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnError, match="lacks age, readmission_flg"):
        summarize(create_observations_df(spark, []).drop("age", "readmission_flg"))


def test_exceeding_pivot_limit_raises_instead_of_truncating(spark):
    observations_df = create_observations_df(
        spark, [(1, 1, "F", code, 1.0, 0) for code in "ABC"]
    )
    raises_size_limit = pytest.raises(
        SizeLimitError, match="more than 2 measurement codes"
    )
    with setting(spark, "spark.sql.pivotMaxValues", 2), raises_size_limit:
        build_feature_table(summarize(observations_df))


def test_excluded_codes_do_not_count_towards_pivot_limit(spark):
    codes = ["HR", *(f"READ_{i}" for i in range(10_000))]
    features_df = build_feature_table(
        summarize(
            create_observations_df(spark, [(1, 1, "F", c, 1.0, 0) for c in codes])
        )
    )
    assert {feature.code for feature in get_table_features(features_df)} == {"HR"}


def test_as_observations_maps_custom_schema(spark):
    rows = [("p1", 30, "F", 8867, 71, "yes"), ("p2", 31, "M", 8867, 80, "no")]
    source_df = create_local_dataframe(
        spark, rows, "id string, years int, sex string, loinc int, `v.1` int, y string"
    )
    column_mapping = dict(
        patient="id", age="years", gender="sex", code="loinc", value="v.1", label="y"
    )
    features_df = build_feature_table(
        summarize(as_observations(source_df, **column_mapping, positive_label="yes"))
    )
    assert sorted(to_rows(features_df)) == [
        ("p1", 1, 30, "F", 71, 71, 71),
        ("p2", 0, 31, "M", 80, 80, 80),
    ]


def test_merged_stddev_is_numerically_stable_for_large_values(spark):
    first, second = [1.0, 2.0, 4.5], [3.0, 8.0]

    def compute_shifted_stats(values):
        return compute_code_statistics(
            create_observations_df(
                spark, [(1, 1, "F", "X", 1e6 + v, 0) for v in values]
            )
        )

    merged = merge_statistics(
        compute_shifted_stats(first), compute_shifted_stats(second)
    ).first()
    assert merged.obs_std == pytest.approx(statistics.stdev(first + second), abs=1e-9)


def test_holdout_and_fold_assignments_are_uniform_and_independent(spark):
    patients_df = spark.range(4_000_000_000, 4_000_030_000).toDF("patient_num")
    counts = (
        patients_df.groupBy(assign_split(), assign_fold(3)).agg(F.count("*")).collect()
    )
    assert len(counts) == 6
    for split, _, count in counts:
        assert count == pytest.approx(2000 if split == "test" else 8000, abs=250)
