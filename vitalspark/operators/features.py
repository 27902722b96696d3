"""Build one feature row per patient from statistics per patient and code.

Features are *packed* into a single array column to keep query plans small with thousands of
codes. They are only unpacked into separate columns when the output is a *wide* table.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vitalspark.errors import SizeLimitError
from vitalspark.functions.arrays import (
    collect_by_index,
    constant_array,
    select_elements,
    bind_once,
)
from vitalspark.functions.values import FILL_VALUES, fill_missing
from vitalspark.operators.ordering import with_running_totals
from vitalspark.operators.patients import (
    PatientSummary,
    get_distinct_attributes,
    join_labels_with_attributes,
    summarize,
)
from vitalspark.operators.statistics import is_measured
from vitalspark.runtime import collect_bounded, create_local_dataframe
from vitalspark.schema import CODE, LABEL, PATIENT, TRAINING_COLUMNS, require_columns

# Maps each feature name prefix to its column in the statistics table.
STATISTICS = {
    "OBS_MAX": "obs_max",
    "OBS_MEAN": "obs_mean",
    "OBS_MIN": "obs_min",
    "OBS_std": "obs_std",
}

# Codes containing this text may record the readmission itself, so they are excluded from all
# models to prevent label leakage.
LEAKAGE_MARKER = "READ"

# Reuse Spark's pivot limit, since every row holds every feature and the code list is broadcast.
MAX_CODES_CONFIG_KEY = "spark.sql.pivotMaxValues"

PACKED_COLUMN = "feature_values"
_NAME_KEY = "feature_name"
_NAMES_KEY = "feature_names"

# Converts a statistic (null if missing) to a feature value.
FillFunction = Callable[[Column], Column]


@dataclass(frozen=True, order=True)
class Feature:
    """A single statistic of a measurement code. Features sort by name."""

    statistic: str
    code: str

    @classmethod
    def parse(cls, name: str) -> "Feature | None":
        """Parse a feature name, returning None if it has no known statistic prefix."""
        for statistic in STATISTICS:
            if name.startswith(f"{statistic}_"):
                return cls(statistic, name.removeprefix(f"{statistic}_"))
        return None

    @property
    def name(self) -> str:
        return f"{self.statistic}_{self.code}"

    @property
    def leaks(self) -> bool:
        return LEAKAGE_MARKER in self.code

    @property
    def column(self) -> str:
        """A SQL-safe column name that is unique under case-insensitive comparison.

        Codes such as ``HR`` use the feature name as is. Codes such as ``hr`` or ``bp.mean`` get a
        hash suffix, so the column name does not depend on which other codes exist.
        """
        if re.fullmatch(r"[A-Z0-9]+(_[A-Z0-9]+)*", self.code):
            return self.name
        sanitized_code = re.sub(r"[^A-Za-z0-9]+", "_", self.code)
        digest = hashlib.sha256(self.code.encode()).hexdigest()
        return f"{self.statistic}_{sanitized_code:.24}__{digest:.12}"

    @property
    def field(self) -> StructField:
        """The schema field, with the exact feature name in metadata that is preserved in Parquet."""
        return StructField(self.column, DoubleType(), metadata={_NAME_KEY: self.name})


def build_panel_features(codes: Iterable[str]) -> list[Feature]:
    """Return all four features for each code, whether or not they occur in the data."""
    return sorted(
        Feature(statistic, code) for statistic, code in product(STATISTICS, set(codes))
    )


def get_table_features(df: DataFrame) -> list[Feature]:
    """Read the ordered features from the schema metadata of a packed or wide table.

    Also works after a Parquet round trip.
    """
    if PACKED_COLUMN in df.columns:
        names = df.schema[PACKED_COLUMN].metadata[_NAMES_KEY]
    else:
        names = [
            field.metadata[_NAME_KEY]
            for field in df.schema
            if _NAME_KEY in field.metadata
        ]
    return list(map(Feature.parse, names))


def unpivot_statistics(statistics: DataFrame) -> DataFrame:
    """Unpivot statistics to one row per patient and non-null feature, without zero-filling."""
    statistic_structs = [
        F.struct(
            F.lit(statistic).alias("statistic"), F.col(column).alias("feature_value")
        )
        for statistic, column in STATISTICS.items()
    ]
    return (
        statistics.select(PATIENT, CODE, F.inline(F.array(*statistic_structs)))
        .where(F.col("feature_value").isNotNull())
        .withColumn("feature_name", F.concat_ws("_", "statistic", CODE))
        .withColumn("excluded", F.col(CODE).contains(LEAKAGE_MARKER))
    )


def build_feature_inventory(statistics: DataFrame) -> DataFrame:
    """List each observed feature with its patient count and table position (null if excluded)."""
    counts_df = (
        unpivot_statistics(statistics)
        .groupBy("feature_name", "statistic", CODE, "excluded")
        .agg(F.count("*").alias("patients"))
        .withColumn("kept", (~F.col("excluded")).cast("int"))
    )
    return with_running_totals(counts_df, ["feature_name"], ["kept"]).select(
        "feature_name",
        "statistic",
        CODE,
        "patients",
        "excluded",
        F.when(~F.col("excluded"), F.col("running_kept"))
        .cast("int")
        .alias("feature_no"),
    )


def discover_features(
    statistics: DataFrame, keep_leaking: bool = False
) -> list[Feature]:
    """Return the features observed for at least one patient, sorted by name.

    A standard deviation feature requires a patient with at least two values. Fails if the number
    of codes after filtering exceeds ``spark.sql.pivotMaxValues``.
    """
    is_included = F.lit(keep_leaking) | ~F.col(CODE).contains(LEAKAGE_MARKER)
    max_counts_df = (
        statistics.where(is_measured() & is_included)
        .groupBy(CODE)
        .agg(F.max("value_count"))
    )
    code_counts = collect_bounded(
        max_counts_df, _get_max_codes(statistics), "measurement codes"
    )
    return sorted(
        Feature(statistic, code)
        for code, max_value_count in code_counts
        for statistic in STATISTICS
        if statistic != "OBS_std" or max_value_count > 1
    )


def build_feature_vectors(
    statistics: DataFrame, features: Sequence[Feature], fill: FillFunction | None = None
) -> DataFrame:
    """Build one packed row per patient with measurements, using null for missing features.

    Codes outside ``features`` are ignored, but a patient with only those codes still gets a row.
    ``fill`` is applied before packing, so its cost scales with measured codes instead of all codes.
    """
    codes = sorted({feature.code for feature in features})
    all_features = (
        Feature(statistic, code) for code, statistic in product(codes, STATISTICS)
    )
    indices = {feature: index for index, feature in enumerate(all_features)}
    statistic_cols = map(F.col, STATISTICS.values())
    missing_value = F.lit(None).cast("double")
    if fill:
        statistic_cols = map(fill, statistic_cols)
        missing_value = fill(missing_value)
    default_values = F.array_repeat(missing_value, len(STATISTICS))
    code_values = collect_by_index(
        "slot", F.array(*statistic_cols), len(codes), default_values
    )
    values = bind_once(
        F.flatten(code_values),
        lambda array: select_elements(array, map(indices.get, features)),
    )
    measured_df = with_code_index(statistics.where(is_measured()), codes)
    # Each patient's few rows are spread across partitions, so map-side aggregation would not help.
    return (
        measured_df.repartition(PATIENT)
        .groupBy(PATIENT)
        .agg(_with_feature_metadata(values, features))
    )


def with_code_index(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Add a ``slot`` column with the index of each row's code in ``codes``, or null if absent."""
    if len(codes) > _get_max_codes(df):
        raise SizeLimitError(f"found more than {_get_max_codes(df)} measurement codes")
    index_df = create_local_dataframe(
        df.sparkSession, enumerate(codes), f"slot int, {CODE} string"
    )
    return df.join(F.broadcast(index_df), CODE, "left")


def join_features(
    summary: PatientSummary,
    features: Sequence[Feature] | None = None,
    fill: FillFunction | None = None,
) -> DataFrame:
    """Join patient details to packed features, without zero-filling.

    Patients with no usable row are excluded. Pass ``features`` to get exactly those a model was
    trained on. Otherwise they are inferred from the data, which is read once for both discovery
    and packing. ``fill`` applies only to the features.
    """
    if features is None:
        summary = summary.materialized()
        features = discover_features(summary.statistics)
    if LABEL in summary.details.columns:
        details_df = join_labels_with_attributes(summary.details)
    else:
        details_df = get_distinct_attributes(summary.details)
    return details_df.join(
        build_feature_vectors(summary.statistics, features, fill), PATIENT
    )


def fill_missing_details(df: DataFrame, keep_unknown_labels: bool = False) -> DataFrame:
    """Fill missing ages and labels with 0, and missing genders with '0'."""
    fill_exprs = {
        name: fill_missing(name) for name in FILL_VALUES if name in df.columns
    }
    if keep_unknown_labels:
        del fill_exprs[LABEL]
    return df.withColumns(fill_exprs)


def fill_missing_values(df: DataFrame, keep_unknown_labels: bool = False) -> DataFrame:
    """Fill missing features, ages and labels in packed rows with 0, and genders with '0'."""
    values = F.transform(PACKED_COLUMN, lambda value: F.coalesce(value, F.lit(0.0)))
    return replace_feature_values(fill_missing_details(df, keep_unknown_labels), values)


def replace_feature_values(df: DataFrame, values: Column) -> DataFrame:
    """Replace the packed feature values, preserving the column metadata."""
    return df.withColumn(PACKED_COLUMN, values).withMetadata(
        PACKED_COLUMN, df.schema[PACKED_COLUMN].metadata
    )


def build_feature_rows(
    summary: PatientSummary, features: Sequence[Feature] | None = None
) -> DataFrame:
    """Build imputed rows of patient, label (if present), age, gender and packed features."""
    return fill_missing_values(join_features(summary, features))


def build_feature_table(
    summary: PatientSummary, features: Sequence[Feature] | None = None
) -> DataFrame:
    """Build a wide table with one column per feature."""
    return unpack_features(build_feature_rows(summary, features))


def build_panel_table(observations: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Build the labelled feature table for a fixed panel of codes.

    Other codes only indicate that a patient was measured, so they share a single placeholder code.
    """
    require_columns(observations, TRAINING_COLUMNS)
    placeholder_code = max(codes, default="") + "+"
    code = F.col(CODE)
    code = F.when(code.isNull() | code.isin(*codes), code).otherwise(placeholder_code)
    return build_feature_table(
        summarize(observations.withColumn(CODE, code)), build_panel_features(codes)
    )


def unpack_features(df: DataFrame) -> DataFrame:
    """Expand the packed feature array into one column per feature."""
    features = get_table_features(df)
    passthrough_fields = df.drop(PACKED_COLUMN).schema
    feature_exprs = (
        f"{PACKED_COLUMN}[{index}] AS {feature.column}"
        for index, feature in enumerate(features)
    )
    schema = StructType([*passthrough_fields, *(feature.field for feature in features)])
    return df.selectExpr("*", *feature_exprs).to(schema)


def pack_features(df: DataFrame) -> DataFrame:
    """Pack the feature columns of a wide table into a single array column."""
    features = get_table_features(df)
    passthrough_cols = [
        field.name for field in df.schema if _NAME_KEY not in field.metadata
    ]
    values = F.expr(f"array({', '.join(feature.column for feature in features)})")
    return df.select(
        *passthrough_cols,
        _with_feature_metadata(values.cast("array<double>"), features),
    )


def explode_features(df: DataFrame) -> DataFrame:
    """Explode packed features into one row each, with a 1-based ``feature_no``, name and value."""
    names = constant_array(
        (feature.name for feature in get_table_features(df)), "string"
    )
    passthrough_cols = df.drop(PACKED_COLUMN).columns
    return df.select(
        *passthrough_cols, F.posexplode(PACKED_COLUMN).alias("slot", "feature_value")
    ).select(
        *passthrough_cols,
        (F.col("slot") + 1).alias("feature_no"),
        F.get(names, "slot").alias("feature_name"),
        "feature_value",
    )


def _get_max_codes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_CODES_CONFIG_KEY))


def _with_feature_metadata(values: Column, features: Sequence[Feature]) -> Column:
    return values.alias(
        PACKED_COLUMN, metadata={_NAMES_KEY: [feature.name for feature in features]}
    )
