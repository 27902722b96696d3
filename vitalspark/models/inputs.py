"""Encode patient features as numeric, labelled examples for model training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.arrays import constant_array
from vitalspark.functions.values import bounded, fill_missing, is_positive
from vitalspark.operators.features import (
    PACKED_COLUMN,
    Feature,
    FillFunction,
    discover_features,
    fill_missing_details,
    join_features,
)
from vitalspark.operators.patients import PatientSummary
from vitalspark.runtime import collect_bounded, run_concurrently, materialize
from vitalspark.schema import AGE, GENDER, LABEL

AGE_INPUT = "AGE"
GENDER_PREFIX = "GENDER_NAME="

MAX_GENDERS = 10_000
MAX_INPUTS = 250_000

_INPUT_NAMES_KEY = "input_names"


@dataclass(frozen=True)
class InputLayout:
    """The ordered inputs of a model: age, one-hot encoded gender, then measurement features.

    The layout is fixed at training time and saved with the model. At scoring time, missing
    features default to 0, new codes are ignored, and an unseen gender is encoded as all zeros.
    """

    genders: tuple[str, ...]
    features: tuple[Feature, ...]

    @classmethod
    def discover(cls, summary: PatientSummary) -> "InputLayout":
        """Infer the layout from the patients in a summary who have measurements."""
        genders_df = summary.measured_details().select(fill_missing(GENDER))
        gender_rows, features = run_concurrently(
            genders_df.sparkSession,
            [
                lambda: collect_bounded(genders_df.distinct(), MAX_GENDERS, "genders"),
                lambda: discover_features(summary.statistics),
            ],
        )
        return cls(tuple(sorted(gender for (gender,) in gender_rows)), tuple(features))

    @classmethod
    def from_names(cls, names: list[str]) -> "InputLayout":
        """Reconstruct a layout from its input names."""
        gender_inputs = (name for name in names if name.startswith(GENDER_PREFIX))
        genders = tuple(name.removeprefix(GENDER_PREFIX) for name in gender_inputs)
        return cls(genders, tuple(filter(None, map(Feature.parse, names))))

    @property
    def names(self) -> list[str]:
        gender_inputs = (GENDER_PREFIX + gender for gender in self.genders)
        return [AGE_INPUT, *gender_inputs, *(feature.name for feature in self.features)]

    def encode(
        self,
        summary: PatientSummary,
        keep_unknown_labels: bool = False,
        fill: FillFunction = bounded,
    ) -> DataFrame:
        """Build imputed feature rows with an ``inputs`` array, storing input names in its metadata.

        Inputs are clamped to finite values by default, because an extreme reading can overflow
        the standard deviation and cause training to fail.
        """
        df = fill_missing_details(
            join_features(summary, self.features, fill), keep_unknown_labels
        )
        gender_one_hot = F.transform(
            constant_array(self.genders, "string"),
            lambda gender: (F.col(GENDER) == gender).cast("double"),
        )
        inputs = F.concat(
            F.array(fill(F.col(AGE).cast("double"))), gender_one_hot, PACKED_COLUMN
        )
        inputs_with_metadata = inputs.alias(
            "inputs", metadata={_INPUT_NAMES_KEY: self.names}
        )
        return df.select("*", inputs_with_metadata).drop(PACKED_COLUMN)


@dataclass(frozen=True)
class Examples:
    """Feature rows with ``inputs`` and a binary ``label``. The patient ID is never an input."""

    layout: InputLayout
    rows: DataFrame

    def where(self, condition: Column) -> "Examples":
        """Filter the examples by a condition."""
        return Examples(self.layout, self.rows.where(condition))

    def with_column(self, name: str, value: Column) -> "Examples":
        """Return the examples with a column added or replaced."""
        return Examples(self.layout, self.rows.withColumn(name, value))

    def ready_to_fit(self) -> "Examples":
        """Checkpoint the examples to avoid recomputing them for each fit."""
        return Examples(self.layout, materialize(self.rows))

    def moments(self) -> list[tuple[float, float]]:
        """Return the mean and sample standard deviation of each input, in layout order."""
        return array_moments(self.rows, "inputs", len(self.layout.names))


def encode_examples(
    summary: PatientSummary,
    keep_unknown_labels: bool = False,
    fill: FillFunction = bounded,
) -> Examples:
    """Infer the input layout and encode every feature row.

    Missing labels become 0 unless ``keep_unknown_labels`` is set.
    """
    summary = summary.materialized()
    layout = InputLayout.discover(summary)
    encoded_df = layout.encode(summary, keep_unknown_labels, fill)
    label = F.when(F.col(LABEL).isNotNull(), is_positive().cast("int"))
    return Examples(layout, encoded_df.withColumn("label", label))


def prepare_examples(
    summary: PatientSummary, keep_unknown_labels: bool = False
) -> Examples:
    """Encode and checkpoint examples for training."""
    return encode_examples(summary, keep_unknown_labels).ready_to_fit()


def describe_inputs(encoded_df: DataFrame) -> DataFrame:
    """Compute the count, range and sums of each input. Also works after a Parquet round trip."""
    input_names = constant_array(
        encoded_df.schema["inputs"].metadata[_INPUT_NAMES_KEY], "string"
    )
    aggregates = {
        "row_count": F.count("*"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "value_sum": F.sum("value"),
        "positive_sum": F.sum(
            F.when(F.col("label") == 1, F.col("value")).otherwise(0.0)
        ),
    }
    return (
        encoded_df.select("label", F.posexplode("inputs").alias("slot", "value"))
        .groupBy("slot")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            F.get(input_names, "slot").alias("input_name"),
            (F.col("slot") + 1).alias("input_no"),
            *aggregates,
        )
    )


def array_moments(df: DataFrame, column: str, size: int) -> list[tuple[float, float]]:
    """Return the mean and sample standard deviation at each array index, or 0 where undefined."""
    moments_df = (
        df.select(F.posexplode(column).alias("slot", "value"))
        .groupBy("slot")
        .agg(F.avg("value"), F.stddev_samp("value"))
    )
    moments = [(0.0, 0.0)] * size
    for index, mean, stddev in collect_bounded(moments_df, size, "slots"):
        moments[index] = (mean, stddev or 0.0)
    return moments
