"""Logistic regression models stored as an intercept and named weights.

Models are applied to long-format statistics, so scoring needs no pivot or vector assembly.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.errors import SizeLimitError
from vitalspark.functions.risk import round_risk, sigmoid
from vitalspark.functions.values import bounded, fill_missing
from vitalspark.models.inputs import AGE_INPUT, GENDER_PREFIX, MAX_INPUTS
from vitalspark.operators.features import STATISTICS, Feature
from vitalspark.operators.patients import PatientSummary, get_distinct_attributes
from vitalspark.operators.statistics import (
    PATIENT_CODE_KEY,
    is_measured,
    build_value_aggregates,
)
from vitalspark.runtime import create_local_dataframe
from vitalspark.schema import (
    AGE,
    CODE,
    GENDER,
    PATIENT,
    SCORING_COLUMNS,
    require_columns,
)


@dataclass(frozen=True)
class LogisticModel:
    """A model whose logit is the intercept plus the weighted sum of its inputs.

    An input contributes 0 if it is missing, has an unrecognised name, or leaks the label.
    """

    intercept: float
    weights: Mapping[str, float]

    def __post_init__(self) -> None:
        if len(self.weights) > MAX_INPUTS:
            raise SizeLimitError(
                f"a model is broadcast, so it may have {MAX_INPUTS} terms at most"
            )

    @property
    def features(self) -> list[Feature]:
        """The measurement features used by the model."""
        parsed_features = map(Feature.parse, self.weights)
        return sorted(
            feature for feature in parsed_features if feature and not feature.leaks
        )

    @property
    def codes(self) -> list[str]:
        """The measurement codes used by the model."""
        return sorted({feature.code for feature in self.features})

    def attribute_logit(self) -> Column:
        """Return the logit contribution of the intercept, age and gender."""
        gender_weights = {
            name.removeprefix(GENDER_PREFIX): weight
            for name, weight in self.weights.items()
            if name.startswith(GENDER_PREFIX)
        }
        logit = self.intercept + self.weights.get(AGE_INPUT, 0.0) * fill_missing(AGE)
        if not gender_weights:
            return logit
        weight_map = F.map_from_arrays(
            F.lit(list(gender_weights)), F.lit(list(gender_weights.values()))
        )
        return logit + F.coalesce(
            F.try_element_at(weight_map, fill_missing(GENDER)), F.lit(0.0)
        )

    def with_code_logit(
        self, statistics: DataFrame, output_col: str = "code_logit"
    ) -> DataFrame:
        """Add a column with the logit contribution of each row's measurement code."""
        weighted_df = _with_weights(statistics, [self])
        return weighted_df.select(*statistics.columns, _code_logit(0).alias(output_col))

    def predict(self, summary: PatientSummary) -> DataFrame:
        """Predict a class and probability for each distinct age and gender of a measured patient."""
        measured_df = self.with_code_logit(summary.statistics.where(is_measured()))
        code_logits_df = measured_df.groupBy(PATIENT).agg(
            F.sum("code_logit").alias("code_logit")
        )
        logit = self.attribute_logit() + F.col("code_logit")
        return (
            get_distinct_attributes(summary.details)
            .join(code_logits_df, PATIENT)
            .select(
                PATIENT,
                fill_missing(AGE).alias(AGE),
                fill_missing(GENDER).alias(GENDER),
                (logit > 0).cast("int").alias("prediction"),
                sigmoid(logit).alias("probability"),
            )
        )


def compute_scoring_statistics(
    observations: DataFrame,
    attribute_logits: Sequence[Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute statistics per patient and code, with each logit's maximum in ``attributes[i]``.

    A patient's highest probability corresponds to their maximum attribute logit. Computing the
    maximum here, including rows with a null code, avoids a second scan and a join.
    """
    require_columns(observations, SCORING_COLUMNS)
    max_logits = F.array(*map(F.max, attribute_logits)).alias("attributes")
    valid_df = observations.where(F.col(PATIENT).isNotNull())
    return valid_df.groupBy(*group_cols, *PATIENT_CODE_KEY).agg(
        *build_value_aggregates(), max_logits
    )


def predict_logistic_risks(
    observations: DataFrame,
    models: Mapping[str, LogisticModel],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Score patients with measurements in a single scan, with one named risk column per model."""
    attribute_logits = [model.attribute_logit() for model in models.values()]
    statistics = compute_scoring_statistics(observations, attribute_logits, group_cols)
    risks = []
    for index, (name, model) in enumerate(models.items()):
        statistics = model.with_code_logit(statistics, name)
        logit = F.max(F.col("attributes")[index]) + F.sum(name)
        risks.append(round_risk(sigmoid(logit)).alias(name))
    has_measurements = F.bool_or(is_measured()).alias("scored")
    return (
        statistics.groupBy(*group_cols, PATIENT)
        .agg(*risks, has_measurements)
        .where("scored")
        .drop("scored")
    )


def predict_catalog_risks(
    summary: PatientSummary, models: Sequence[LogisticModel]
) -> DataFrame:
    """Return one ``risk`` row per measured patient and model, indexed by ``model_no``.

    All models are aggregated into one row per patient, so only patient-level rows are shuffled.
    """
    code_logits = (F.sum(_code_logit(index)) for index in range(len(models)))
    code_logits_df = (
        _with_weights(summary.statistics.where(is_measured()), models)
        .groupBy(PATIENT)
        .agg(F.array(*code_logits).alias("codes"))
    )
    max_logits = F.array(*(F.max(model.attribute_logit()) for model in models))
    attribute_logits_df = summary.details.groupBy(PATIENT).agg(
        max_logits.alias("attributes")
    )
    risks = F.zip_with("attributes", "codes", lambda x, y: round_risk(sigmoid(x + y)))
    logits_df = attribute_logits_df.join(code_logits_df, PATIENT)
    return logits_df.select(PATIENT, F.posexplode(risks).alias("model_no", "risk"))


def _with_weights(statistics: DataFrame, models: Sequence[LogisticModel]) -> DataFrame:
    """Clamp the statistics and join each code's ``weights``, concatenated in model order."""
    codes = sorted({code for model in models for code in model.codes})
    feature_names = {
        code: [Feature(statistic, code).name for statistic in STATISTICS]
        for code in codes
    }
    rows = [
        (
            code,
            [
                model.weights.get(name, 0.0)
                for model in models
                for name in feature_names[code]
            ],
        )
        for code in codes
    ]
    weights_df = create_local_dataframe(
        statistics.sparkSession, rows, f"{CODE} string, weights array<double>"
    )
    clamped_cols = {column: bounded(F.col(column)) for column in STATISTICS.values()}
    return statistics.withColumns(clamped_cols).join(
        F.broadcast(weights_df), CODE, "left"
    )


def _code_logit(model_index: int) -> Column:
    indexed_cols = enumerate(STATISTICS.values(), model_index * len(STATISTICS))
    return F.zeroifnull(
        sum(F.col(column) * F.col("weights")[index] for index, column in indexed_cols)
    )
