"""Feature attributions for individual patient predictions."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from operator import ge, lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalspark.functions.arrays import constant_array
from vitalspark.functions.risk import is_flagged, sigmoid
from vitalspark.functions.values import EPSILON
from vitalspark.models.classifier import LOGISTIC, Classifier
from vitalspark.models.inputs import array_moments
from vitalspark.models.logistic import LogisticModel
from vitalspark.operators.features import (
    PACKED_COLUMN,
    explode_features,
    build_feature_vectors,
    fill_missing_values,
)
from vitalspark.operators.metrics import get_max_risk_per_patient
from vitalspark.operators.ordering import get_top_n_per_group
from vitalspark.operators.patients import PatientSummary
from vitalspark.runtime import materialize
from vitalspark.schema import AGE, GENDER, PATIENT

_ROW_KEY = (PATIENT, AGE, GENDER)


def get_top_contributions(
    summary: PatientSummary, model: LogisticModel, top_n: int = 3
) -> DataFrame:
    """Return the features with the largest positive log-odds contributions per flagged patient.

    A feature's contribution is ``weight * (patient value - mean value)``.
    """
    summary = summary.materialized()
    vectors = materialize(
        fill_missing_values(build_feature_vectors(summary.statistics, model.features))
    )
    moments = array_moments(vectors, PACKED_COLUMN, len(model.features))
    slot = F.col("feature_no") - 1
    mean = constant_array((mean for mean, _ in moments), "double")[slot]
    weight = constant_array(
        (model.weights[feature.name] for feature in model.features), "double"
    )[slot]
    flagged_patients = get_max_risk_per_patient(model.predict(summary)).where(
        is_flagged()
    )
    positive_contributions = (
        explode_features(vectors.join(flagged_patients, PATIENT, "left_semi"))
        .withColumn("contribution", weight * (F.col("feature_value") - mean))
        .where(F.col("contribution") > EPSILON)
    )
    order_by = [F.desc("contribution"), "feature_no"]
    return get_top_n_per_group(
        positive_contributions, [PATIENT], order_by, top_n, "reason_no"
    ).select(PATIENT, "reason_no", "feature_name", "feature_value", "contribution")


def explain_predictions(
    summary: PatientSummary, classifier: Classifier, baseline_inputs: Sequence[float]
) -> DataFrame:
    """Attribute each predicted probability to age, gender and each measurement code.

    The method is model-agnostic. Starting from the baseline (a typical patient), factors are set to
    the patient's values one at a time, and each is assigned the resulting change in probability.
    Averaging the forward and reverse orders gives exact Shapley values when interactions are at
    most pairwise. A row's contributions always sum to ``probability - typical_probability``.
    Factors the model does not use get a contribution of 0 without being scored.
    """
    layout = classifier.layout
    slot_factors = [("attribute", AGE), *[("attribute", GENDER)] * len(layout.genders)]
    slot_factors += [("measurement", feature.code) for feature in layout.features]
    used_factors = sorted({slot_factors[slot] for slot in classifier.used_slots})
    step_by_factor = {factor: step for step, factor in enumerate(used_factors)}
    slot_steps = [step_by_factor.get(factor) for factor in slot_factors]

    encoded = classifier.encode(summary.unlabelled().with_filled_attributes())
    # Each row is scored dozens of times, so prevent Spark from coalescing the small partitions.
    num_partitions = int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = encoded.repartition(num_partitions, *_ROW_KEY).select(
        *_ROW_KEY,
        F.col("inputs").alias("own"),
        F.explode(F.sequence(F.lit(0), F.lit(len(used_factors)))).alias("step"),
    )
    score_fn = _score_logistic_steps if classifier.family == LOGISTIC else _score_steps
    steps = score_fn(steps, classifier, slot_steps, baseline_inputs)

    step_window = Window.partitionBy(*_ROW_KEY).orderBy("step")
    forward_delta = F.lead("own_before").over(step_window) - F.col("own_before")
    reverse_delta = F.col("own_onwards") - F.lead("own_onwards").over(step_window)
    # The last step changes no inputs, so it represents all the unused factors.
    factors_by_step = [
        *([factor] for factor in used_factors),
        sorted(set(slot_factors) - set(used_factors)),
    ]
    contributions = steps.select(
        *_ROW_KEY,
        "step",
        F.coalesce((forward_delta + reverse_delta) / 2, F.lit(0.0)).alias(
            "contribution"
        ),
        F.first("own_onwards").over(step_window).alias("probability"),
        F.first("own_before").over(step_window).alias("typical_probability"),
    )
    current_factors = F.get(
        constant_array(factors_by_step, "array<array<string>>"), "step"
    )
    return contributions.withColumn("factor", F.explode(current_factors)).select(
        *_ROW_KEY,
        F.col("factor")[0].alias("factor_kind"),
        F.col("factor")[1].alias("factor_name"),
        *("contribution", "probability", "typical_probability"),
    )


def _score_steps(
    steps: DataFrame,
    classifier: Classifier,
    places: Sequence[int | None],
    typical: Sequence[float],
) -> DataFrame:
    """Add the forward and reverse probabilities for each step.

    ``own_before`` uses the patient's values for factors before the step, and ``own_onwards`` for
    factors at or after it. Other inputs take their baseline values from ``typical``. ``places``
    maps each input slot to its factor's step, or None if the factor is unused.
    """
    slot_steps = constant_array(places, "int")
    baseline = constant_array(typical, "double")
    step = F.col("step")

    def mask_inputs(compare: Callable[[Column, Column], Column]) -> Column:
        return F.transform(
            "own",
            lambda value, slot: F.when(
                compare(slot_steps[slot], step), value
            ).otherwise(baseline[slot]),
        )

    steps = classifier.with_probability(
        steps.withColumn("inputs", mask_inputs(lt)), "own_before"
    )
    return classifier.with_probability(
        steps.withColumn("inputs", mask_inputs(ge)), "own_onwards"
    )


def _score_logistic_steps(
    steps: DataFrame,
    classifier: Classifier,
    places: Sequence[int | None],
    typical: Sequence[float],
) -> DataFrame:
    """Compute ``_score_steps`` for a logistic model using running sums of per-factor log-odds."""
    weights = classifier.model.coefficients.toArray()
    slots_by_step = defaultdict(list)
    for slot, factor_step in enumerate(places):
        slots_by_step[factor_step].append(slot)
    step_slots = constant_array(
        [slots_by_step[step] for step in range(len(slots_by_step) + 1)], "array<int>"
    )
    weight_array = constant_array(weights.tolist(), "double")
    baseline = constant_array(typical, "double")
    logit_delta = F.aggregate(
        F.get(step_slots, "step"),
        F.lit(0.0),
        lambda acc, slot: acc
        + weight_array[slot] * (F.col("own")[slot] - baseline[slot]),
    )
    row_window = Window.partitionBy(*_ROW_KEY)
    preceding_window = row_window.orderBy("step").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baseline_logit = classifier.model.intercept + float(weights @ typical)
    prefix_sum = F.coalesce(F.sum("part").over(preceding_window), F.lit(0.0))
    suffix_sum = F.sum("part").over(row_window) - prefix_sum
    return steps.withColumn("part", logit_delta).withColumns(
        {
            "own_before": sigmoid(baseline_logit + prefix_sum),
            "own_onwards": sigmoid(baseline_logit + suffix_sum),
        }
    )
