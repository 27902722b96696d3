"""Partial dependence of a model's mean predicted risk over the observed range of each input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.arrays import constant_array
from vitalspark.functions.risk import sigmoid
from vitalspark.functions.values import bounded
from vitalspark.models.classifier import Classifier
from vitalspark.models.inputs import AGE_INPUT, InputLayout
from vitalspark.models.logistic import LogisticModel
from vitalspark.operators.features import unpivot_statistics
from vitalspark.operators.joins import broadcast_if_small
from vitalspark.operators.ordering import with_running_totals
from vitalspark.operators.patients import PatientSummary, get_distinct_attributes
from vitalspark.runtime import materialize, create_local_dataframe
from vitalspark.schema import AGE, GENDER, PATIENT

PERCENTILES = tuple(range(5, 100, 5))

# Subtracting a larger term from the log-odds would lose the other terms to floating-point rounding.
_LARGEST_SUBTRACTED_TERM = 1e4
# Sentinel index shared by all inputs the model ignores: overriding them changes no prediction.
_NO_FEATURE_INDEX = -1
_GRID_POINT_KEY = ["slot", "set_to"]


def compute_partial_dependence(
    summary: PatientSummary,
    model: LogisticModel | Classifier,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute the mean probability over all scored rows, fixing one input at each percentile.

    The inputs are age and the model's measurement features. Percentiles are exact, by nearest rank
    among the ``measured_rows`` that have the input before zero imputation; inputs missing from
    every row are omitted. Duplicate percentile values are scored once, and all inputs that the
    model ignores share a single evaluation.
    """
    summary = summary.unlabelled().materialized()
    if isinstance(model, LogisticModel):
        layout, score_grid = (
            InputLayout((), tuple(model.features)),
            _score_grid_logistic,
        )
        inputs = [
            (slot, name)
            for slot, name in enumerate(layout.names)
            if name in model.weights
        ]
        used_slots = {slot for slot, name in inputs if model.weights[name]}
    else:
        layout, score_grid = model.layout, _score_grid_generic
        inputs, used_slots = enumerate(layout.names), set(model.used_slots)

    spark = summary.details.sparkSession
    slot_by_name = {
        name: slot if slot in used_slots else _NO_FEATURE_INDEX for slot, name in inputs
    }
    slot_lookup = create_local_dataframe(
        spark, slot_by_name.items(), "feature_name string, slot int"
    )
    input_values = _count_input_values(summary).join(
        F.broadcast(slot_lookup), "feature_name"
    )
    override_value = bounded(
        F.when(F.col("slot") != _NO_FEATURE_INDEX, F.col("grid_value"))
    )
    grid = materialize(
        _compute_percentiles(input_values, percentiles).withColumn(
            "set_to", override_value
        )
    )

    # Each row is scored thousands of times, so Spark must not coalesce partitions based on size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = layout.encode(summary).repartition(num_partitions, PATIENT, AGE, GENDER)
    grid_points = broadcast_if_small(
        materialize(grid.select(_GRID_POINT_KEY).distinct())
    )
    mean_probabilities = (
        score_grid(rows, grid_points, sorted(set(slot_by_name.values())), model)
        .groupBy(_GRID_POINT_KEY)
        .agg(F.avg("probability").alias("mean_probability"))
    )
    return grid.join(mean_probabilities, _GRID_POINT_KEY).select(
        "feature_name",
        "percentile_no",
        "measured_rows",
        "grid_value",
        "mean_probability",
    )


def _count_input_values(summary: PatientSummary) -> DataFrame:
    """Return each patient's input values, with the number of scored ``rows`` that have each one."""
    attributes = get_distinct_attributes(summary.measured_details())
    ages = attributes.dropna(subset=AGE).select(
        F.lit(AGE_INPUT), F.col(AGE).cast("double"), F.lit(1)
    )
    features = unpivot_statistics(summary.statistics).join(
        attributes.groupBy(PATIENT).count(), PATIENT
    )
    input_values = features.select("feature_name", "feature_value", "count").union(ages)
    return input_values.toDF("feature_name", "grid_value", "rows")


def _compute_percentiles(
    input_values: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per input and percentile, using running counts distributed across tasks."""
    value_counts = input_values.groupBy("feature_name", "slot", "grid_value").agg(
        F.sum("rows").alias("rows")
    )
    cumulative = with_running_totals(
        value_counts, ["grid_value"], ["rows"], ["feature_name"]
    )
    max_rank = F.col("running_rows")
    total = F.col("total_rows")
    matching_percentiles = F.filter(
        constant_array(percentiles, "int"),
        lambda p: (100 * (max_rank - F.col("rows")) < p * total)
        & (p * total <= 100 * max_rank),
    )
    return cumulative.select(
        "feature_name",
        "slot",
        F.explode(matching_percentiles).alias("percentile_no"),
        total.alias("measured_rows"),
        "grid_value",
    )


def _score_grid_logistic(
    rows: DataFrame, settings: DataFrame, slots: Sequence[int], model: LogisticModel
) -> DataFrame:
    """Score each grid point in ``settings`` by replacing one term of the row's log-odds."""
    names = [AGE_INPUT, *(feature.name for feature in model.features)]
    weights = constant_array((model.weights.get(name, 0.0) for name in names), "double")
    base_logit = LogisticModel(
        model.intercept, {**model.weights, AGE_INPUT: 0.0}
    ).attribute_logit()
    terms = F.zip_with("inputs", weights, lambda value, weight: value * weight)
    row_logits = rows.select(
        base_logit.alias("fixed"), terms.alias("terms")
    ).withColumn("logit", F.aggregate("terms", "fixed", lambda acc, term: acc + term))
    slot = F.col("slot")
    original_term = F.zeroifnull(F.get("terms", slot))
    other_terms = F.filter("terms", lambda _, index: index != slot)
    remaining_logit = F.when(
        F.abs(original_term) <= _LARGEST_SUBTRACTED_TERM, F.col("logit") - original_term
    ).otherwise(F.aggregate(other_terms, "fixed", lambda acc, term: acc + term))
    partial_logits = row_logits.withColumn(
        "slot", F.explode(constant_array(slots, "int"))
    ).select(
        slot,
        remaining_logit.alias("rest"),
        F.zeroifnull(F.get(weights, slot)).alias("weight"),
    )
    logit = F.col("rest") + F.col("weight") * F.col("set_to")
    return partial_logits.join(settings, "slot").withColumn(
        "probability", sigmoid(logit)
    )


def _score_grid_generic(
    rows: DataFrame, settings: DataFrame, slots: Sequence[int], model: Classifier
) -> DataFrame:
    """Score each grid point in ``settings`` by overriding one input and rescoring the full row."""
    exploded = rows.select(
        "inputs", F.explode(constant_array(slots, "int")).alias("slot")
    )
    modified_inputs = F.transform(
        "inputs",
        lambda value, index: F.when(index == F.col("slot"), F.col("set_to")).otherwise(
            value
        ),
    )
    return model.with_probability(
        exploded.join(settings, "slot").withColumn("inputs", modified_inputs)
    )
