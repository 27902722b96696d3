"""Feature analysis on standardised inputs, whose weights and correlations are directly comparable."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.arrays import constant_array
from vitalspark.functions.values import EPSILON
from vitalspark.models.classifier import TrainingSet, training_set
from vitalspark.models.inputs import Examples
from vitalspark.runtime import create_local_dataframe

INTERCEPT = "INTERCEPT"
L2_PENALTY = 0.005


def standardize(values: Column, moments: Sequence[tuple[float, float]]) -> Column:
    """Convert each array element to a z-score. Zero-variance inputs become 0."""
    means = constant_array((mean for mean, _ in moments), "double")
    inverse_stddevs = (
        1 / stddev if stddev >= EPSILON else 0.0 for _, stddev in moments
    )
    scales = constant_array(inverse_stddevs, "double")
    return F.transform(
        values, lambda value, index: (value - means[index]) * scales[index]
    )


@dataclass(frozen=True)
class _RidgeProblem:
    """L2-regularised logistic regression with an unpenalised intercept.

    The objective is the mean logistic loss plus ``penalty`` times the sum of squared weights.
    """

    training: TrainingSet
    penalty: float

    def solve(self, input_names: Sequence[str]) -> tuple[float, dict[str, float]]:
        """Fit on the named inputs only and return the intercept and weights."""
        index_by_name = {
            name: index for index, name in enumerate(self.training.layout.names)
        }
        selected_indices = [index_by_name[name] for name in input_names]
        slicer = VectorSlicer(
            inputCol="all", outputCol="features", indices=selected_indices
        )
        train_df = self.training.vectors.select("label", F.col("features").alias("all"))
        # Spark scales the sum of squared weights by regParam / 2, so double the penalty.
        estimator = LogisticRegression(
            regParam=2 * self.penalty, standardization=False, tol=1e-7, maxIter=1000
        )
        model = estimator.fit(slicer.transform(train_df))
        return model.intercept, dict(
            zip(input_names, model.coefficients.toArray().tolist(), strict=True)
        )


@contextmanager
def _cached_ridge_problem(
    examples: Examples, penalty: float
) -> Iterator[_RidgeProblem | None]:
    """Yield a ridge problem over cached, standardised examples, or None if a class is missing."""
    scaled_inputs = standardize(F.col("inputs"), examples.moments())
    with training_set(examples.with_column("inputs", scaled_inputs)) as training:
        yield _RidgeProblem(training, penalty) if training.counts.has_both else None


def fit_logistic_weights(examples: Examples, penalty: float = L2_PENALTY) -> DataFrame:
    """Return the fitted intercept and standardised weights, or no rows if a class is missing."""
    rows = []
    with _cached_ridge_problem(examples, penalty) as problem:
        if problem:
            intercept, weights = problem.solve(examples.layout.names)
            rows = [(INTERCEPT, intercept), *weights.items()]
    return create_local_dataframe(
        examples.rows.sparkSession, rows, "input_name string, weight double"
    )


def run_feature_elimination(
    examples: Examples, min_features: int = 10, penalty: float = L2_PENALTY
) -> DataFrame:
    """Run recursive feature elimination and return one row per round and input.

    Each round keeps the top half of the inputs by absolute weight, until ``min_features`` remain.
    """
    rows = []
    with _cached_ridge_problem(examples, penalty) as problem:
        if problem:
            rows = list(
                _elimination_steps(problem, examples.layout.names, min_features)
            )
    schema = "round_no int, input_name string, weight double, kept boolean"
    return create_local_dataframe(examples.rows.sparkSession, rows, schema)


def _elimination_steps(
    problem: _RidgeProblem, input_names: list[str], min_features: int
) -> Iterator[tuple]:
    for round_no in count(1):
        _, weights = problem.solve(input_names)
        ranked_names = sorted(input_names, key=lambda name: -abs(weights[name]))
        num_selected = max(min_features, math.ceil(len(input_names) / 2))
        for rank, name in enumerate(ranked_names):
            yield round_no, name, weights[name], rank < num_selected
        if num_selected >= len(input_names):
            return
        input_names = ranked_names[:num_selected]
