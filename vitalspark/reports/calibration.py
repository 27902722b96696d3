"""Platt scaling: fit a slope and intercept that calibrate predicted risks to reported outcomes."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.errors import VitalSparkError
from vitalspark.functions.risk import sigmoid
from vitalspark.operators.metrics import compute_risk_histogram
from vitalspark.runtime import materialize, create_local_dataframe

RISK_FLOOR = 1e-6
L2_PENALTY = 1e-6

_STEP_TOLERANCE = 1e-6
_LOSS_TOLERANCE = 1e-13
_MAX_ITERATIONS = 200
_SCHEMA = "patients bigint, slope double, intercept double, log_loss_before double, log_loss_after double"


@dataclass(frozen=True)
class _CalibrationFit:
    """A slope and intercept (``line``), with the mean log loss and Newton step at that point."""

    patients: int
    line: np.ndarray
    loss: float
    step: np.ndarray

    @property
    def objective(self) -> float:
        return self.loss + L2_PENALTY * self.line @ self.line


def recalibrate(labelled_risks: DataFrame) -> DataFrame:
    """Fit the log-odds slope and intercept that minimize mean log loss; no row for empty input.

    A small L2 penalty keeps the coefficients finite under perfect separation. The objective is then
    so flat near the optimum that gradient methods stop early, so Newton's method is used. It needs
    few iterations, each a single aggregation over the distinct risks.
    """
    spark = labelled_risks.sparkSession
    clipped_risk = F.least(F.greatest("risk", F.lit(RISK_FLOOR)), F.lit(1 - RISK_FLOOR))
    histogram = materialize(
        compute_risk_histogram(labelled_risks).withColumn(
            "logit", F.log(clipped_risk / (1 - clipped_risk))
        )
    )
    if histogram.isEmpty():
        return create_local_dataframe(spark, [], _SCHEMA)

    baseline = best = _evaluate_fit(histogram, np.array([1.0, 0.0]))
    step = best.step
    for _ in range(_MAX_ITERATIONS):
        if np.abs(step).max() < _STEP_TOLERANCE:
            row = (best.patients, *best.line.tolist(), baseline.loss, best.loss)
            return create_local_dataframe(spark, [row], _SCHEMA)
        candidate = _evaluate_fit(histogram, best.line + step)
        if candidate.objective <= best.objective + _LOSS_TOLERANCE:
            best, step = candidate, candidate.step
        else:
            step = step / 4
    raise VitalSparkError(f"recalibration did not converge in {_MAX_ITERATIONS} passes")


def _evaluate_fit(histogram: DataFrame, coefficients: np.ndarray) -> _CalibrationFit:
    slope, intercept = coefficients.tolist()
    logit = F.col("logit")
    positives = F.col("positives")
    negatives = F.col("negatives")
    scaled_logit = slope * logit + intercept
    loss = positives * _softplus(-scaled_logit) + negatives * _softplus(scaled_logit)
    error = negatives * sigmoid(scaled_logit) - positives * sigmoid(-scaled_logit)
    curvature = (positives + negatives) * sigmoid(scaled_logit) * sigmoid(-scaled_logit)
    terms = [
        loss,
        error * logit,
        error,
        curvature * logit * logit,
        curvature * logit,
        curvature,
    ]
    patient_count, *sums = histogram.agg(
        F.sum(positives + negatives), *map(F.sum, terms)
    ).first()

    mean_loss, *gradient, hess_slope, hess_cross, hess_intercept = (
        total / patient_count for total in sums
    )
    hessian = np.array(
        [[hess_slope, hess_cross], [hess_cross, hess_intercept]]
    ) + 2 * L2_PENALTY * np.eye(2)
    step = -np.linalg.solve(hessian, np.array(gradient) + 2 * L2_PENALTY * coefficients)
    return _CalibrationFit(patient_count, coefficients, mean_loss, step)


def _softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))
