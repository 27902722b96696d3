"""Bootstrap confidence intervals for accuracy, recall and ROC AUC.

Resampling patients is equivalent to redrawing the cell counts of a risk-by-outcome contingency
table. Spark aggregates patients into about a thousand ordered cells in one pass. Each resample is
then a multinomial draw over those cells, so its cost is independent of the data size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.risk import is_flagged
from vitalspark.functions.sampling import DEFAULT_SEED
from vitalspark.operators.metrics import compute_risk_histogram
from vitalspark.operators.ordering import with_running_totals
from vitalspark.runtime import collect_bounded, create_local_dataframe

_NUM_STRATA = 512


def bootstrap_confidence_intervals(
    predictions: DataFrame,
    confidence_level: float = 0.95,
    num_resamples: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each metric's exact value and percentile interval, or nulls if it is undefined."""
    strata = collect_bounded(
        _build_risk_strata(predictions), _NUM_STRATA + 2, "risk strata"
    )
    _, flagged, positives, negatives, concordant_pairs = (
        np.array(sorted(strata), float).reshape(-1, 5).T
    )
    # Assume that resampled pairs within a stratum have the same concordance rate as observed pairs.
    stratum_concordance = _safe_divide(
        concordant_pairs - positives * _exclusive_cumsum(negatives),
        positives * negatives,
    )
    stratum_concordance = np.nan_to_num(stratum_concordance)

    counts = np.concatenate([positives, negatives])
    resampled_counts = np.zeros((num_resamples, len(counts)))
    if strata:
        rng = np.random.default_rng(seed)
        resampled_counts[:] = rng.multinomial(
            int(counts.sum()), counts / counts.sum(), num_resamples
        )
    estimates = _compute_metrics(counts, flagged, stratum_concordance)
    tail_prob = (1 - confidence_level) / 2
    rows = []
    for metric, values in _compute_metrics(
        resampled_counts, flagged, stratum_concordance
    ).items():
        if np.isnan(estimates[metric]):
            rows.append((metric, None, None, None))
        else:
            bounds = np.nanquantile(values, [tail_prob, 1 - tail_prob]).clip(0, 1)
            rows.append((metric, float(estimates[metric]), *bounds.tolist()))
    schema = "metric string, estimate double, lower_bound double, upper_bound double"
    return create_local_dataframe(predictions.sparkSession, rows, schema)


def _build_risk_strata(predictions: DataFrame) -> DataFrame:
    """Bin risks into strata that hold a small share of each class and never span the threshold."""
    histogram = with_running_totals(
        compute_risk_histogram(predictions), ["risk"], ["positives", "negatives"]
    )
    balanced_cdf = sum(
        F.zeroifnull(
            F.try_divide(F.col(f"running_{name}") - F.col(name) / 2, f"total_{name}")
        )
        / 2
        for name in ("positives", "negatives")
    )
    concordant_pairs = F.col("positives") * (
        F.col("running_negatives") - F.col("negatives") / 2
    )
    return histogram.groupBy(F.floor(balanced_cdf * _NUM_STRATA), is_flagged()).agg(
        F.sum("positives"), F.sum("negatives"), F.sum(concordant_pairs)
    )


def _compute_metrics(
    counts: np.ndarray, flagged: np.ndarray, stratum_concordance: np.ndarray
) -> dict:
    """Compute metrics for one or more count vectors (positives per stratum, then negatives)."""
    positives, negatives = np.split(counts, 2, axis=-1)
    true_positives = positives @ flagged
    true_negatives = negatives @ (1 - flagged)
    concordant_pairs = (
        positives * (_exclusive_cumsum(negatives) + stratum_concordance * negatives)
    ).sum(-1)
    return {
        "accuracy": _safe_divide(true_positives + true_negatives, counts.sum(-1)),
        "recall": _safe_divide(true_positives, positives.sum(-1)),
        "roc_area": _safe_divide(
            concordant_pairs, positives.sum(-1) * negatives.sum(-1)
        ),
    }


def _exclusive_cumsum(counts: np.ndarray) -> np.ndarray:
    return counts.cumsum(-1) - counts


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.nan)
