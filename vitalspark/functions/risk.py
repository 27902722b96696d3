"""Expressions that convert log-odds to probabilities, risk scores and alerts.

A patient's *risk* is their highest predicted probability, rounded to six decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_THRESHOLD = 0.5
RISK_DECIMALS = 6


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + F.exp(-logit))


def round_risk(probability: Column) -> Column:
    """Round a probability to reporting precision, giving at most 1,000,001 distinct values."""
    return F.round(probability, RISK_DECIMALS)


def is_flagged(column: str = "risk") -> Column:
    """Return true where a risk or probability exceeds the readmission alert threshold."""
    return F.col(column) > ALERT_THRESHOLD


def confusion_counts() -> list[Column]:
    """Return confusion matrix aggregates over the ``risk`` and ``outcome`` columns."""
    flagged = is_flagged()
    readmitted = F.col("outcome") == 1
    return [
        F.count_if(flagged & readmitted).alias("true_positives"),
        F.count_if(flagged & ~readmitted).alias("false_positives"),
        F.count_if(~flagged & ~readmitted).alias("true_negatives"),
        F.count_if(~flagged & readmitted).alias("false_negatives"),
    ]


def accuracy() -> Column:
    """Compute accuracy from the confusion matrix counts; null if there are no patients."""
    correct = F.col("true_positives") + F.col("true_negatives")
    return F.try_divide(
        correct, correct + F.col("false_positives") + F.col("false_negatives")
    )
