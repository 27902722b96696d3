"""Expressions for validating measurements and imputing missing attributes and labels."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalspark.schema import AGE, CODE, GENDER, LABEL, PATIENT, VALUE

# Defaults for a missing label, age or gender in model input.
FILL_VALUES = {LABEL: 0, AGE: 0, GENDER: "0"}

# A deviation or contribution below this is rounding noise.
EPSILON = 1e-9

# Far larger than any real measurement, but small enough for sums of squares to stay finite.
MAX_INPUT_MAGNITUDE = 1e100


def bounded(number: Column) -> Column:
    """Clip a model input to the finite range used for all training and prediction.

    Null becomes 0, and values are clipped to +/- ``MAX_INPUT_MAGNITUDE``. NaN, which occurs when
    an extreme reading overflows a statistic, maps to the upper bound.
    """
    return F.greatest(
        F.least(F.nvl(number, F.lit(0.0)), F.lit(MAX_INPUT_MAGNITUDE)),
        F.lit(-MAX_INPUT_MAGNITUDE),
    )


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values; Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def finite_value() -> Column:
    """Return the measured value, or null if it is NaN or infinite."""
    value = F.col(VALUE).cast("double")
    return F.when(is_finite(value), value)


def is_valid_observation() -> Column:
    """Return true for rows with a patient, a code and a finite value; never null."""
    has_required_fields = (
        F.col(PATIENT).isNotNull() & F.col(CODE).isNotNull() & F.col(VALUE).isNotNull()
    )
    return has_required_fields & is_finite(F.col(VALUE))


def is_positive() -> Column:
    """Return true for label 1. Any other label, including null, is negative."""
    return F.col(LABEL).eqNullSafe(1)


def fill_missing(column: str) -> Column:
    """Fill nulls in the label, age or gender column with its default value."""
    return F.coalesce(column, F.lit(FILL_VALUES[column]))


def age_band() -> Column:
    """Round age down to a multiple of ten."""
    return (F.floor(F.col(AGE) / 10) * 10).try_cast("int")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
