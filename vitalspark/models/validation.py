"""Out-of-sample predictions for historical patients."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sampling import assign_fold
from vitalspark.models.classifier import (
    RANDOM_FOREST,
    Candidate,
    fit_classifier,
    training_set,
)
from vitalspark.models.inputs import Examples, encode_examples, prepare_examples
from vitalspark.operators.patients import summarize
from vitalspark.runtime import collect_bounded, run_concurrently
from vitalspark.schema import LABEL, PATIENT, ROW_COLUMNS

# Four quarters per year across the supported timestamp range.
_MAX_QUARTERS = 40_000


def predict_out_of_fold(
    observations: DataFrame, num_folds: int = 3, candidate: Candidate = RANDOM_FOREST
) -> DataFrame:
    """Return each feature row's fold and its probability from a model trained on the other folds."""
    examples = prepare_examples(summarize(observations)).with_column(
        "fold_no", assign_fold(num_folds)
    )
    fold = F.col("fold_no")
    splits = [(fold != index, fold == index) for index in range(num_folds)]
    return _score_splits(examples, splits, candidate).select(
        *ROW_COLUMNS, fold, "probability"
    )


def run_quarterly_backtest(
    observations: DataFrame, candidate: Candidate = RANDOM_FOREST
) -> DataFrame:
    """Score each quarter after the first with a model trained on all earlier quarters.

    Patients are assigned to the quarter of their latest observation. Those with no observation
    timestamp are excluded.
    """
    examples = encode_examples(summarize(observations))
    latest_quarter = F.trunc(F.max("observed_at").cast("date"), "quarter").alias(
        "quarter_start"
    )
    patient_quarters_df = observations.groupBy(PATIENT).agg(latest_quarter).dropna()
    examples = Examples(
        examples.layout, examples.rows.join(patient_quarters_df, PATIENT)
    ).ready_to_fit()

    quarter = F.col("quarter_start")
    quarter_rows = collect_bounded(
        examples.rows.select(quarter).distinct(), _MAX_QUARTERS, "quarters"
    )
    splits = [
        (quarter < start, quarter == start) for (start,) in sorted(quarter_rows)[1:]
    ]
    empty_splits = [(F.lit(False), F.lit(False))]
    scored_df = _score_splits(examples, splits or empty_splits, candidate)
    return scored_df.select(quarter, *ROW_COLUMNS, "training_rows", "probability")


def predict_unlabelled_patients(
    observations: DataFrame, candidate: Candidate = RANDOM_FOREST
) -> DataFrame:
    """Train on labelled rows only and score the patients who have no label on any row."""
    examples = prepare_examples(summarize(observations), keep_unknown_labels=True)
    labelled = examples.where(F.col(LABEL).isNotNull())
    unlabelled_df = examples.rows.where(F.col(LABEL).isNull()).drop(LABEL)
    return fit_classifier(labelled, candidate).apply(
        unlabelled_df.join(labelled.rows, PATIENT, "left_anti")
    )


def _score_splits(
    examples: Examples, splits: Sequence[tuple[Column, Column]], candidate: Candidate
) -> DataFrame:
    """Fit a model for each (train, test) pair of filters and union the test predictions."""

    def score_split(train_filter: Column, test_filter: Column) -> DataFrame:
        with training_set(examples.where(train_filter)) as training:
            scored_df = training.fit(candidate).with_probability(
                examples.rows.where(test_filter)
            )
        return scored_df.withColumn(
            "training_rows", F.lit(training.counts.total).cast("bigint")
        )

    actions = [partial(score_split, *split) for split in splits]
    return reduce(
        DataFrame.union, run_concurrently(examples.rows.sparkSession, actions)
    )
