"""Plans for model training, selection and validation on the training extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.jobs.training import split_examples, train_side
from vitalspark.models import standardized, trees, validation
from vitalspark.models.classifier import RANDOM_FOREST, Classifier, fit_classifier
from vitalspark.models.explanations import explain_predictions
from vitalspark.models.inputs import Examples, prepare_examples
from vitalspark.models.selection import FULL_SEARCH, compare_candidates
from vitalspark.operators.patients import summarize
from vitalspark.runtime import make_scratch_path
from vitalspark.sources.inputs import DataFolder


def _load_training_examples(spark: SparkSession, data_dir: str) -> Examples:
    return prepare_examples(summarize(DataFolder(spark, data_dir).training()))


def _save_and_reload(
    spark: SparkSession, classifier: Classifier, model_dir: str | None
) -> Classifier:
    model_dir = model_dir or make_scratch_path(spark, "model")
    classifier.save(spark, model_dir)
    return Classifier.load(spark, model_dir)


def model_selection_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate four classifier families, two configurations each, against the baseline."""
    return compare_candidates(
        _load_training_examples(spark, data_dir), FULL_SEARCH
    ).to_table(spark)


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularised logistic regression on all feature rows and return standardised weights."""
    return standardized.fit_logistic_weights(_load_training_examples(spark, data_dir))


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run recursive feature elimination, halving the logistic model's inputs until ten remain."""
    return standardized.run_feature_elimination(
        _load_training_examples(spark, data_dir)
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a shallow decision tree and return its nodes as rules that clinicians can read."""
    return trees.fit_tree_rules(_load_training_examples(spark, data_dir))


def random_forest_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a random forest on the training split, save and reload it, then score both splits."""
    examples = split_examples(summarize(DataFolder(spark, data_dir).training()))
    classifier = _save_and_reload(
        spark, fit_classifier(train_side(examples), RANDOM_FOREST), output
    )
    return classifier.apply(examples.rows)


def boosted_trees_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save boosted trees with early stopping on the training split; score both splits."""
    examples = split_examples(summarize(DataFolder(spark, data_dir).training()))
    classifier = _save_and_reload(
        spark, trees.fit_boosted_trees(train_side(examples)), output
    )
    return classifier.apply(examples.rows).withColumn(
        "tree_count", F.lit(trees.count_trees(classifier))
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold prediction for every patient in the training extract."""
    return validation.predict_out_of_fold(DataFolder(spark, data_dir).training())


def known_outcome_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the recorded labels and return predictions for unlabelled patients."""
    return validation.predict_unlabelled_patients(
        DataFolder(spark, data_dir).training()
    )


def scheduled_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarterly retraining, scoring each quarter with a model fit on earlier quarters."""
    return validation.run_quarterly_backtest(DataFolder(spark, data_dir).training())


def selected_model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the best classifier and return feature contributions for each inference prediction."""
    examples = _load_training_examples(spark, data_dir)
    classifier = fit_classifier(
        examples, compare_candidates(examples, FULL_SEARCH).winner
    )
    inference_summary = summarize(
        DataFolder(spark, data_dir).inference(), labelled=False
    )
    return explain_predictions(
        inference_summary, classifier, [mean for mean, _ in examples.moments()]
    )
