"""Worklists and forecasts for care teams, from the published model and the inference extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.models.catalog import MODEL_NAME, Catalog
from vitalspark.models.explanations import get_top_contributions
from vitalspark.operators.patients import summarize
from vitalspark.reports import care
from vitalspark.reports.dependence import compute_partial_dependence
from vitalspark.sources.inputs import DataFolder


def high_risk_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each town's 20 highest-risk patients among those predicted to be readmitted."""
    data = DataFolder(spark, data_dir)
    observations = data.inference()
    risks = Catalog.in_folder(data).published().risks(observations)
    return care.build_worklist(risks, observations)


def expected_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected readmissions among scored patients, by town and condition."""
    data = DataFolder(spark, data_dir)
    observations = data.inference()
    risks = Catalog.in_folder(data).published().risks(observations)
    return care.compute_expected_readmissions(risks, observations)


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three positive feature contributions to each flagged patient's risk."""
    data = DataFolder(spark, data_dir)
    model = Catalog.in_folder(data).published().logistic()
    return get_top_contributions(summarize(data.inference(), labelled=False), model)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of risk on age and each feature over its observed range."""
    data = DataFolder(spark, data_dir)
    model = Catalog.in_folder(data).published().model
    return compute_partial_dependence(
        summarize(data.inference(), labelled=False), model
    )


def daily_risk_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's risk as of the end of each day with a valid observation."""
    data = DataFolder(spark, data_dir)
    return care.compute_daily_risks(
        data.inference(), Catalog.in_folder(data).published().model
    )


def model_swap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose alert would change under the latest unpublished model version, if any."""
    data = DataFolder(spark, data_dir)
    catalog = Catalog.in_folder(data)
    published = catalog.published()
    # With no challenger, compare the published model with itself, which yields no changed alerts.
    challenger = catalog.challenger(MODEL_NAME, published.model_id) or published
    changed_alerts = care.find_changed_alerts(data.inference(), published, challenger)
    return changed_alerts.withColumn("challenger_id", F.lit(challenger.model_id))
