"""Plans for scoring with the published model from the data folder's catalog."""

from pyspark.sql import DataFrame, SparkSession

from vitalspark.jobs.hosted import Service, embedded_service, score_through_service
from vitalspark.jobs.ingest import ingest_bucket
from vitalspark.jobs.scoring import results_table, run_scoring, score
from vitalspark.models.catalog import Catalog
from vitalspark.runtime import make_scratch_path
from vitalspark.sources.inputs import INFERENCE, DataFolder


def scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the inference extract and overwrite the results table."""
    data = DataFolder(spark, data_dir)
    output = output or make_scratch_path(spark, "scoring")
    source_path = data.path("infer_observations")
    return run_scoring(spark, source_path, output, catalog=Catalog.in_folder(data))


def scoring_job_from_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the current CSV files in the inference bucket and overwrite the results table."""
    data = DataFolder(spark, data_dir)
    output = output or make_scratch_path(spark, "scoring")
    model = Catalog.in_folder(data).published()
    events = data.read("upload_events")
    lines = data.read("upload_lines")
    records = ingest_bucket(events, lines, INFERENCE, f"{output}/scoring_records")
    return score(records.accepted, model, output)


def hosted_endpoint_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    service: Service = embedded_service,
) -> DataFrame:
    """Score the inference extract by sending JSON payloads to a service deployed for this run."""
    data = DataFolder(spark, data_dir)
    results = results_table(spark, output or make_scratch_path(spark, "scoring"))
    model = Catalog.in_folder(data).published()
    return score_through_service(data.inference(), model, service, results)
