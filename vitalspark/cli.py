"""Command-line interface for the training and scoring jobs."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from vitalspark.errors import VitalSparkError
from vitalspark.jobs.scoring import RESULTS_TABLE, SCORING_REJECTS, run_scoring
from vitalspark.jobs.training import TRAINING_REJECTS, TrainingSettings, run_training
from vitalspark.models.catalog import MODEL_NAME
from vitalspark.models.registry import Registry
from vitalspark.models.selection import FULL_SEARCH, QUICK_SEARCH
from vitalspark.session import build_session
from vitalspark.sources.warehouse import CatalogTable, FolderTable, JdbcTable, Table

# Some databases cannot compare values of Spark's default JDBC string type (such as CLOB).
_POINTER_COLUMN_TYPES = "model_name VARCHAR(400), latest_model_id VARCHAR(400)"


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="vitalspark", description=__doc__)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("source", help="path of the observations, or a table name")
    common.add_argument(
        "output", help="folder for the snapshot and for the models or results"
    )
    common.add_argument(
        "--format", default="parquet", help="parquet (default), csv, table, ..."
    )
    common.add_argument("--model-name", default=MODEL_NAME, help="default: %(default)s")
    common.add_argument(
        "--pointer-table", help="SQL table that names the published models"
    )
    common.add_argument(
        "--jdbc",
        type=Path,
        metavar="FILE",
        help="JSON file with the url and options of a database that holds the SQL tables",
    )
    subparsers = parser.add_subparsers(required=True)
    train = subparsers.add_parser(
        "train", parents=[common], help="fit and publish a model"
    )
    train.add_argument(
        "--quick-search",
        action="store_true",
        help="try three candidates on one validation split",
    )
    train.add_argument(
        "--known-labels-only",
        action="store_true",
        help="do not count unknown labels as 0",
    )
    train.add_argument(
        "--keep-other-names",
        action="store_true",
        help="keep the pointers of other model names",
    )
    train.add_argument(
        "--run-id", help="retries with the same id register only one version"
    )
    train.set_defaults(run=_train)
    score = subparsers.add_parser(
        "score", parents=[common], help="apply the published model"
    )
    score.add_argument(
        "--registry", help="output folder of the training run (default: output)"
    )
    score.add_argument(
        "--results-table", help="SQL table to replace, instead of one in output"
    )
    score.add_argument(
        "--describe-records",
        action="store_true",
        help="add each patient's record count and dates",
    )
    score.set_defaults(run=_score)

    options = parser.parse_args(argv)
    try:
        options.run(build_session(), options)
    except (VitalSparkError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = TrainingSettings(
        search=QUICK_SEARCH if options.quick_search else FULL_SEARCH,
        known_labels_only=options.known_labels_only,
        keep_other_names=options.keep_other_names,
    )
    job_args = options.source, options.output, options.model_name, options.format
    run = run_training(
        spark, *job_args, settings, _pointers(spark, options), options.run_id
    )
    _report_rejects(spark, options, TRAINING_REJECTS)
    run.leaderboard.to_table(spark).show(truncate=False)
    run.holdout_metrics().show()
    print(f"Published {run.version.model_id} as {run.version.model_name}")


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    registry = Registry(
        spark, options.registry or options.output, _pointers(spark, options)
    )
    table = _resolve_sql_table(spark, options, options.results_table)
    job_args = options.source, options.output, options.model_name, options.format
    predictions_df = run_scoring(
        spark,
        *job_args,
        registry.catalog(),
        table,
        describe_records=options.describe_records,
    )
    _report_rejects(spark, options, SCORING_REJECTS)
    destination = options.results_table or f"{options.output}/{RESULTS_TABLE}"
    print(f"Stored {predictions_df.count()} predictions in {destination}")


def _pointers(spark: SparkSession, options: argparse.Namespace) -> Table | None:
    return _resolve_sql_table(
        spark,
        options,
        options.pointer_table,
        createTableColumnTypes=_POINTER_COLUMN_TYPES,
    )


def _resolve_sql_table(
    spark: SparkSession,
    options: argparse.Namespace,
    name: str | None,
    **jdbc_defaults: str,
) -> Table | None:
    """Resolve a name to a JDBC table if ``--jdbc`` is set, otherwise to a session catalog table."""
    if name is None:
        return None
    if options.jdbc is None:
        return CatalogTable(spark, name, f"{options.output}/tables/{name}")
    jdbc_options = jdbc_defaults | json.loads(options.jdbc.read_text())
    return JdbcTable(spark, jdbc_options.pop("url"), name, jdbc_options)


def _report_rejects(
    spark: SparkSession, options: argparse.Namespace, name: str
) -> None:
    rejects_table = FolderTable(spark, options.output, name)
    if options.format == "csv" and (count := rejects_table.read().count()):
        print(f"Set {count} unreadable records aside in {rejects_table.path}")
