"""Plans that read and update published model pointers. Changes apply to a copy of the catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.jobs.baseline import publish_baseline
from vitalspark.models.catalog import Catalog
from vitalspark.models.registry import Registry, Version
from vitalspark.runtime import make_scratch_path
from vitalspark.sources.inputs import DataFolder

BASELINE_VERSION = Version(
    model_id="model.baseline", created_at=datetime(2025, 6, 1, 8, 30)
)


def resolve_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each model name's published version and report dangling or stale pointers."""
    return Catalog.in_folder(DataFolder(spark, data_dir)).pointer_status()


def publish_baseline_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: Version = BASELINE_VERSION,
) -> DataFrame:
    """Register and publish the majority-class baseline, and return the updated catalog."""
    data = DataFolder(spark, data_dir)
    registry = _copy_registry(data, output)
    publish_baseline(data.training(), registry, version)
    catalog = registry.catalog()
    published_ids = catalog.pointers.select(
        F.col("latest_model_id").alias("model_id")
    ).distinct()
    return (
        catalog.versions.join(
            published_ids.withColumn("published", F.lit(True)), "model_id", "left"
        )
        .select(
            "model_id",
            "model_name",
            "display_name",
            "created_at",
            "intercept",
            "published",
        )
        .fillna(False)
    )


def publish_pointers_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a pointer to each model name's latest version, leaving other pointers unchanged."""
    return _copy_registry(DataFolder(spark, data_dir), output).publish_newest()


def _copy_registry(data: DataFolder, output: str | None) -> Registry:
    return Registry.copy_of(
        Catalog.in_folder(data), output or make_scratch_path(data.spark, "models")
    )
