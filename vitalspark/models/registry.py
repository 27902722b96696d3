"""Model registry for storing versions and publishing them by name.

The registry is the only state shared by training and scoring. A version is written in this order:
artifacts, terms, catalog row, pointer. This ensures that an interrupted job never leaves a pointer
to an incomplete model.
"""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.errors import ModelNotFoundError
from vitalspark.models.catalog import (
    MODEL_NAME,
    POINTER_SCHEMA,
    TERM_SCHEMA,
    VERSION_SCHEMA,
    Catalog,
)
from vitalspark.models.classifier import Classifier
from vitalspark.models.logistic import LogisticModel
from vitalspark.runtime import run_concurrently, materialize, create_local_dataframe
from vitalspark.sources.files import qualify_path
from vitalspark.sources.stored_table import StoredTable
from vitalspark.sources.warehouse import Table


@dataclass(frozen=True)
class Version:
    """Metadata identifying a model version. ``created_at`` is a timezone-naive UTC timestamp."""

    model_name: str = MODEL_NAME
    model_id: str = field(default_factory=lambda: f"model.{uuid.uuid4()}")
    created_at: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )

    @property
    def display_name(self) -> str:
        return f"{self.model_name} Model {self.created_at:%m%d_%H:%M:%S}_UTC"


class Registry:
    """A model registry backed by tables under ``root``.

    Pass ``pointers`` to store the version pointers in a warehouse table instead.
    """

    def __init__(self, spark: SparkSession, root: str, pointers: Table | None = None):
        self.spark = spark
        self.root = root
        self._versions = StoredTable(
            spark, f"{root}/MODEL_CATALOG", empty_schema=VERSION_SCHEMA
        )
        self._terms = StoredTable(
            spark, f"{root}/MODEL_TERMS", ["model_id"], TERM_SCHEMA
        )
        self._pointers = pointers or StoredTable(
            spark, f"{root}/MODELS_INFO", empty_schema=POINTER_SCHEMA
        )

    @classmethod
    def copy_of(cls, catalog: Catalog, root: str) -> "Registry":
        """Open the registry at ``root``, seeding it from ``catalog`` if it does not exist yet."""
        registry = cls(catalog.versions.sparkSession, root)
        if not registry._pointers.exists():
            copy_actions = [
                lambda: registry._terms.replace(catalog.terms),
                lambda: registry._versions.replace(catalog.versions),
            ]
            run_concurrently(registry.spark, copy_actions)
            registry._pointers.replace(catalog.pointers)
        return registry

    def catalog(self) -> Catalog:
        """Read the current version, term and pointer tables."""
        return Catalog(self._versions.read(), self._terms.read(), self._pointers.read())

    def holds(self, version: Version) -> bool:
        """Return whether the version's model ID is registered in the catalog."""
        return (
            not self._versions.read()
            .where(F.col("model_id") == version.model_id)
            .isEmpty()
        )

    def register(
        self, version: Version, model: Classifier | LogisticModel, description: str
    ) -> None:
        """Save a model and append its catalog row, unless its ID is already registered."""
        if self.holds(version):
            return
        attempt_id = uuid.uuid4().hex
        logistic = model.as_logistic() if isinstance(model, Classifier) else model
        artifact_path = None
        if isinstance(model, Classifier):
            artifact_path = qualify_path(
                self.spark, f"{self.root}/artifacts/{attempt_id}"
            )
            model.save(self.spark, artifact_path)
        if logistic and logistic.weights:
            terms = [
                (version.model_id, name, weight)
                for name, weight in logistic.weights.items()
            ]
            self._terms.add(
                create_local_dataframe(self.spark, terms, TERM_SCHEMA), attempt_id
            )
        row = (
            version.model_id,
            version.model_name,
            version.display_name,
            description,
            version.created_at,
            logistic and logistic.intercept,
            artifact_path,
        )
        self._versions.add(
            create_local_dataframe(self.spark, [row], VERSION_SCHEMA), version.model_id
        )

    def publish(self, version: Version, keep_other_names: bool = False) -> None:
        """Publish a registered version under its model name.

        Pointers for all other model names are removed unless ``keep_other_names`` is set.
        """
        if not self.holds(version):
            raise ModelNotFoundError(
                f"register {version.model_id!r} before publishing it"
            )
        pointer = (version.model_name, version.model_id)
        pointers_df = create_local_dataframe(self.spark, [pointer], POINTER_SCHEMA)
        if keep_other_names:
            self._pointers.create(pointers_df)
            other_pointers_df = self._pointers.read().where(
                F.col("model_name") != version.model_name
            )
            pointers_df = materialize(pointers_df.unionByName(other_pointers_df))
        self._pointers.replace(pointers_df)

    def publish_newest(self) -> DataFrame:
        """Publish the latest version of every model in the catalog and report the changes."""
        changes_df = materialize(self.catalog().pointers_to_newest())
        self._pointers.replace(changes_df.select("model_name", "latest_model_id"))
        return self._pointers.read().join(
            changes_df.drop("latest_model_id"), "model_name"
        )
