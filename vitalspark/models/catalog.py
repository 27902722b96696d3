"""Look up model versions and the published version for each model name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalspark.errors import ModelNotFoundError
from vitalspark.models.classifier import Classifier
from vitalspark.models.inputs import MAX_INPUTS
from vitalspark.models.logistic import LogisticModel, predict_logistic_risks
from vitalspark.operators.metrics import get_max_risk_per_patient
from vitalspark.operators.patients import PatientSummary, summarize
from vitalspark.runtime import collect_bounded
from vitalspark.schema import PATIENT, require_columns
from vitalspark.sources.inputs import DataFolder

MODEL_NAME = "Readmission"

POINTER_SCHEMA = "model_name string, latest_model_id string"
TERM_SCHEMA = "model_id string, feature_name string, weight double"
# Logistic versions have an intercept and terms. Versions trained here have an artifact path.
VERSION_SCHEMA = (
    "model_id string, model_name string, display_name string, description string,"
    " created_at timestamp_ntz, intercept double, artifact_path string"
)
_OPTIONAL_COLUMNS = ("display_name", "description", "artifact_path")


@dataclass(frozen=True)
class StoredModel:
    """A model version loaded from the catalog."""

    model_id: str
    model: LogisticModel | Classifier

    def predict(self, summary: PatientSummary) -> DataFrame:
        """Return predictions for the results table, tagged with ``model_id``."""
        return self.model.predict(summary).withColumn("model_id", F.lit(self.model_id))

    def risks(
        self, observations: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Predict ``risk`` for each patient with measurements, per ``group_cols`` group."""
        return predict_risks({"risk": self}, observations, group_cols)

    def logistic(self) -> LogisticModel:
        """Return the logistic model for callers that need its weights; raise if it is not one."""
        if not isinstance(self.model, LogisticModel):
            raise ModelNotFoundError(
                f"{self.model_id!r} is a {self.model.family} without weights"
            )
        return self.model


def predict_risks(
    models: Mapping[str, StoredModel],
    observations: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Predict risk for each patient with measurements, using one or more models of any family.

    Each key of ``models`` names an output column.
    """
    if all(isinstance(stored.model, LogisticModel) for stored in models.values()):
        logistic_models = {name: stored.model for name, stored in models.items()}
        return predict_logistic_risks(observations, logistic_models, group_cols)
    # Use a composite patient key so that each (group, patient) pair is scored independently.
    rekeyed = observations.dropna(subset=PATIENT).withColumn(
        PATIENT, F.struct(*group_cols, PATIENT)
    )
    summary = summarize(rekeyed, labelled=False)
    risks = (
        get_max_risk_per_patient(stored.predict(summary), name)
        for name, stored in models.items()
    )
    joined = reduce(lambda left, right: left.join(right, PATIENT), risks)
    return joined.select(f"{PATIENT}.*", *models)


@dataclass(frozen=True)
class Catalog:
    """Read-only access to the three model tables, backed by files or a warehouse."""

    versions: DataFrame
    terms: DataFrame
    pointers: DataFrame

    @classmethod
    def in_folder(cls, data: DataFolder) -> "Catalog":
        """Read ``model_catalog``, ``model_terms`` and ``models_info`` from a data folder."""
        schemas = {
            "model_catalog": VERSION_SCHEMA,
            "model_terms": TERM_SCHEMA,
            "models_info": POINTER_SCHEMA,
        }
        # Validate first: reading with an explicit schema would fill missing columns with nulls.
        for table, schema in schemas.items():
            required_cols = [
                name
                for name in StructType.fromDDL(schema).names
                if name not in _OPTIONAL_COLUMNS
            ]
            require_columns(data.read(table), required_cols)
        return cls(*(data.read(table, schema) for table, schema in schemas.items()))

    def resolve(self, model_name: str = MODEL_NAME) -> str:
        """Return the ID of the version published as ``model_name``."""
        matching = self.pointers.where(F.col("model_name") == model_name).select(
            "latest_model_id"
        )
        rows = collect_bounded(matching, 1, f"pointer for {model_name!r}")
        if not rows:
            raise ModelNotFoundError(f"no model is published as {model_name!r}")
        return rows[0][0]

    def published(self, model_name: str = MODEL_NAME) -> StoredModel:
        """Load the version published as ``model_name``."""
        return self.load(self.resolve(model_name))

    def load(self, model_id: str) -> StoredModel:
        """Load a version in the representation that is cheapest to score with."""
        return self.load_all([self._version(model_id)])[0]

    def load_all(self, versions: Sequence[Row]) -> list[StoredModel]:
        """Load the models for the given catalog rows, fetching all their terms in one query."""
        weights = {
            version.model_id: {}
            for version in versions
            if version.intercept is not None
        }
        terms = self.terms.where(F.col("model_id").isin(list(weights)))
        for term in collect_bounded(terms, len(weights) * MAX_INPUTS, "terms"):
            weights[term.model_id][term.feature_name] = term.weight

        def load_model(version: Row) -> LogisticModel | Classifier:
            if version.intercept is None:
                return Classifier.load(
                    self.versions.sparkSession, version.artifact_path
                )
            return LogisticModel(version.intercept, weights[version.model_id])

        return [
            StoredModel(version.model_id, load_model(version)) for version in versions
        ]

    def load_classifier(self, model_id: str) -> Classifier:
        """Load the saved Spark ML classifier for a version registered by a training job."""
        path = self._version(model_id).artifact_path
        if path is None:
            raise ModelNotFoundError(f"{model_id!r} is stored as terms only")
        return Classifier.load(self.versions.sparkSession, path)

    def challenger(self, model_name: str, published_id: str) -> StoredModel | None:
        """Load the latest version of ``model_name`` other than the published one, if any."""
        is_candidate = (F.col("model_name") == model_name) & (
            F.col("model_id") != published_id
        )
        newest_first = [F.desc("created_at"), F.desc("model_id")]
        latest_version = self.versions.where(is_candidate).orderBy(newest_first).first()
        return self.load(latest_version.model_id) if latest_version else None

    def pointer_status(self) -> DataFrame:
        """Report whether each pointer's version exists, with counts of terms and newer versions."""
        join_key = F.col("model_id").alias("latest_model_id")
        term_counts = self.terms.groupBy(join_key).agg(F.count("*").alias("term_count"))
        version_times = self.versions.select(
            "model_name", F.col("created_at").alias("sibling_time")
        )
        targets = self.versions.select(join_key, "created_at")
        in_catalog = F.col("created_at").isNotNull()
        return (
            self.pointers.join(targets, "latest_model_id", "left")
            .join(version_times, "model_name", "left")
            .groupBy("model_name", "latest_model_id", "created_at")
            .agg(F.count_if(F.col("sibling_time") > F.col("created_at")).alias("newer"))
            .join(term_counts, "latest_model_id", "left")
            .select(
                "model_name",
                "latest_model_id",
                in_catalog.alias("in_catalog"),
                "created_at",
                F.zeroifnull("term_count").alias("term_count"),
                F.when(in_catalog, F.col("newer")).alias("newer_versions"),
            )
        )

    def pointers_to_newest(self) -> DataFrame:
        """Preview an upsert pointing each model name at its newest version, with change kinds."""
        newest_versions = self.versions.groupBy("model_name").agg(
            F.max(F.struct("created_at", "model_id"))["model_id"].alias("newest_id")
        )
        previous_id = F.col("latest_model_id")
        newest_id = F.col("newest_id")
        change_kind = (
            F.when(previous_id.isNull(), "inserted")
            .when(newest_id.isNull(), "kept")
            .when(newest_id == previous_id, "unchanged")
            .otherwise("updated")
        )
        return self.pointers.join(newest_versions, "model_name", "full").select(
            "model_name",
            F.coalesce(newest_id, previous_id).alias("latest_model_id"),
            previous_id.alias("previous_model_id"),
            change_kind.alias("change_kind"),
        )

    def _version(self, model_id: str) -> Row:
        matching = self.versions.where(F.col("model_id") == model_id)
        rows = collect_bounded(matching, 1, f"catalog row for {model_id!r}")
        if not rows:
            raise ModelNotFoundError(f"the catalog has no version {model_id!r}")
        return rows[0]
