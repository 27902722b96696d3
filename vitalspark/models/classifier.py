"""Spark ML classifiers bundled with the input layout they were trained on."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import batched

from pyspark.ml import Model, classification
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.risk import is_flagged
from vitalspark.functions.sampling import DEFAULT_SEED
from vitalspark.models.inputs import Examples, InputLayout
from vitalspark.models.logistic import LogisticModel
from vitalspark.operators.features import Feature
from vitalspark.operators.patients import PatientSummary
from vitalspark.runtime import cached
from vitalspark.schema import AGE, GENDER, PATIENT, ROW_COLUMNS
from vitalspark.sources import files

LOGISTIC = "logistic_regression"
TREE = "decision_tree"
FOREST = "random_forest"
BOOSTED = "boosted_trees"
BASELINE = "baseline"

_FAMILIES = {
    LOGISTIC: (
        classification.LogisticRegression,
        classification.LogisticRegressionModel,
    ),
    TREE: (
        classification.DecisionTreeClassifier,
        classification.DecisionTreeClassificationModel,
    ),
    FOREST: (
        classification.RandomForestClassifier,
        classification.RandomForestClassificationModel,
    ),
    BOOSTED: (classification.GBTClassifier, classification.GBTClassificationModel),
}

_SAVES = "[0-9]" * 6

# Input values per training partition, bounded to balance task overhead against memory pressure.
_MIN_PARTITION_CELLS = 400_000
_MAX_PARTITION_CELLS = 16_000_000
# Soft limit on training partitions, exceeded only when the data size requires it.
PARTITIONS_SETTING = "spark.vitalspark.training.partitions"
_DEFAULT_PARTITIONS = "8"


@dataclass(frozen=True)
class Candidate:
    """A classifier family and its hyperparameters, keyed by Spark ML parameter name."""

    family: str
    parameters: Mapping[str, object] = field(default_factory=dict)

    @property
    def settings(self) -> str:
        return (
            ", ".join(f"{name}={value}" for name, value in self.parameters.items())
            or "defaults"
        )


# Default for jobs without hyperparameter search: needs few passes and is robust to device faults.
RANDOM_FOREST = Candidate(
    FOREST, {"numTrees": 30, "maxDepth": 6, "minInstancesPerNode": 10}
)


def with_feature_vectors(rows: DataFrame) -> DataFrame:
    """Add a Spark ML ``features`` vector from ``inputs``, unless it already replaced ``inputs``."""
    if "inputs" not in rows.columns:
        return rows
    return rows.withColumn("features", array_to_vector("inputs"))


def checkpoint_as_vectors(examples: Examples) -> Examples:
    """Replace ``inputs`` with ``features`` and checkpoint for repeated fitting and scoring."""
    return Examples(examples.layout, _compact_vectors(examples)).ready_to_fit()


def _compact_vectors(examples: Examples) -> DataFrame:
    """Replace ``inputs`` with ``features`` vectors, using the sparse format where it is smaller."""
    if "inputs" not in examples.rows.columns:
        return examples.rows
    # Without size metadata, the assembler and every estimator would run a job to infer the size.
    size_metadata = {"ml_attr": {"num_attrs": len(examples.layout.names)}}
    dense_vectors = examples.rows.withColumn("inputs", array_to_vector("inputs"))
    assembler = VectorAssembler(inputCols=["inputs"], outputCol="features")
    vectors = assembler.transform(dense_vectors.withMetadata("inputs", size_metadata))
    return vectors.drop("inputs").withMetadata("features", size_metadata)


@dataclass(frozen=True)
class Classifier:
    """A fitted Spark ML ``model``, or a baseline that predicts a ``constant`` probability."""

    layout: InputLayout
    family: str = BASELINE
    model: Model | None = None
    constant: float = 0.0

    @property
    def features(self) -> tuple[Feature, ...]:
        """The measurement features used as model inputs."""
        return self.layout.features

    @property
    def codes(self) -> list[str]:
        """The measurement codes used as model inputs."""
        return sorted({feature.code for feature in self.features})

    @property
    def used_slots(self) -> list[int]:
        """Indices of the inputs with a nonzero coefficient or feature importance."""
        if self.model is None:
            return []
        is_linear = self.family == LOGISTIC
        weights = (
            self.model.coefficients if is_linear else self.model.featureImportances
        )
        return weights.toArray().nonzero()[0].tolist()

    def with_probability(
        self, rows: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the positive-class probability to rows whose ``inputs`` match this layout."""
        return self.score_vectors(with_feature_vectors(rows), output_col).drop(
            "features"
        )

    def score_vectors(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability to rows that already have ``features`` vectors."""
        if self.model is None:
            return rows.withColumn(output_col, F.lit(self.constant))
        param_map = {
            self.model.probabilityCol: "probabilities",
            self.model.rawPredictionCol: "",
        }
        scored = self.model.transform(rows, param_map)
        return scored.select(
            *rows.columns, vector_to_array("probabilities")[1].alias(output_col)
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Score rows, replacing ``inputs`` and ``label`` with a probability and a prediction."""
        scored = self.with_probability(rows).drop("inputs", "label")
        return scored.withColumn("prediction", is_flagged("probability").cast("int"))

    def encode(self, summary: PatientSummary) -> DataFrame:
        """Encode patients as feature rows with the same input layout as the training data."""
        return self.layout.encode(summary)

    def predict(self, summary: PatientSummary) -> DataFrame:
        """Score patients with measurements, returning one row per recorded age and gender."""
        scored = self.apply(self.encode(summary.unlabelled()))
        return scored.select(PATIENT, AGE, GENDER, "prediction", "probability")

    def as_logistic(self) -> LogisticModel | None:
        """Convert to a ``LogisticModel`` with named weights, or return None for other families."""
        if self.family != LOGISTIC:
            return None
        weights = zip(
            self.layout.names, self.model.coefficients.toArray().tolist(), strict=True
        )
        return LogisticModel(self.model.intercept, dict(weights))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this classifier as the latest version in ``folder``.

        Each save goes to a numbered subfolder, with ``inputs.json`` written last as a commit
        marker, so an interrupted save leaves the previous version active.
        """
        latest_version = int(next(files.list_matching_names(spark, folder, _SAVES), 0))
        folder = f"{folder}/{latest_version + 1:06d}"
        if self.model is not None:
            self.model.write().session(spark).save(f"{folder}/model")
        manifest = {
            "family": self.family,
            "constant": self.constant,
            "inputs": self.layout.names,
        }
        files.write_text(spark, f"{folder}/inputs.json", json.dumps(manifest, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load the latest complete version written by ``save``."""
        version_paths = (
            f"{folder}/{name}"
            for name in files.list_matching_names(spark, folder, _SAVES)
        )
        committed_paths = (
            path for path in version_paths if files.exists(spark, f"{path}/inputs.json")
        )
        folder = next(committed_paths, folder)
        manifest = json.loads(files.read_text(spark, f"{folder}/inputs.json"))
        layout = InputLayout.from_names(manifest["inputs"])
        family = manifest["family"]
        if family == BASELINE:
            return cls(layout, constant=manifest["constant"])
        _, model_type = _FAMILIES[family]
        return cls(
            layout, family, model_type.read().session(spark).load(f"{folder}/model")
        )


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the positive and negative classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassCounts":
        """Count rows by the binary ``label`` column."""
        return cls.of_each(rows, [F.lit(True)])[0]

    @classmethod
    def of_each(
        cls, rows: DataFrame, conditions: Sequence[Column]
    ) -> list["ClassCounts"]:
        """Compute class counts for the rows matching each condition, in a single pass."""
        label = F.col("label")
        counts = (
            F.count_if(condition & (label == value))
            for condition in conditions
            for value in (1, 0)
        )
        return [cls(*pair) for pair in batched(rows.agg(*counts).first(), 2)]

    @property
    def total(self) -> int:
        return self.positives + self.negatives

    @property
    def has_both(self) -> bool:
        return self.positives > 0 and self.negatives > 0

    @property
    def majority(self) -> int:
        """The majority class label, or 0 on a tie."""
        return int(self.positives > self.negatives)


@dataclass(frozen=True)
class TrainingSet:
    """Training examples with ``features`` vectors in place of ``inputs``; see ``training_set``."""

    layout: InputLayout
    vectors: DataFrame
    counts: ClassCounts

    def fit(self, candidate: Candidate) -> Classifier:
        """Fit a candidate, falling back to a majority-class baseline if either class is missing."""
        if candidate.family == BASELINE or not self.counts.has_both:
            return Classifier(self.layout, constant=float(self.counts.majority))
        estimator_type, _ = _FAMILIES[candidate.family]
        seed_params = {} if candidate.family == LOGISTIC else {"seed": DEFAULT_SEED}
        estimator = estimator_type(**{**seed_params, **candidate.parameters})
        return Classifier(self.layout, candidate.family, estimator.fit(self.vectors))


@contextmanager
def training_set(
    examples: Examples, counts: ClassCounts | None = None
) -> Iterator[TrainingSet]:
    """Cache examples for one or more fits, in partitions sized for iterative training.

    Tree estimators sample by row position. Hash partitioning and sorting make the row order, and
    hence the model, depend only on the examples and ``PARTITIONS_SETTING``, not on the cluster.
    Caching vectors avoids converting arrays on every training pass. Sparse vectors omit the zeros
    for unmeasured codes, which matters because Spark ML validates every stored value on each pass.
    Pass precomputed ``counts`` to avoid an extra scan of the examples.
    """
    counts = counts or ClassCounts.of(examples.rows)
    num_cells = counts.total * len(examples.layout.names)
    configured_partitions = int(
        examples.rows.sparkSession.conf.get(PARTITIONS_SETTING, _DEFAULT_PARTITIONS)
    )
    target_partitions = min(
        configured_partitions, 2 + num_cells // _MIN_PARTITION_CELLS
    )
    num_partitions = max(target_partitions, math.ceil(num_cells / _MAX_PARTITION_CELLS))
    partitioned = _compact_vectors(examples).repartition(num_partitions, PATIENT)
    with cached(partitioned.sortWithinPartitions(*ROW_COLUMNS)) as vectors:
        yield TrainingSet(examples.layout, vectors, counts)


def fit_classifier(
    examples: Examples, candidate: Candidate = RANDOM_FOREST
) -> Classifier:
    """Fit one candidate on all given examples."""
    with training_set(examples) as training_data:
        return training_data.fit(candidate)
