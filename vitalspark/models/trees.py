"""Decision tree rule extraction and gradient-boosted trees with early stopping."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vitalspark.functions.arrays import round_elements
from vitalspark.functions.sampling import DEFAULT_SEED, assign_fold
from vitalspark.models.classifier import (
    BOOSTED,
    Candidate,
    ClassCounts,
    Classifier,
    training_set,
)
from vitalspark.models.inputs import Examples
from vitalspark.runtime import (
    collect_bounded,
    make_scratch_path,
    create_local_dataframe,
)

BOOSTING_PARAMS = {
    "maxIter": 25,
    "maxDepth": 3,
    "stepSize": 0.3,
    "minInstancesPerNode": 20,
}

_NODE_SCHEMA = (
    "node_id int, input_name string, threshold double, row_count long, positives long"
)


def fit_tree_rules(
    examples: Examples, max_depth: int = 5, min_leaf_rows: int = 20
) -> DataFrame:
    """Fit a decision tree and return its nodes with their total and positive row counts.

    The root is node 1. At node n, values <= the threshold go to node 2n and the rest to 2n + 1.
    """
    spark = examples.rows.sparkSession
    # Round to avoid splits on floating-point noise in otherwise equal means and standard deviations.
    rounded_inputs = round_elements(F.col("inputs"), 10)
    with training_set(examples.with_column("inputs", rounded_inputs)) as training:
        counts = training.counts
        if not counts.has_both:
            root = (1, None, None, counts.total, counts.positives)
            return create_local_dataframe(spark, [root], _NODE_SCHEMA)
        # On binary labels, variance gives the same splits as Gini impurity. Use a regressor because
        # Spark's classifier merges leaves with the same majority class, such as 5% and 40% risk.
        estimator = DecisionTreeRegressor(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_rows, seed=DEFAULT_SEED
        )
        tree = estimator.fit(training.vectors)
    # PySpark only exposes tree nodes through the saved model data.
    model_path = make_scratch_path(spark, "tree")
    tree.write().session(spark).save(model_path)
    nodes = collect_bounded(
        spark.read.parquet(f"{model_path}/data"), 2 ** (max_depth + 1), "nodes"
    )
    rows = _iter_numbered_nodes(
        {node.id: node for node in nodes}, examples.layout.names
    )
    return create_local_dataframe(spark, rows, _NODE_SCHEMA)


def _iter_numbered_nodes(
    nodes_by_id: Mapping[int, Row],
    input_names: Sequence[str],
    spark_node_id: int = 0,
    node_id: int = 1,
) -> Iterator[tuple]:
    node = nodes_by_id[spark_node_id]
    _, positives, _ = map(round, node.impurityStats)
    if node.leftChild < 0:
        yield node_id, None, None, node.rawCount, positives
        return
    (threshold,) = node.split.leftCategoriesOrThreshold
    yield node_id, input_names[
        node.split.featureIndex
    ], threshold, node.rawCount, positives
    yield from _iter_numbered_nodes(
        nodes_by_id, input_names, node.leftChild, 2 * node_id
    )
    yield from _iter_numbered_nodes(
        nodes_by_id, input_names, node.rightChild, 2 * node_id + 1
    )


def fit_boosted_trees(
    examples: Examples, params: Mapping[str, object] = BOOSTING_PARAMS
) -> Classifier:
    """Fit up to ``maxIter`` boosted trees, with early stopping on a 20% patient holdout.

    Early stopping is disabled if there are too few patients for a validation split.
    """
    examples = examples.with_column("set_aside", assign_fold(5, "stopping") == 0)
    with training_set(examples) as training:
        train_counts = ClassCounts.of(training.vectors.where(~F.col("set_aside")))
        if train_counts.has_both and train_counts.total < training.counts.total:
            params = {
                **params,
                "validationIndicatorCol": "set_aside",
                "validationTol": 0.0,
            }
        return training.fit(Candidate(BOOSTED, params))


def count_trees(ensemble: Classifier) -> int:
    """Return the number of trees in an ensemble, or 0 if it fell back to the baseline."""
    return 0 if ensemble.model is None else ensemble.model.getNumTrees
