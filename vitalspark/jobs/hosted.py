"""Batch scoring through a model endpoint that is deployed for one run and then torn down."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.functions.risk import is_flagged
from vitalspark.models.catalog import StoredModel
from vitalspark.operators.features import build_feature_rows
from vitalspark.operators.patients import summarize
from vitalspark.schema import AGE, GENDER, PATIENT
from vitalspark.sources.payloads import with_payload
from vitalspark.sources.warehouse import Table

# Called on executors with JSON payloads; returns one probability per payload, in order.
Endpoint = Callable[[list[str]], Sequence[float]]
# Deploys a model on entry and tears down the deployment on exit.
Service = Callable[[StoredModel], AbstractContextManager[Endpoint]]


def score_through_service(
    observations_df: DataFrame,
    published: StoredModel,
    service: Service,
    results_table: Table,
    rows_per_request: int = 1000,
    connections: int | None = None,
) -> DataFrame:
    """Deploy the model, overwrite the results table with predictions, and return the stored rows.

    Executors send the requests, using at most ``connections`` tasks if set. Payloads exclude the
    patient number. A failed request fails its task, which Spark retries. The deployment is torn
    down whether or not the job succeeds.
    """
    features_df = build_feature_rows(
        summarize(observations_df, labelled=False), published.model.features
    )
    requests_df = with_payload(features_df).withColumn("payload", F.to_json("payload"))
    if connections:
        requests_df = requests_df.repartition(connections, PATIENT)
    with service(published) as endpoint:
        scored_df = requests_df.withColumn(
            "probability", _make_endpoint_udf(endpoint, rows_per_request)("payload")
        )
        results_table.replace(
            scored_df.select(
                PATIENT,
                AGE,
                GENDER,
                is_flagged("probability").cast("int").alias("prediction"),
                "probability",
                F.lit(published.model_id).alias("model_id"),
            )
        )
    return results_table.read()


def _make_endpoint_udf(
    endpoint: Endpoint, rows_per_request: int
) -> Callable[[str], Column]:
    @F.pandas_udf("double")
    def invoke_endpoint(payloads: pd.Series) -> pd.Series:
        scores = []
        for start in range(0, len(payloads), rows_per_request):
            request = payloads.iloc[start : start + rows_per_request].tolist()
            response = endpoint(request)
            if len(response) != len(request):
                raise ValueError(
                    f"the service gave {len(response)} answers to {len(request)} rows"
                )
            scores.extend(response)
        probabilities = pd.Series(scores, dtype="float64")
        if not probabilities.between(0, 1).all():
            raise ValueError("the service gave an answer that is not a probability")
        return probabilities

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    return invoke_endpoint.asNondeterministic()


@contextmanager
def embedded_service(published: StoredModel) -> Iterator[Endpoint]:
    """Serve a broadcast logistic model on the executors when no external host is available."""
    model = published.logistic()
    sc = SparkSession.active().sparkContext
    broadcast_model = sc.broadcast((model.intercept, dict(model.weights)))

    def predict(payloads: list[str]) -> list[float]:
        intercept, weights = broadcast_model.value
        payloads_pdf = pd.DataFrame(map(json.loads, payloads))
        features = pd.get_dummies(payloads_pdf, prefix_sep="=", dtype=float)
        logits = intercept + features.to_numpy() @ [
            weights.get(name, 0.0) for name in features
        ]
        return np.exp(-np.logaddexp(0, -logits)).tolist()

    try:
        yield predict
    finally:
        broadcast_model.destroy()
