"""Permutation importance of each observation code used by a model."""

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.arrays import collect_by_index, constant_array
from vitalspark.functions.risk import round_risk, sigmoid
from vitalspark.functions.sampling import DEFAULT_SEED
from vitalspark.models.classifier import Classifier
from vitalspark.models.logistic import LogisticModel, compute_scoring_statistics
from vitalspark.operators.features import with_code_index
from vitalspark.operators.metrics import compute_risk_metrics
from vitalspark.operators.ordering import with_global_rank
from vitalspark.operators.outcomes import with_outcomes
from vitalspark.operators.patients import summarize
from vitalspark.operators.statistics import is_measured
from vitalspark.runtime import materialize, create_local_dataframe
from vitalspark.schema import CODE, PATIENT


def compute_permutation_importance(
    observations: DataFrame,
    reports: DataFrame,
    model: LogisticModel | Classifier,
    num_permutations: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the mean drop in ROC AUC when each of the model's codes is permuted across patients.

    Patients are ranked in random order, and each permutation cyclically shifts the code's features
    by a random offset. A cyclic shift is a true permutation, and a single equi-join covers all
    codes and permutations.
    """
    scorer = (
        _LogisticScorer(model)
        if isinstance(model, LogisticModel)
        else _GenericScorer(model)
    )
    labelled = with_outcomes(scorer.patients(observations), reports)
    ranked = materialize(
        with_global_rank(labelled, [F.xxhash64(PATIENT, F.lit(seed)), PATIENT])
    )
    baseline = ranked.selectExpr("*", "parts AS donated", "0 AS slot", "0 AS shuffle")
    patient_count, baseline_auc = (
        compute_risk_metrics(scorer.risks(baseline))
        .select("patients", "roc_area")
        .first()
    )

    offsets = random.Random(seed).choices(
        range(max(patient_count, 1)), k=num_permutations
    )
    target_ranks = [
        (F.col("rank") + offset) % F.col("row_count") + 1 for offset in offsets
    ]
    shifted = ranked.select(
        F.col("parts").alias("donated"),
        F.posexplode(F.array(*target_ranks)).alias("shuffle", "rank"),
    )
    slots = F.explode(constant_array(range(len(model.codes)), "int"))
    permuted_risks = scorer.risks(
        ranked.join(shifted, "rank").withColumn("slot", slots)
    )
    roc_area = F.lit(baseline_auc).cast("double")
    auc_drops = (
        compute_risk_metrics(permuted_risks, ["slot", "shuffle"])
        .groupBy("slot")
        .agg(F.avg(roc_area - F.col("roc_area")).alias("drop"))
    )
    codes = create_local_dataframe(
        ranked.sparkSession, enumerate(model.codes), f"slot int, {CODE} string"
    )
    # Round away floating-point noise from summation order so that reruns match exactly.
    return codes.join(auc_drops, "slot", "left").select(
        CODE, roc_area.alias("roc_area"), F.round("drop", 12).alias("roc_area_drop")
    )


@dataclass(frozen=True)
class _LogisticScorer:
    """Scorer for logistic models, where ``parts`` holds each code's log-odds contribution."""

    model: LogisticModel

    def patients(self, observations: DataFrame) -> DataFrame:
        """Return one row per measured patient, with the per-code contributions in ``parts``."""
        codes = self.model.codes
        statistics = compute_scoring_statistics(
            observations, [self.model.attribute_logit()]
        )
        return (
            with_code_index(self.model.with_code_logit(statistics), codes)
            .groupBy(PATIENT)
            .agg(
                (F.max(F.col("attributes")[0]) + F.sum("code_logit")).alias("logit"),
                collect_by_index(
                    "slot", F.col("code_logit"), len(codes), F.lit(0.0)
                ).alias("parts"),
                F.bool_or(is_measured()).alias("scored"),
            )
            .where("scored")
        )

    def risks(self, permuted_rows: DataFrame) -> DataFrame:
        """Add ``risk``, replacing the contribution at ``slot`` with the one from ``donated``."""
        logit_delta = F.zeroifnull(F.get("donated", "slot") - F.get("parts", "slot"))
        return permuted_rows.withColumn(
            "risk", round_risk(sigmoid(F.col("logit") + logit_delta))
        )


@dataclass(frozen=True)
class _GenericScorer:
    """Scorer for other models, where ``parts`` holds the features and each row is fully rescored."""

    model: Classifier

    def patients(self, observations: DataFrame) -> DataFrame:
        num_features = len(self.model.features)
        num_attributes = len(self.model.layout.names) - num_features
        return (
            self.model.encode(summarize(observations, labelled=False))
            .groupBy(
                PATIENT,
                F.slice("inputs", num_attributes + 1, num_features).alias("parts"),
            )
            .agg(F.collect_set(F.slice("inputs", 1, num_attributes)).alias("recorded"))
        )

    def risks(self, permuted_rows: DataFrame) -> DataFrame:
        slot_by_code = {code: slot for slot, code in enumerate(self.model.codes)}
        slots = constant_array(
            (slot_by_code[feature.code] for feature in self.model.features), "int"
        )
        permuted_features = F.transform(
            "parts",
            lambda value, index: F.when(
                slots[index] == F.col("slot"), F.col("donated")[index]
            ).otherwise(value),
        )
        exploded = permuted_rows.withColumn("attributes", F.explode("recorded"))
        scored = self.model.with_probability(
            exploded.withColumn("inputs", F.concat("attributes", permuted_features))
        )
        max_risk = round_risk(F.max("probability")).alias("risk")
        return scored.groupBy("rank", "slot", "shuffle", "outcome").agg(max_risk)
