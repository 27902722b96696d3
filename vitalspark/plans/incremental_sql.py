"""DuckDB reference queries for ``plans.incremental``, each written as a full recomputation."""

from vitalspark.plans import shared_sql as shared

_GROWN_TRAINING = shared.union_with_feed("train_observations", "training")

UPLOAD_REPLACE_MERGE = f"SELECT * FROM {shared.LATEST_UPLOAD_ROWS}"

INCREMENTAL_STATISTICS_MERGE = f"SELECT * FROM {shared.statistics(_GROWN_TRAINING)}"

INCREMENTAL_FEATURE_REFRESH = (
    f"SELECT * FROM {shared.select_exploded_features(_GROWN_TRAINING)}"
)

INCREMENTAL_RESCORE_UPSERT = f"""
SELECT *, EXISTS (
    FROM observation_feed f WHERE f.dataset_name = 'inference' AND f.patient_num = s.patient_num
) AS rescored
FROM {shared.select_scores(shared.union_with_feed("infer_observations", "inference"))} s
"""

OUTCOME_MERGE = f"""
SELECT patient_num, flag AS readmission_flg, count(*) AS row_count,
    count(*) FILTER (relabelled) AS relabelled_rows, count(*) FILTER (added) AS added_rows
FROM (
    SELECT patient_num, coalesce(outcome, readmission_flg) AS flag,
        flag IS DISTINCT FROM readmission_flg AS relabelled, false AS added
    FROM train_observations LEFT JOIN {shared.LATEST_OUTCOMES} USING (patient_num)
    UNION ALL
    SELECT patient_num, outcome, false, true
    FROM infer_observations JOIN {shared.LATEST_OUTCOMES} USING (patient_num))
GROUP BY ALL
"""
