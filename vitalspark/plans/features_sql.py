"""DuckDB reference queries for ``plans.features``."""

from vitalspark.plans import shared_sql as shared

_TRAINING_TABLE = "train_observations"

PATIENT_CODE_STATISTICS = f"SELECT * FROM {shared.statistics(_TRAINING_TABLE)}"

DISTINCT_ATTRIBUTES = """
SELECT DISTINCT patient_num, age, gender_name FROM train_observations WHERE patient_num IS NOT NULL
"""

DISTINCT_OUTCOMES = """
SELECT DISTINCT patient_num, readmission_flg FROM train_observations WHERE patient_num IS NOT NULL
"""

PATIENT_OUTCOME_ATTRIBUTES = (
    f"SELECT * FROM {shared.select_labelled_attributes(_TRAINING_TABLE)}"
)

TRAINING_FEATURE_TABLE = (
    f"SELECT * FROM {shared.select_exploded_features(_TRAINING_TABLE)}"
)

_PANEL_COLUMNS = ", ".join(
    f"coalesce(max({statistic}) FILTER (observation_code = '{code}'), 0)"
    f" AS {statistic}_{code.lower()}"
    for statistic in ("obs_max", "obs_mean", "obs_min", "obs_std")
    for code in ("DBP", "HR", "RR", "SBP", "SPO2", "TEMP")
)

VITAL_SIGN_TABLE = f"""
SELECT * FROM {shared.select_feature_rows(_TRAINING_TABLE)}
JOIN (SELECT patient_num, {_PANEL_COLUMNS} FROM {shared.statistics(_TRAINING_TABLE)} GROUP BY patient_num)
USING (patient_num)
"""

FEATURE_LIST = f"""
SELECT feature_name, statistic, observation_code, count(*) AS patients, excluded,
    if(excluded, NULL, row_number() OVER (PARTITION BY excluded ORDER BY feature_name))::INT
        AS feature_no
FROM {shared.select_feature_values(_TRAINING_TABLE)}
GROUP BY feature_name, statistic, observation_code, excluded
"""

ALIGNED_SCORING_FEATURES = f"""
SELECT patient_num, (dense_rank() OVER (ORDER BY feature_name))::INT AS feature_no,
    feature_name, feature_value
FROM {shared.select_patient_features("infer_observations", features_from=_TRAINING_TABLE)}
"""

ENCODED_MODEL_INPUT = f"""
WITH feature_rows AS {shared.select_feature_rows(_TRAINING_TABLE)},
cells AS (
    SELECT readmission_flg, feature_name AS input_name, feature_value AS v
    FROM {shared.select_exploded_features(_TRAINING_TABLE)}
    UNION ALL SELECT readmission_flg, 'AGE', age FROM feature_rows
    UNION ALL SELECT readmission_flg, 'GENDER_NAME=' || gender, (gender_name = gender)::INT
    FROM feature_rows, (SELECT DISTINCT gender_name AS gender FROM feature_rows))
SELECT input_name, (row_number() OVER (ORDER BY input_name))::INT AS input_no,
    count(*) AS row_count, min(v) AS min_value, max(v) AS max_value, fsum(v) AS value_sum,
    fsum(if(readmission_flg = 1, v, 0)) AS positive_sum
FROM cells GROUP BY input_name
"""

PATIENT_HOLDOUT_SPLIT = f"""
SELECT patient_num, count(*) AS feature_rows,
    if(('0x' || left(md5('42:' || patient_num), 8))::BIGINT % 10000 < 2000, 'test', 'train') AS side
FROM {shared.select_feature_rows(_TRAINING_TABLE)} GROUP BY patient_num
"""
