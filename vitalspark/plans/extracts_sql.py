"""DuckDB reference queries for ``plans.extracts``."""

from vitalspark.plans import shared_sql as shared

PREVIEW_ROWS = f"""
SELECT observed_at, {shared.REQUIRED_COLUMNS} FROM train_observations
ORDER BY observed_at NULLS LAST, patient_num NULLS LAST, observation_code NULLS LAST,
    obsv_value_numeric NULLS LAST, age NULLS LAST, gender_name NULLS LAST,
    readmission_flg NULLS LAST
LIMIT 5
"""

CSV_INGEST = f"SELECT * FROM {shared.PARSED_LINES}"

CSV_SNAPSHOT = """
SELECT * REPLACE (
    nullif(gender_name, '') AS gender_name,
    nullif(observation_code, '') AS observation_code,
    if(isnan(obsv_value_numeric), NULL, obsv_value_numeric) AS obsv_value_numeric,
    nullif(patient_name, '') AS patient_name,
    nullif(residence, '') AS residence,
    nullif(condition_name, '') AS condition_name)
FROM train_observations
"""

WAREHOUSE_TABLE_REPLACE = """
SELECT patient_num, age, gender_name, observation_code,
    if(isfinite(obsv_value_numeric), obsv_value_numeric, NULL) AS obsv_value_numeric,
    readmission_flg
FROM train_observations
"""

SCORING_PAYLOAD_EXPORT = f"""
WITH feature_rows AS {shared.select_feature_rows("infer_observations")}
SELECT patient_num, feature_name AS member_name, round(feature_value, 10) AS number_value,
    NULL::VARCHAR AS text_value
FROM {shared.select_exploded_features("infer_observations")}
UNION ALL SELECT patient_num, 'READMISSION_FLG', readmission_flg, NULL FROM feature_rows
UNION ALL SELECT patient_num, 'AGE', age, NULL FROM feature_rows
UNION ALL SELECT patient_num, 'GENDER_NAME', NULL, gender_name FROM feature_rows
"""
