"""DuckDB reference queries for ``plans.quality``, excluding approximate results."""

from vitalspark.plans import shared_sql as shared
from vitalspark.schema import OBSERVATION_COLUMNS

UPLOAD_VALIDATION_REPORT = f"""
SELECT upload_id, bucket_name, object_name,
    upload_id IN (SELECT upload_id FROM {shared.LATEST_UPLOADS}) AS is_current,
    count(*) FILTER (status = 'ok') AS ok_lines,
    count(*) FILTER (status = 'bad_header') AS bad_header_lines,
    count(*) FILTER (status = 'bad_record') AS bad_record_lines,
    count(*) FILTER (status = 'bad_number') AS bad_number_lines
FROM (SELECT upload_id FROM upload_events UNION SELECT upload_id FROM upload_lines)
LEFT JOIN (SELECT DISTINCT * FROM upload_events) USING (upload_id)
LEFT JOIN {shared.PARSED_LINES} USING (upload_id)
GROUP BY upload_id, bucket_name, object_name
"""

_PROFILED_VALUE = "if(isnan(obsv_value_numeric), NULL, obsv_value_numeric + 0.0)"

EXTRACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{extract}' AS extract_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count(v) AS missing_count, count(DISTINCT v) AS distinct_count
    FROM (SELECT {_PROFILED_VALUE if column == "obsv_value_numeric" else column} AS v FROM {table})
    """
    for extract, table in (
        ("training", "train_observations"),
        ("inference", "infer_observations"),
    )
    for column in OBSERVATION_COLUMNS
)

CODE_COVERAGE_PROFILE = f"""
WITH marked AS (
    SELECT *, {shared.IS_USABLE} AS usable, count(*) FILTER ({shared.IS_USABLE}) OVER (
        PARTITION BY extract_name, patient_num, observation_code) AS own_values
    FROM {shared.BOTH_EXTRACTS})
SELECT extract_name, observation_code, count(*) AS row_count,
    count(*) FILTER (usable) AS usable_rows,
    count(DISTINCT patient_num) FILTER (usable) AS measured_patients,
    count(DISTINCT patient_num) FILTER (own_values = 1) AS single_value_patients,
    count(DISTINCT patient_num) FILTER (usable AND obsv_value_numeric = 0) AS zero_value_patients,
    1 - measured_patients / (
        SELECT nullif(count(DISTINCT patient_num), 0) FROM marked e
        WHERE e.usable AND e.extract_name = m.extract_name) AS filled_share
FROM marked m WHERE observation_code IS NOT NULL
GROUP BY extract_name, observation_code
"""

PATIENT_CONFLICT_AUDIT = f"""
SELECT patient_num, count(DISTINCT [age]) AS ages, count(DISTINCT [gender_name]) AS genders,
    count(DISTINCT [age::VARCHAR, gender_name]) AS attribute_pairs,
    count(DISTINCT [readmission_flg]) AS label_values,
    count(DISTINCT readmission_flg) FILTER (readmission_flg IN (0, 1)) = 2 AS opposite_labels,
    if(bool_or({shared.IS_USABLE}), attribute_pairs * label_values, 0) AS feature_rows
FROM train_observations WHERE patient_num IS NOT NULL
GROUP BY patient_num HAVING attribute_pairs > 1 OR label_values > 1
"""

DROPPED_PATIENT_AUDIT = f"""
SELECT extract_name, patient_num, count(*) AS row_count,
    CASE WHEN patient_num IS NULL THEN 'no_patient'
         WHEN bool_and(observation_code IS NULL) THEN 'no_code' ELSE 'no_value' END AS reason,
    max(observed_at) AS last_observed_at
FROM {shared.BOTH_EXTRACTS}
GROUP BY extract_name, patient_num HAVING NOT bool_or({shared.IS_USABLE})
"""

LABEL_LEAKAGE_SCREEN = f"""
WITH held AS (
    SELECT DISTINCT patient_num, observation_code, true AS found
    FROM train_observations WHERE {shared.IS_USABLE}),
patients AS (
    SELECT patient_num, count(*) FILTER (readmission_flg = 1) > 0 AS positive
    FROM train_observations SEMI JOIN held USING (patient_num) GROUP BY patient_num),
grid AS (
    SELECT observation_code, positive, found IS NOT NULL AS has_code
    FROM patients CROSS JOIN (SELECT DISTINCT observation_code FROM held)
    LEFT JOIN held USING (patient_num, observation_code))
SELECT observation_code, contains(observation_code, 'READ') AS excluded,
    count(*) FILTER (positive AND has_code) AS positives_with,
    count(*) FILTER (NOT positive AND has_code) AS negatives_with,
    count(*) FILTER (positive AND NOT has_code) AS positives_without,
    count(*) FILTER (NOT positive AND NOT has_code) AS negatives_without,
    nullif(corr(positive::INT, has_code::INT), 'NaN') AS phi
FROM grid GROUP BY observation_code
"""

HEAVY_PATIENTS = """
SELECT patient_num, count(*) AS estimated_rows FROM train_observations
WHERE patient_num IS NOT NULL GROUP BY patient_num
HAVING 1000 * count(*) >= (SELECT count(patient_num) FROM train_observations)
"""

FEATURE_DRIFT = f"""
WITH train AS {shared.select_feature_values("train_observations")},
infer AS {shared.select_feature_values("infer_observations")},
features AS (
    SELECT DISTINCT feature_name FROM (FROM train UNION ALL FROM infer) WHERE NOT excluded),
train_side AS (
    SELECT feature_name, count(feature_value) AS patients, avg(coalesce(feature_value, 0)) AS mean,
        stddev_samp(coalesce(feature_value, 0)) AS deviation
    FROM features CROSS JOIN {shared.select_measured_patients("train_observations")}
    LEFT JOIN train USING (patient_num, feature_name) GROUP BY feature_name),
infer_side AS (
    SELECT feature_name, count(feature_value) AS patients, avg(coalesce(feature_value, 0)) AS mean
    FROM features CROSS JOIN {shared.select_measured_patients("infer_observations")}
    LEFT JOIN infer USING (patient_num, feature_name) GROUP BY feature_name)
SELECT feature_name,
    CASE WHEN t.patients > 0 AND i.patients > 0 THEN 'both'
         WHEN t.patients > 0 THEN 'training_only' ELSE 'inference_only' END AS presence,
    coalesce(t.patients, 0) AS train_patients, coalesce(i.patients, 0) AS infer_patients,
    t.mean AS train_mean, i.mean AS infer_mean,
    if(t.deviation >= 1e-9, (i.mean - t.mean) / t.deviation, NULL) AS mean_shift
FROM features LEFT JOIN train_side t USING (feature_name)
LEFT JOIN infer_side i USING (feature_name)
"""

MEASUREMENT_DRIFT = f"""
WITH shares AS (
    SELECT observation_code, extract_name,
        count(*) FILTER (extract_name = 'training') OVER up_to
            / nullif(count(*) FILTER (extract_name = 'training') OVER code, 0) AS train_share,
        count(*) FILTER (extract_name = 'inference') OVER up_to
            / nullif(count(*) FILTER (extract_name = 'inference') OVER code, 0) AS infer_share
    FROM {shared.BOTH_EXTRACTS} WHERE {shared.IS_USABLE}
    WINDOW code AS (PARTITION BY observation_code),
        up_to AS (PARTITION BY observation_code ORDER BY obsv_value_numeric))
SELECT observation_code, count(*) FILTER (extract_name = 'training') AS train_values,
    count(*) FILTER (extract_name = 'inference') AS infer_values,
    max(abs(train_share - infer_share)) AS max_gap
FROM shares GROUP BY observation_code
"""

FEATURE_CORRELATIONS = f"""
WITH feature_rows AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM {shared.select_feature_rows("train_observations")}),
cells AS MATERIALIZED (
    SELECT row_no, feature_name AS variable_name, feature_value AS v
    FROM feature_rows JOIN {shared.select_patient_features("train_observations")} USING (patient_num)
    UNION ALL SELECT row_no, 'AGE', age FROM feature_rows
    UNION ALL SELECT row_no, 'READMISSION_FLG', readmission_flg FROM feature_rows
    UNION ALL SELECT 0, unnest(['AGE', 'READMISSION_FLG']), NULL)
SELECT a.variable_name AS first_name, b.variable_name AS second_name,
    if(least(stddev_samp(a.v), stddev_samp(b.v)) >= 1e-9, corr(a.v, b.v), NULL) AS correlation
FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.variable_name < b.variable_name
GROUP BY ALL
"""

READMISSION_RATE_CUBE = """
SELECT grouping(age_band, gender_name, condition_name)::INT AS rolled_up,
    age_band, gender_name, condition_name, count(DISTINCT patient_num) AS patients,
    count(DISTINCT patient_num) FILTER (is_known) AS known_patients,
    count(DISTINCT patient_num) FILTER (readmitted) AS readmitted_patients,
    readmitted_patients / nullif(known_patients, 0) AS readmission_rate
FROM (
    SELECT *, (floor(age / 10) * 10)::INT AS age_band,
        bool_or(readmission_flg IN (0, 1)) OVER (PARTITION BY patient_num) AS is_known,
        bool_or(readmission_flg = 1) OVER (PARTITION BY patient_num) AS readmitted
    FROM train_observations WHERE patient_num IS NOT NULL)
GROUP BY CUBE (age_band, gender_name, condition_name) HAVING count(*) > 0
"""

EXACT_PATIENT_COUNTS = f"""
SELECT date_trunc('month', observed_at)::DATE AS month_start, observation_code,
    count(*) AS row_count, count(DISTINCT patient_num) AS patients
FROM train_observations WHERE {shared.IS_USABLE} AND observed_at IS NOT NULL
GROUP BY CUBE (month_start, observation_code) HAVING count(*) > 0
"""
