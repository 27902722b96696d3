"""DuckDB reference queries for ``plans.care``."""

from vitalspark.plans import shared_sql as shared

_LATEST_COLUMNS = ", ".join(
    f"first({name} ORDER BY observed_at DESC NULLS LAST, {name} DESC)"
    f" FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("residence", "patient_name", "condition_name")
)

_PATIENTS = f"""(
    SELECT * FROM {shared.risks()}
    JOIN (SELECT patient_num, {_LATEST_COLUMNS} FROM infer_observations GROUP BY patient_num)
    USING (patient_num))"""

HIGH_RISK_WORKLIST = f"""
SELECT patient_num, residence,
    (row_number() OVER (PARTITION BY residence ORDER BY risk DESC, patient_num))::INT AS risk_rank,
    patient_name, condition_name, risk
FROM {_PATIENTS} WHERE risk > 0.5 QUALIFY risk_rank <= 20
"""

EXPECTED_READMISSIONS = f"""
SELECT CASE grouping(residence, condition_name)
        WHEN 0 THEN 'residence_condition' WHEN 1 THEN 'residence' ELSE 'all' END AS level_name,
    residence, condition_name, count(*) AS patients, count(*) FILTER (risk > 0.5) AS flagged,
    fsum(risk) AS expected_returns
FROM {_PATIENTS} GROUP BY ROLLUP (residence, condition_name) HAVING count(*) > 0
"""

PREDICTION_REASONS = f"""
WITH contributions AS (
    SELECT patient_num, feature_name, feature_value,
        weight * (feature_value - avg(feature_value) OVER (PARTITION BY feature_name))
            AS contribution
    FROM {shared.select_patient_features("infer_observations")} JOIN model_terms USING (feature_name)
    WHERE model_id = {shared.PUBLISHED_MODEL_ID})
SELECT patient_num,
    (row_number() OVER (PARTITION BY patient_num ORDER BY contribution DESC, feature_name))::INT
        AS reason_no,
    feature_name, feature_value, contribution
FROM contributions JOIN {shared.risks()} USING (patient_num)
WHERE risk > 0.5 AND contribution > 1e-9 QUALIFY reason_no <= 3
"""

# Score each patient-day as a synthetic patient with all observations up to and including that day.
DAILY_RISK_TRAJECTORY = f"""
WITH measured_days AS MATERIALIZED (
    SELECT *, row_number() OVER () AS day_no FROM (
        SELECT DISTINCT patient_num, observed_at::DATE AS observed_day FROM infer_observations
        WHERE {shared.IS_USABLE} AND observed_at IS NOT NULL)),
known_by_then AS MATERIALIZED (
    SELECT o.* REPLACE (day_no AS patient_num) FROM infer_observations o JOIN measured_days d
    ON o.patient_num = d.patient_num AND o.observed_at::DATE <= d.observed_day)
SELECT d.patient_num, observed_day, risk,
    lag(risk) OVER (PARTITION BY d.patient_num ORDER BY observed_day) AS previous_risk,
    risk > 0.5 AND coalesce(previous_risk, 0) <= 0.5 AS newly_flagged
FROM measured_days d JOIN {shared.risks("known_by_then")} r ON r.patient_num = d.day_no
"""

_CHALLENGER_ID = f"""(
    SELECT model_id FROM model_catalog
    WHERE model_name = 'Readmission' AND model_id <> {shared.PUBLISHED_MODEL_ID}
    ORDER BY created_at DESC, model_id DESC LIMIT 1)"""

MODEL_SWAP_IMPACT = f"""
SELECT patient_num, p.risk AS published_risk, c.risk AS challenger_risk,
    if(c.risk > 0.5, 'newly_flagged', 'no_longer_flagged') AS change_kind,
    c.model_id AS challenger_id
FROM {shared.risks()} p JOIN {shared.risks(model_ids=_CHALLENGER_ID)} c USING (patient_num)
WHERE (p.risk > 0.5) <> (c.risk > 0.5)
"""

PARTIAL_DEPENDENCE = f"""
WITH terms AS (FROM model_terms WHERE model_id = {shared.PUBLISHED_MODEL_ID}),
people AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, *
    FROM (SELECT DISTINCT patient_num, age, gender_name FROM infer_observations)
    JOIN {shared.select_measured_patients("infer_observations")} USING (patient_num)),
inputs AS MATERIALIZED (
    FROM (SELECT row_no, feature_name, feature_value
          FROM people JOIN {shared.select_feature_values("infer_observations")} USING (patient_num)
          WHERE NOT excluded
          UNION ALL SELECT row_no, 'AGE', age FROM people WHERE age IS NOT NULL
          UNION ALL SELECT row_no, 'GENDER_NAME=' || coalesce(gender_name, '0'), 1 FROM people)
    JOIN terms USING (feature_name)),
ranges AS (
    SELECT feature_name, weight, count(*) AS measured_rows,
        list(feature_value ORDER BY feature_value) AS ordered
    FROM inputs WHERE NOT starts_with(feature_name, 'GENDER_NAME=') GROUP BY ALL),
grid AS (
    SELECT feature_name, weight, p::INT AS percentile_no, measured_rows,
        ordered[(p * measured_rows + 99) // 100] AS grid_value
    FROM ranges, range(5, 100, 5) percentiles(p)),
other_terms AS (
    SELECT r.feature_name, p.row_no, coalesce(sum(i.weight * i.feature_value)
        FILTER (i.feature_name <> r.feature_name), 0) AS rest
    FROM people p LEFT JOIN inputs i USING (row_no), ranges r GROUP BY ALL)
SELECT feature_name, percentile_no, measured_rows, grid_value,
    avg(1 / (1 + exp(least(-(intercept + rest + weight * grid_value), 700)))) AS mean_probability
FROM grid JOIN other_terms USING (feature_name), model_catalog
WHERE model_id = {shared.PUBLISHED_MODEL_ID} GROUP BY ALL
"""
