"""DuckDB reference queries for ``plans.accuracy``, excluding randomised and fitted results."""

from vitalspark.plans import shared_sql as shared

# Pairwise ROC AUC aggregate: compares every readmitted patient's risk with every non-readmitted one.
_ROC_AUC = """list_avg(flatten([
    [(sign(high - low) + 1) / 2 FOR low IN coalesce(list(risk) FILTER (outcome = 0), [])]
    FOR high IN coalesce(list(risk) FILTER (outcome = 1), [])]))"""

_ALERT_COUNTS = """count(*) AS patients, count(*) FILTER (outcome = 1) AS readmitted,
    count(*) FILTER (risk > 0.5) AS flagged,
    count(*) FILTER (risk > 0.5 AND outcome = 1) AS true_positives"""

CONFUSION_COUNTS = """count(*) FILTER (risk > 0.5 AND outcome = 1) AS true_positives,
    count(*) FILTER (risk > 0.5 AND outcome = 0) AS false_positives,
    count(*) FILTER (risk <= 0.5 AND outcome = 0) AS true_negatives,
    count(*) FILTER (risk <= 0.5 AND outcome = 1) AS false_negatives,
    avg(((risk > 0.5) = (outcome = 1))::INT) AS accuracy"""

PREDICTION_OUTCOME_METRICS = f"""
WITH judged AS MATERIALIZED {shared.select_labelled_risks()},
baseline AS (
    SELECT (2 * count(*) FILTER (readmission_flg = 1) > count(*))::INT AS risk
    FROM {shared.select_feature_rows("train_observations")}),
scored AS (
    SELECT 'model' AS scorer, risk, outcome FROM judged
    UNION ALL SELECT 'baseline', baseline.risk, outcome FROM judged, baseline)
SELECT scorer, {CONFUSION_COUNTS},
    true_positives / nullif(true_positives + false_positives, 0) AS precision_score,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_score,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0)
        AS f1_score,
    {_ROC_AUC} AS roc_area
FROM (VALUES ('model'), ('baseline')) scorers(scorer) LEFT JOIN scored USING (scorer)
GROUP BY scorer
"""

THRESHOLD_CURVE = f"""
WITH judged AS MATERIALIZED {shared.select_labelled_risks()}
SELECT threshold, count(*) FILTER (risk >= threshold AND outcome = 1) AS true_positives,
    count(*) FILTER (risk >= threshold AND outcome = 0) AS false_positives,
    true_positives / nullif(count(*) FILTER (outcome = 1), 0) AS recall_score,
    false_positives / nullif(count(*) FILTER (outcome = 0), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_score
FROM (SELECT DISTINCT risk AS threshold FROM judged), judged GROUP BY threshold
"""

RISK_DECILE_CALIBRATION = f"""
WITH placed AS MATERIALIZED (
    SELECT *, (10 * (row_number() OVER (ORDER BY risk DESC, patient_num) - 1)
        // count(*) OVER () + 1)::INT AS decile
    FROM {shared.select_labelled_risks()})
SELECT decile, count(*) AS patients, count(*) FILTER (outcome = 1) AS readmitted,
    avg(risk) AS mean_risk, avg(outcome) AS observed_rate,
    avg(outcome) / (SELECT nullif(avg(outcome), 0) FROM placed) AS lift,
    (SELECT avg((q.decile <= p.decile)::INT) FROM placed q WHERE q.outcome = 1) AS captured_share
FROM placed p GROUP BY decile
"""

SUBGROUP_PERFORMANCE = f"""
WITH members AS (
    SELECT patient_num, 'gender_name' AS dimension, gender_name AS group_value
    FROM infer_observations
    UNION SELECT patient_num, 'condition_name', condition_name FROM infer_observations
    UNION SELECT patient_num, 'age_band', (floor(age / 10) * 10)::INT::VARCHAR
    FROM infer_observations)
SELECT dimension, group_value, {_ALERT_COUNTS}, avg(risk) AS mean_risk, {_ROC_AUC} AS roc_area
FROM members JOIN {shared.select_labelled_risks()} USING (patient_num) GROUP BY dimension, group_value
"""

CATALOG_BACKTEST = f"""
SELECT model_id, model_name, count(patient_num) AS patients,
    avg(((risk > 0.5) = (outcome = 1))::INT) AS accuracy,
    avg((risk - outcome) ** 2) AS brier_score, {_ROC_AUC} AS roc_area
FROM model_catalog
LEFT JOIN {shared.select_labelled_risks(model_ids="(SELECT model_id FROM model_catalog)")} USING (model_id)
GROUP BY model_id, model_name
"""

EARLY_WARNING_ACCURACY = " UNION ALL ".join(f"""
    SELECT {days} AS horizon_days, {_ALERT_COUNTS}, {_ROC_AUC} AS roc_area
    FROM {shared.select_labelled_risks(f"(FROM infer_observations WHERE days_since_discharge <= {days})")}
    """ for days in (0, 3, 7, 14, 30))
