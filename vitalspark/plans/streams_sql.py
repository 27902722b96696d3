"""DuckDB SQL equivalents of the ``plans.streams`` outputs, excluding jobs that train a model."""

from vitalspark.plans import shared_sql as shared
from vitalspark.plans.accuracy_sql import CONFUSION_COUNTS

STREAM_APPEND_TRAINING_ROWS = f"SELECT * EXCLUDE (dataset_name) FROM {shared.select_deduplicated_feed('training')}"

STREAM_PATIENT_STATISTICS = """
SELECT dataset_name, patient_num, observation_code, count(v) AS value_count, min(v) AS obs_min,
    max(v) AS obs_max, avg(v) AS obs_mean, stddev_samp(v) AS obs_std
FROM (SELECT DISTINCT ON (feed_id) *,
          if(isfinite(obsv_value_numeric), obsv_value_numeric, NULL) AS v
      FROM observation_feed)
WHERE patient_num IS NOT NULL AND observation_code IS NOT NULL
GROUP BY ALL
"""

STREAM_DAILY_CODE_MONITOR = f"""
SELECT observed_at::DATE AS observed_day, observation_code, count(*) AS row_count,
    count(*) FILTER ({shared.IS_USABLE}) AS usable_rows,
    count(*) FILTER (epoch_us(loaded_at) - epoch_us(observed_at) > 86400000000) AS late_rows,
    avg(obsv_value_numeric) FILTER ({shared.IS_USABLE}) AS mean_value
FROM (SELECT DISTINCT ON (feed_id) * FROM observation_feed) GROUP BY ALL
"""

STREAM_PATIENT_SCORING = f"SELECT * FROM {shared.select_scores(shared.select_deduplicated_feed('inference'))}"

_NEWEST_ID = f"""(SELECT coalesce(
    (SELECT model_id FROM model_catalog WHERE model_name = 'Readmission'
     ORDER BY created_at DESC, model_id DESC LIMIT 1), {shared.PUBLISHED_MODEL_ID}))"""

STREAM_MODEL_ROLLOUT = f"""
WITH until_move AS MATERIALIZED (
    SELECT {shared.REQUIRED_COLUMNS} FROM infer_observations
    UNION ALL
    SELECT {shared.REQUIRED_COLUMNS} FROM {shared.select_deduplicated_feed("inference")} WHERE loaded_at < '2025-03-01')
SELECT * FROM {shared.select_scores(shared.union_with_feed("infer_observations", "inference"), _NEWEST_ID)}
LEFT JOIN (SELECT patient_num, max(probability) AS previous_probability
           FROM {shared.select_scores("until_move")} GROUP BY ALL) USING (patient_num)
"""

STREAM_UPLOAD_INGEST = f"""
SELECT bucket_name, object_name, upload_id, count(line_no) AS row_count,
    count(DISTINCT patient_num) AS patients, max(obsv_value_numeric) AS max_value
FROM {shared.LATEST_UPLOADS}
LEFT JOIN {shared.LATEST_UPLOAD_ROWS} USING (bucket_name, object_name, upload_id)
GROUP BY ALL
"""

STREAM_OUTCOME_MONITOR = f"""
SELECT date_trunc('week', reported_at)::DATE AS week_start, {CONFUSION_COUNTS}
FROM {shared.select_labelled_risks()} GROUP BY week_start
"""
