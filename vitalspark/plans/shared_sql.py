"""DuckDB subqueries shared by the ``*_sql`` modules.

These share no code with the Spark jobs, so they validate the results independently. They favour
simplicity over performance, including cross joins, and are intended for small tables only.
"""

IS_USABLE = """coalesce(
    patient_num IS NOT NULL AND observation_code IS NOT NULL AND isfinite(obsv_value_numeric),
    false)"""

REQUIRED_COLUMNS = "patient_num, age, gender_name, observation_code, obsv_value_numeric, readmission_flg"

BOTH_EXTRACTS = """(
    SELECT 'training' AS extract_name, * FROM train_observations
    UNION ALL SELECT 'inference', * FROM infer_observations)"""

PUBLISHED_MODEL_ID = (
    "(SELECT latest_model_id FROM models_info WHERE model_name = 'Readmission')"
)

LATEST_OUTCOMES = """(
    SELECT patient_num, readmission_flg AS outcome, reported_at
    FROM outcome_reports
    WHERE patient_num IS NOT NULL AND readmission_flg IN (0, 1)
    QUALIFY row_number() OVER (
        PARTITION BY patient_num ORDER BY reported_at DESC, report_id DESC) = 1)"""

LATEST_UPLOADS = """(
    SELECT bucket_name, object_name, upload_id
    FROM upload_events
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_name ORDER BY event_time DESC, upload_id DESC) = 1)"""

PARSED_LINES = r"""(
    WITH split AS (
        SELECT *,
            regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS well_quoted,
            [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
             FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
        FROM upload_lines),
    headers AS (
        SELECT upload_id, fields AS header FROM split
        WHERE line_no = 0 AND well_quoted AND list_has_all(fields,
            ['PATIENT_NUM', 'AGE', 'GENDER_NAME', 'OBSERVATION_CODE', 'OBSV_VALUE_NUMERIC'])),
    bound AS (
        SELECT upload_id, line_no, header, well_quoted,
            [CASE WHEN f NOT IN (
                '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'NaN',
                'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN', 'None')
             THEN f END FOR f IN fields] AS texts,
            texts[list_position(header, 'PATIENT_NUM')] AS p,
            texts[list_position(header, 'AGE')] AS a,
            texts[list_position(header, 'GENDER_NAME')] AS g,
            texts[list_position(header, 'OBSERVATION_CODE')] AS c,
            texts[list_position(header, 'OBSV_VALUE_NUMERIC')] AS v,
            texts[list_position(header, 'READMISSION_FLG')] AS l
        FROM split LEFT JOIN headers USING (upload_id)
        WHERE line_no <> 0 AND line_text <> ''),
    checked AS (
        SELECT *, ' *[+-]?[0-9]+(\.0)? *' AS whole,
            CASE WHEN header IS NULL THEN 'bad_header'
                 WHEN NOT well_quoted OR len(texts) > len(header) THEN 'bad_record'
                 WHEN (p IS NULL OR regexp_full_match(p, whole) AND try_cast(p AS BIGINT) NOTNULL)
                  AND (a IS NULL OR regexp_full_match(a, whole) AND try_cast(a AS INT) NOTNULL)
                  AND (l IS NULL OR regexp_full_match(l, whole) AND try_cast(l AS INT) NOTNULL)
                  AND (v IS NULL OR isfinite(try_cast(v AS DOUBLE)) AND regexp_full_match(
                       v, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'))
                 THEN 'ok' ELSE 'bad_number' END AS status
        FROM bound)
    SELECT upload_id, line_no, status,
        if(status = 'ok', try_cast(p AS BIGINT), NULL) AS patient_num,
        if(status = 'ok', try_cast(a AS INT), NULL) AS age,
        if(status = 'ok', g, NULL) AS gender_name,
        if(status = 'ok', c, NULL) AS observation_code,
        if(status = 'ok', try_cast(v AS DOUBLE), NULL) AS obsv_value_numeric,
        if(status = 'ok', try_cast(l AS INT), NULL) AS readmission_flg
    FROM checked)"""

LATEST_UPLOAD_ROWS = f"""(
    SELECT bucket_name, object_name, upload_id, line_no, {REQUIRED_COLUMNS}
    FROM {PARSED_LINES} JOIN {LATEST_UPLOADS} USING (upload_id)
    WHERE status = 'ok')"""


def select_deduplicated_feed(dataset: str) -> str:
    """Return SQL for one dataset's feed rows, deduplicated by ``feed_id``."""
    return f"""(
        SELECT DISTINCT ON (feed_id) * FROM observation_feed WHERE dataset_name = '{dataset}')"""


def union_with_feed(extract: str, dataset: str) -> str:
    """Return SQL for the union of an extract and its deduplicated feed rows."""
    return f"(SELECT {REQUIRED_COLUMNS} FROM {extract} UNION ALL SELECT {REQUIRED_COLUMNS} FROM {select_deduplicated_feed(dataset)})"


def statistics(observations: str) -> str:
    """Return SQL for summary statistics per patient and code."""
    return f"""(
        SELECT patient_num, observation_code, count(v) AS value_count, min(v) AS obs_min,
            max(v) AS obs_max, avg(v) AS obs_mean, stddev_samp(v) AS obs_std
        FROM (SELECT *, if(isfinite(obsv_value_numeric), obsv_value_numeric, NULL) AS v
              FROM {observations})
        WHERE patient_num IS NOT NULL AND observation_code IS NOT NULL
        GROUP BY ALL)"""


def select_feature_values(observations: str) -> str:
    """Return SQL for one row per patient and non-null feature, including label-leaking features."""
    return f"""(
        SELECT *, statistic || '_' || observation_code AS feature_name,
            contains(feature_name, 'READ') AS excluded
        FROM (SELECT patient_num, observation_code,
                  unnest(['OBS_MAX', 'OBS_MEAN', 'OBS_MIN', 'OBS_std']) AS statistic,
                  unnest([obs_max, obs_mean, obs_min, obs_std]) AS feature_value
              FROM {statistics(observations)})
        WHERE feature_value IS NOT NULL)"""


def select_measured_patients(observations: str) -> str:
    """Return SQL for patients with at least one usable observation."""
    return f"(SELECT DISTINCT patient_num FROM {observations} WHERE {IS_USABLE})"


def select_patient_features(observations: str, features_from: str | None = None) -> str:
    """Return SQL for one zero-filled row per measured patient and non-leaking feature."""
    return f"""(
        SELECT patient_num, feature_name, coalesce(feature_value, 0) AS feature_value
        FROM {select_measured_patients(observations)}
        CROSS JOIN (SELECT DISTINCT feature_name
                    FROM {select_feature_values(features_from or observations)} WHERE NOT excluded)
        LEFT JOIN {select_feature_values(observations)} USING (patient_num, feature_name))"""


def select_labelled_attributes(observations: str) -> str:
    """Return SQL joining each patient's distinct labels with their distinct (age, gender) pairs."""
    return f"""(
        SELECT * FROM (SELECT DISTINCT patient_num, readmission_flg FROM {observations})
        JOIN (SELECT DISTINCT patient_num, age, gender_name FROM {observations})
        USING (patient_num))"""


def select_feature_rows(observations: str) -> str:
    """Return SQL for the patient, label, age and gender columns of the feature table."""
    return f"""(
        SELECT patient_num, coalesce(readmission_flg, 0) AS readmission_flg,
            coalesce(age, 0) AS age, coalesce(gender_name, '0') AS gender_name
        FROM {select_labelled_attributes(observations)}
        JOIN {select_measured_patients(observations)} USING (patient_num))"""


def select_exploded_features(observations: str) -> str:
    """Return SQL for the feature table in long format."""
    return f"""(
        SELECT * FROM {select_feature_rows(observations)}
        JOIN {select_patient_features(observations)} USING (patient_num))"""


def select_scores(observations: str, model_ids: str = PUBLISHED_MODEL_ID) -> str:
    """Return SQL for the scoring results of each given model."""
    return f"""(
        WITH inputs AS MATERIALIZED (FROM {select_feature_values(observations)} WHERE NOT excluded),
        people AS (
            SELECT patient_num, coalesce(age, 0) AS age, coalesce(gender_name, '0') AS gender_name
            FROM (SELECT DISTINCT patient_num, age, gender_name FROM {observations})
            JOIN {select_measured_patients(observations)} USING (patient_num)),
        logits AS (
            SELECT p.*, m.model_id, m.intercept
                + (SELECT coalesce(sum(t.weight * if(t.feature_name = 'AGE', p.age, 1)), 0)
                   FROM model_terms t
                   WHERE t.model_id = m.model_id
                     AND t.feature_name IN ('AGE', 'GENDER_NAME=' || p.gender_name))
                + (SELECT coalesce(sum(t.weight * i.feature_value), 0)
                   FROM model_terms t JOIN inputs i USING (feature_name)
                   WHERE t.model_id = m.model_id AND i.patient_num = p.patient_num) AS z
            FROM people p, model_catalog m WHERE m.model_id IN {model_ids})
        SELECT patient_num, age, gender_name, (z > 0)::INT AS prediction,
            1 / (1 + exp(least(-z, 700))) AS probability, model_id
        FROM logits)"""


def risks(
    observations: str = "infer_observations", model_ids: str = PUBLISHED_MODEL_ID
) -> str:
    """Return SQL for the risk (maximum predicted probability) per scored patient and model."""
    return f"""(
        SELECT patient_num, model_id, round(max(probability), 6) AS risk
        FROM {select_scores(observations, model_ids)} GROUP BY ALL)"""


def select_labelled_risks(
    observations: str = "infer_observations", model_ids: str = PUBLISHED_MODEL_ID
) -> str:
    """Return SQL joining patient risks with their latest outcomes, dropping patients with none."""
    return f"(SELECT * FROM {risks(observations, model_ids)} JOIN {LATEST_OUTCOMES} USING (patient_num))"
