"""DuckDB reference queries for ``plans.registry``."""

from vitalspark.plans import shared_sql as shared

RESOLVE_LATEST_MODELS = """
SELECT p.model_name, p.latest_model_id, c.model_id IS NOT NULL AS in_catalog, c.created_at,
    (SELECT count(*) FROM model_terms t WHERE t.model_id = p.latest_model_id) AS term_count,
    CASE WHEN c.model_id IS NOT NULL THEN (
        SELECT count(*) FROM model_catalog n
        WHERE n.model_name = p.model_name AND n.created_at > c.created_at) END AS newer_versions
FROM models_info p LEFT JOIN model_catalog c ON c.model_id = p.latest_model_id
"""

PUBLISH_BASELINE_MODEL = f"""
SELECT *, model_id = 'model.baseline' AS published FROM (
    SELECT model_id, model_name, display_name, created_at, intercept FROM model_catalog
    UNION ALL
    SELECT 'model.baseline', 'Readmission', 'Readmission Model 0601_08:30:00_UTC',
        TIMESTAMP '2025-06-01 08:30:00',
        ln((count(*) FILTER (readmission_flg = 1) + 1)
            / (count(*) FILTER (readmission_flg <> 1) + 1))
    FROM {shared.select_feature_rows("train_observations")}
    HAVING 'model.baseline' NOT IN (SELECT model_id FROM model_catalog))
"""

PUBLISH_POINTERS_BY_NAME = """
WITH newest AS (
    SELECT model_name, first(model_id ORDER BY created_at DESC, model_id DESC) AS model_id
    FROM model_catalog GROUP BY model_name)
SELECT model_name, coalesce(model_id, p.latest_model_id) AS latest_model_id,
    p.latest_model_id AS previous_model_id,
    CASE WHEN model_id IS NULL THEN 'kept' WHEN p.latest_model_id IS NULL THEN 'inserted'
         WHEN p.latest_model_id = model_id THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM newest FULL JOIN models_info p USING (model_name)
"""
