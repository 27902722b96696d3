"""DuckDB reference queries for ``plans.scoring``."""

from vitalspark.plans import shared_sql as shared

SCORING_JOB = f"SELECT * FROM {shared.select_scores('infer_observations')}"

SCORING_JOB_FROM_UPLOADS = f"""
WITH uploaded AS MATERIALIZED (FROM {shared.LATEST_UPLOAD_ROWS} WHERE bucket_name = 'inference')
SELECT * FROM {shared.select_scores("uploaded")}
"""

HOSTED_ENDPOINT_SCORING = SCORING_JOB
