"""DuckDB query for the expected output of live scoring after all available data is processed."""

from blotter.plans.inputs_sql import nearest_geo_cluster_sql
from blotter.plans.scoring_sql import VALID_GEO_REQUESTS

STREAM_SCORE_WITH_RELOAD = f"""
WITH releases AS (SELECT model_version, min(live_from) AS live_from FROM geo_centroids GROUP BY model_version),
versioned AS (
    SELECT *, (SELECT model_version FROM releases WHERE live_from <= received_at
               ORDER BY live_from DESC, model_version DESC LIMIT 1) AS live_version
    FROM {VALID_GEO_REQUESTS})
SELECT request_id, model_version, cluster_id,
       CASE WHEN model_version IS NULL THEN 'no_model' WHEN s.cluster_id IS NULL THEN 'no_profile'
            ELSE 'ok' END AS status,
       if(status = 'ok', coalesce(risk_level, 'MEDIUM'), NULL) AS risk_level
FROM versioned LEFT JOIN {nearest_geo_cluster_sql("versioned", "request_id", "c.model_version = live_version")} USING (request_id)
     LEFT JOIN served_profiles s USING (model_version, cluster_id)"""
