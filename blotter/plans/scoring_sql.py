"""DuckDB reference queries for the scoring jobs."""

from blotter.plans.inputs_sql import (
    nearest_temporal_cluster_sql,
    served_geo_cluster_sql,
)


def _last_value_sql(key: str) -> str:
    return f"arg_max_null(value ->> '$', id) FILTER (key = '{key}')"


def _numeric_field_sql(key: str) -> str:
    return rf"try_cast(regexp_extract({_last_value_sql(key)}, '^[\s\d.eE+-]+$') AS DOUBLE) AS {key}"


VALIDATED_REQUESTS = f"""(
    WITH requests AS (
        SELECT DISTINCT request_id, received_at, endpoint,
               CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS object
        FROM api_requests),
    fields AS (
        SELECT request_id, {", ".join(map(_numeric_field_sql, ["lat", "lon", "hour", "day_of_week", "month"]))},
               {_last_value_sql("is_weekend")} AS weekend
        FROM requests, json_each(object) GROUP BY request_id)
    SELECT *, lat AS latitude, lon AS longitude, nullif(CASE
        WHEN endpoint NOT IN ('geographic', 'temporal') THEN 'unknown_endpoint'
        WHEN object IS NULL THEN 'bad_body'
        WHEN endpoint = 'geographic' THEN concat_ws(',',
            if(lat BETWEEN 41.6 AND 42.0, NULL, 'lat'), if(lon BETWEEN -87.9 AND -87.5, NULL, 'lon'))
        ELSE concat_ws(',',
            if(hour IN range(24), NULL, 'hour'), if(day_of_week IN range(7), NULL, 'day_of_week'),
            if(month IN range(1, 13), NULL, 'month'), if(weekend NOT IN ('true', 'false'), 'is_weekend', NULL))
        END, '') AS reason
    FROM requests LEFT JOIN fields USING (request_id))"""

VALID_GEO_REQUESTS = f"(SELECT * FROM {VALIDATED_REQUESTS} WHERE endpoint = 'geographic' AND reason IS NULL)"

VALIDATE_REQUESTS = f"SELECT request_id, endpoint, reason IS NULL AS accepted, reason FROM {VALIDATED_REQUESTS}"

SCORE_GEO_REQUESTS = f"""
SELECT request_id, lat, lon, cluster_id, 'District Cluster ' || cluster_id AS cluster_label,
       if(p.cluster_id IS NULL, 'no_profile', 'ok') AS status,
       if(status = 'ok', coalesce(risk_level, 'MEDIUM'), NULL) AS risk_level,
       if(status = 'ok', coalesce(dominant_crime, 'THEFT'), NULL) AS dominant_crime,
       avg_severity_score, arrest_rate, 'kmeans_geo' AS model_name, model_version
FROM {served_geo_cluster_sql(VALID_GEO_REQUESTS, "request_id")} LEFT JOIN served_profiles p USING (model_version, cluster_id)"""

SCORE_TEMPORAL_REQUESTS = f"""
WITH valid AS (
    SELECT request_id, hour::INT AS hour, day_of_week::INT AS day_of_week, month::INT AS month,
           coalesce(weekend = 'true', day_of_week >= 5) AS is_weekend
    FROM {VALIDATED_REQUESTS} WHERE endpoint = 'temporal' AND reason IS NULL)
SELECT request_id, hour, day_of_week, month, is_weekend, cluster_id,
       CASE cluster_id WHEN 0 THEN 'Late Night / Early Morning' WHEN 1 THEN 'Morning Commute'
            WHEN 2 THEN 'Midday Activity' WHEN 3 THEN 'Evening Peak'
            ELSE 'Cluster ' || cluster_id END AS cluster_label,
       'kmeans_temporal' AS model_name, 'v1' AS model_version
FROM {nearest_temporal_cluster_sql("valid", "request_id")}"""
