"""DuckDB reference queries for the jobs that use the released geographic models."""

from blotter.plans.inputs_sql import (
    CITY_INCIDENTS,
    VALID_INCIDENTS,
    mode_sql,
    nearest_geo_cluster_sql,
    build_cluster_quality_ctes,
    served_geo_cluster_sql,
)


def _rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded half up to three decimals. Integer arithmetic avoids float error on ties."""
    return (
        f"(2000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) / 1000"
    )


ASSIGN_GEO_CLUSTERS = f"""
SELECT id, case_number, latitude, longitude, cluster_id, sqrt(squared_distance) AS distance
FROM {served_geo_cluster_sql(CITY_INCIDENTS)}"""

CLUSTER_RISK_PROFILE = f"""
SELECT model_version, cluster_id, count(id) AS crime_count,
       coalesce({_rounded_ratio_sql("sum(severity)", "count(id)")}, 0) AS avg_severity_score,
       CASE WHEN avg(severity) >= 7 THEN 'HIGH' WHEN avg(severity) >= 4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       coalesce({mode_sql("primary_type")}, 'UNKNOWN') AS dominant_crime,
       {_rounded_ratio_sql("sum(arrest::INT)", "count(id)")} AS arrest_rate
FROM geo_centroids LEFT JOIN {nearest_geo_cluster_sql(CITY_INCIDENTS)} USING (model_version, cluster_id)
GROUP BY model_version, cluster_id"""

HOTSPOT_CARDS = f"""
WITH filtered AS (
    SELECT cluster_id, hour, arrest, coalesce(primary_type, 'UNKNOWN') AS offence,
           unnest(list_distinct(['All Crime Types', coalesce(primary_type, 'UNKNOWN')])) AS crime_filter
    FROM {served_geo_cluster_sql(VALID_INCIDENTS)}),
cards AS (
    SELECT crime_filter, cluster_id, count(*) AS crime_count, {mode_sql("hour")} AS peak_hour,
           {mode_sql("offence")} AS top_crime, avg(arrest::INT) AS arrest_rate
    FROM filtered GROUP BY crime_filter, cluster_id)
SELECT crime_filter,
       row_number() OVER (PARTITION BY crime_filter ORDER BY crime_count DESC, cluster_id)::INT AS place,
       cluster_id, crime_count, peak_hour,
       printf('%02d:00 – %02d:00', peak_hour, (peak_hour + 2) % 24) AS peak_label, top_crime, arrest_rate
FROM cards QUALIFY place <= 4"""

MODEL_PROFILE_SYNC = f"""
WITH sizes AS (SELECT model_version, cluster_id, count(*) AS n FROM {nearest_geo_cluster_sql(CITY_INCIDENTS)} GROUP BY ALL)
SELECT model_version, cluster_id,
       CASE WHEN p.cluster_id IS NULL THEN 'no_profile' WHEN c.cluster_id IS NULL THEN 'no_centre'
            ELSE 'ok' END AS state,
       coalesce(n, 0) AS n_points, bool_and(state = 'ok') OVER (PARTITION BY model_version) AS version_in_sync
FROM geo_centroids c FULL JOIN served_profiles p USING (model_version, cluster_id)
     LEFT JOIN sizes USING (model_version, cluster_id)"""

GEO_CLUSTER_QUALITY = f"""
WITH labelled AS {nearest_geo_cluster_sql(CITY_INCIDENTS)}, {build_cluster_quality_ctes(("latitude", "longitude"))}
SELECT * FROM indices"""
