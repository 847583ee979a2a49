"""DuckDB reference queries for the jobs that use the served temporal model."""

from blotter.plans.inputs_sql import (
    DATED_INCIDENTS,
    TIME_FEATURE_COLUMNS,
    nearest_temporal_cluster_sql,
    build_cluster_quality_ctes,
    squared_distance,
)

_LABELLED_CTE = f"labelled AS (SELECT *, 'served' AS model_version FROM {nearest_temporal_cluster_sql(DATED_INCIDENTS)})"

TEMPORAL_CLUSTER_QUALITY = f"""
WITH {_LABELLED_CTE}, {build_cluster_quality_ctes(TIME_FEATURE_COLUMNS)},
slots AS (SELECT cluster_id, {", ".join(TIME_FEATURE_COLUMNS)}, min(id) AS slot, count(*) AS n FROM labelled GROUP BY ALL),
distances AS (
    SELECT p.slot, p.n, q.cluster_id, p.cluster_id = q.cluster_id AS is_own, sum(q.n) AS size,
           sum(q.n * sqrt({squared_distance("p", "q", TIME_FEATURE_COLUMNS)})) AS summed
    FROM slots p, slots q GROUP BY ALL),
sides AS (
    SELECT n, max(summed / nullif(size - 1, 0)) FILTER (is_own) AS a, min(summed / size) FILTER (NOT is_own) AS b
    FROM distances GROUP BY slot, n)
SELECT n_points, n_clusters, inertia,
       (SELECT sum(n * coalesce((b - a) / greatest(a, b), 0)) / sum(n) FROM sides WHERE b IS NOT NULL) AS silhouette,
       davies_bouldin, calinski_harabasz
FROM indices"""

CLUSTER_HOUR_PROFILE = f"""
WITH {_LABELLED_CTE}
SELECT cluster_id, hour::INT AS hour, count(id) AS n,
       coalesce(count(id) / nullif(sum(count(id)) OVER (PARTITION BY cluster_id), 0), 0) AS share
FROM (SELECT cluster_id, unnest(range(24)) AS hour FROM time_centroids) LEFT JOIN labelled USING (cluster_id, hour)
GROUP BY cluster_id, hour"""

TEMPORAL_CLUSTER_SUMMARY = f"""
WITH {_LABELLED_CTE}
SELECT cluster_id, count(id) AS n, count(*) FILTER (is_weekend) AS n_weekend,
       count(*) FILTER (NOT is_weekend) AS n_weekday,
       100e0 * count(id) / (SELECT nullif(count(*), 0) FROM labelled) AS share_pct, n < 10 AS is_degenerate,
       (degrees(atan2(avg(hour_sin), avg(hour_cos))) / 15 + 24) % 24 AS mean_hour,
       CASE WHEN mean_hour < 6 THEN 'Late Night / Early Morning' WHEN mean_hour < 11 THEN 'Morning Commute'
            WHEN mean_hour < 16 THEN 'Midday Activity' WHEN mean_hour < 24 THEN 'Evening Peak' END AS window_name
FROM (SELECT cluster_id FROM time_centroids) LEFT JOIN labelled USING (cluster_id) GROUP BY cluster_id"""
