"""DuckDB reference queries for the training run reports."""

_NEWEST_FIRST = "start_time DESC, run_id"


def _param_sql(name: str) -> str:
    return f"[e.value FOR e IN params IF e.name = 'params.' || {name}][-1]"


def _metric_sql(name: str) -> str:
    return f"nullif([e.value FOR e IN metrics IF e.name = 'metrics.' || {name}][-1], 'NaN'::DOUBLE)"


def _entries_sql(column: str, value_expr: str) -> str:
    names = f"list_distinct([x.name[{len(column) + 2}:] FOR x IN {column} IF starts_with(x.name, '{column}.')])"
    return f"coalesce([{{'name': n, 'value': {value_expr}}} FOR n IN list_sort({names}) IF {value_expr} IS NOT NULL], [])"


EXPORT_RUNS = f"""
SELECT run_id, experiment, coalesce(run_name, 'unknown') AS run_name, status, start_time,
       {_entries_sql("metrics", _metric_sql("n"))} AS metrics, {_entries_sql("params", _param_sql("n"))} AS params
FROM experiment_runs"""

BEST_RUNS = rf"""
WITH candidates AS (
    SELECT *, if(run_name LIKE 'geo%', 'geo', run_name) AS model,
           if(run_name = 'pca', {_metric_sql("'cumulative_variance'")}, {_metric_sql("'silhouette'")}) AS score,
           coalesce({_param_sql("'k'")}, {_param_sql("'n_clusters'")}) AS k
    FROM experiment_runs
    WHERE run_name IN ('geo_kmeans', 'geo_dbscan', 'geo_hierarchical', 'temporal_kmeans', 'pca'))
SELECT experiment, model, run_id, run_name, score,
       CASE WHEN model = 'pca' THEN 3 WHEN regexp_full_match(k, '\d{{1,9}}') THEN try_cast(k AS INT) END AS size
FROM candidates WHERE model <> 'geo' OR score IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY experiment, model ORDER BY if(model = 'geo', score, 0) DESC, {_NEWEST_FIRST}) = 1"""

RUN_COMPARISON = f"""
WITH runs AS (
    SELECT * REPLACE (coalesce(run_name, 'unknown') AS run_name),
           CASE WHEN run_name IN ('geo_kmeans', 'geo_dbscan', 'geo_hierarchical', 'temporal_kmeans') THEN 'silhouette'
                WHEN run_name = 'geo_elbow' THEN 'best_k_silhouette'
                WHEN run_name = 'temporal_elbow' THEN 'best_k_by_silhouette'
                WHEN run_name = 'pca' THEN 'cumulative_variance'
                WHEN run_name = 'tsne' THEN 'kl_divergence' END AS metric
    FROM experiment_runs)
SELECT experiment, run_name, run_id, status, start_time, metric, {_metric_sql("metric")} AS value
FROM runs QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY {_NEWEST_FIRST}) = 1"""

RUN_SUMMARY = f"""
SELECT experiment, count(*) AS n_runs, count(*) FILTER (status = 'FINISHED') AS n_finished,
       max(start_time) AS last_start, n_runs >= 6 AS enough_runs, max({_metric_sql("'silhouette'")}) AS best_silhouette,
       coalesce(best_silhouette > 0.5, false) AS target_met, sum(count(*)) OVER ()::BIGINT AS total_runs,
       count(*) OVER () AS n_experiments
FROM experiment_runs GROUP BY experiment"""

REPRODUCIBILITY_CHECK = rf"""
WITH ranges(run_name, metric, low, high) AS (VALUES
    ('geo_kmeans', 'silhouette', 0.35, 0.55), ('geo_kmeans', 'davies_bouldin', 0.5, 1.2),
    ('geo_kmeans', 'n_clusters', 2, NULL), ('geo_dbscan', 'noise_fraction', 0, 0.10),
    ('geo_dbscan', 'n_clusters', 2, NULL), ('temporal_kmeans', 'silhouette', 0.15, 0.45),
    ('temporal_kmeans', 'n_clusters', 2, NULL), ('pca', 'cumulative_variance', 0.20, 0.80)),
latest AS (
    SELECT * FROM experiment_runs WHERE status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY experiment, run_name ORDER BY {_NEWEST_FIRST}) = 1)
SELECT experiment, run_name, metric, run_id,
       if(metric = 'n_clusters' AND run_name <> 'geo_dbscan',
          try_cast(regexp_extract({_param_sql("'k'")}, '^\d{{1,9}}$') AS DOUBLE), {_metric_sql("metric")}) AS value,
       coalesce(value BETWEEN low AND coalesce(high, value), false) AS passed,
       sum((NOT passed)::INT) OVER (PARTITION BY experiment)::INT AS n_failed
FROM latest JOIN ranges USING (run_name)"""

RELEASE_GATE = f"""
WITH runs AS (SELECT * REPLACE (regexp_replace(experiment, '_[^_]*$', '') AS experiment) FROM experiment_runs),
checks AS ({REPRODUCIBILITY_CHECK.replace("FROM experiment_runs", "FROM runs")}),
found AS (
    SELECT experiment AS team, run_name AS stage, run_id, count(*) FILTER (NOT passed) AS n FROM checks GROUP BY ALL),
teams AS (
    SELECT experiment AS team, count(*) AS n_runs,
           unnest(['geo_kmeans', 'geo_dbscan', 'temporal_kmeans', 'pca', 'total_runs']) AS stage
    FROM runs GROUP BY experiment),
stages AS (
    SELECT *, if(stage = 'total_runs', (n_runs < 6)::INT, coalesce(n, 1))::INT AS n_failed
    FROM teams LEFT JOIN found USING (team, stage))
SELECT team, stage, run_id,
       CASE WHEN n IS NULL AND stage <> 'total_runs' THEN 'absent'
            WHEN n_failed = 0 THEN 'passed' ELSE 'failed' END AS verdict,
       n_failed, sum(n_failed) OVER (PARTITION BY team)::INT AS team_failures, team_failures = 0 AS releasable
FROM stages"""

LOGGED_ELBOW_CURVES = rf"""
WITH points AS (
    SELECT *, unnest(list_distinct([regexp_extract(x.name, '_k([1-9]\d{{0,3}})$', 1) FOR x IN metrics])) AS digits
    FROM experiment_runs WHERE run_name IN ('geo_elbow', 'temporal_elbow'))
SELECT run_id, try_cast(digits AS INT) AS k, experiment, run_name,
       {_metric_sql("'silhouette_k' || digits")} AS silhouette, {_metric_sql("'inertia_k' || digits")} AS inertia
FROM points WHERE digits <> '' AND coalesce(silhouette, inertia) IS NOT NULL"""
