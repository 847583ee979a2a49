"""DuckDB queries for the expected serving metrics once the streams have processed all input."""

_SUCCESSFUL_EVENTS = "(SELECT DISTINCT * FROM serving_events WHERE status = 200)"

_BUCKETS_CTE = """buckets(le, start) AS (VALUES
    ('0.01', 0e0), ('0.025', 0.01), ('0.05', 0.025), ('0.1', 0.05), ('0.25', 0.1), ('0.5', 0.25), ('1.0', 0.5),
    ('2.5', 1.0), ('+Inf', 2.5))"""


def _histogram_quantile_sql(q: float) -> str:
    interpolated = f"start + (le::DOUBLE - start) * ({q}e0 * n_events - earlier) / (through - earlier)"
    return f"arg_min(if(le = '+Inf', 2.5, {interpolated}), start) FILTER (through >= {q}e0 * n_events)"


STREAM_REQUEST_COUNTS = f"""
SELECT endpoint, cluster_id, count(*) AS n_requests, min(served_at) AS first_served, max(served_at) AS last_served
FROM {_SUCCESSFUL_EVENTS} WHERE cluster_id IS NOT NULL GROUP BY ALL"""

STREAM_REQUEST_RATE = f"""
SELECT time_bucket(INTERVAL 10 SECONDS, served_at) - to_seconds(back) AS window_start, endpoint, cluster_id,
       count(*) AS n_requests, count(*) / 60 AS per_second
FROM {_SUCCESSFUL_EVENTS}, range(0, 60, 10) steps(back) WHERE cluster_id IS NOT NULL GROUP BY ALL"""

STREAM_LATENCY_HISTOGRAM = f"""
WITH {_BUCKETS_CTE}
SELECT endpoint, le, count(*) FILTER (latency_s <= le::DOUBLE) AS n_events
FROM {_SUCCESSFUL_EVENTS}, buckets WHERE NOT isnan(latency_s) GROUP BY endpoint, le"""

STREAM_LATENCY_QUANTILES = f"""
WITH {_BUCKETS_CTE},
histograms AS (
    SELECT date_trunc('minute', served_at) AS window_start, endpoint, le, start, count(*) AS n_events,
           count(*) FILTER (latency_s > 0.1) AS n_slow, count(*) FILTER (latency_s <= le::DOUBLE) AS through,
           count(*) FILTER (start > 0 AND latency_s <= start) AS earlier
    FROM {_SUCCESSFUL_EVENTS}, buckets WHERE NOT isnan(latency_s) GROUP BY ALL)
SELECT window_start, endpoint, n_events, n_slow,
       {_histogram_quantile_sql(0.5)} AS p50, {_histogram_quantile_sql(0.95)} AS p95, {_histogram_quantile_sql(0.99)} AS p99
FROM histograms GROUP BY window_start, endpoint, n_events, n_slow"""

STREAM_MODEL_VERSIONS = """
SELECT instance, model_name, model_version, served_at AS last_seen
FROM serving_events WHERE model_version IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instance, model_name ORDER BY served_at DESC, event_id DESC) = 1"""

STREAM_DRIFT_INCREASE = """
WITH samples AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 5 MINUTES, scraped_at) AS window_start
    FROM drift_counters WHERE total IS NOT NULL),
steps AS (
    SELECT *, total - lag(total) OVER (PARTITION BY window_start, instance, feature ORDER BY scraped_at) AS step
    FROM samples)
SELECT window_start, feature, coalesce(sum(if(step < 0, total, step)), 0)::BIGINT AS increase,
       count(*) FILTER (step < 0) AS n_resets, count(DISTINCT instance) AS n_instances, increase >= 1 AS alert
FROM steps GROUP BY window_start, feature"""
