"""DuckDB reference queries for the drift jobs."""

from blotter.plans.inputs_sql import (
    DISTINCT_MESSAGES,
    filter_valid_dates_sql,
    parse_flag_sql,
    number,
    portal_timestamp_sql,
)


def build_drift_test_ctes(source: str) -> str:
    """Build CTEs ending in `tests`. `source` holds raw records with a `part` grouping key and an `is_current` flag."""
    return f"""
    cells AS (
        SELECT * FROM (
            SELECT part, is_current, {number("latitude")} AS latitude, {number("longitude")} AS longitude,
                   hour({portal_timestamp_sql("date")})::DOUBLE AS hour_of_day, {parse_flag_sql("arrest")}::DOUBLE AS arrest_rate
            FROM {source})
        UNPIVOT INCLUDE NULLS (value FOR feature IN (latitude, longitude, hour_of_day, arrest_rate))),
    steps AS (
        SELECT *, count(if(is_current, NULL, value)) OVER up_to / count(if(is_current, NULL, value)) OVER whole
                  - count(if(is_current, value, NULL)) OVER up_to / count(if(is_current, value, NULL)) OVER whole AS gap
        FROM cells WINDOW whole AS (PARTITION BY part, feature), up_to AS (PARTITION BY part, feature ORDER BY value)),
    gaps AS (
        SELECT part, feature, count(value) FILTER (NOT is_current) AS n_ref, count(value) FILTER (is_current) AS n_cur,
               CASE WHEN feature = 'arrest_rate'
                    THEN coalesce(abs(avg(value) FILTER (is_current) - avg(value) FILTER (NOT is_current)), 0)
                    WHEN least(n_ref, n_cur) >= 10 THEN max(abs(gap)) ELSE 0 END AS d
        FROM steps GROUP BY part, feature),
    tests AS (
        SELECT *, d * sqrt(n_ref * n_cur / greatest(n_ref + n_cur, 1)) AS x,
               CASE WHEN feature = 'arrest_rate' THEN 1 - d WHEN x < 0.01 THEN 1
                    ELSE 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 1000)]) END AS p,
               if(feature = 'arrest_rate', round(d, 14) > 0.05, p < 0.05) AS drift_detected,
               round(d, 4) AS statistic, round(p, 4) AS p_value
        FROM gaps)"""


_NUMBERED_INCIDENTS = f"""(
    SELECT *, row_number() OVER (ORDER BY ts, id) - 1 AS row_idx,
           row_number() OVER (ORDER BY ts DESC, id DESC) <= count(*) OVER () // 5 AS is_current
    FROM {filter_valid_dates_sql("incidents")})"""

_HISTORY_AND_FEED = f"""(
    SELECT *, false AS is_current FROM incidents
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM {DISTINCT_MESSAGES})"""

DRIFT_WINDOW_SPLIT = f"SELECT id, ts, row_idx, if(is_current, 'current', 'reference') AS side FROM {_NUMBERED_INCIDENTS}"

DRIFT_REPORT = f"""
WITH {build_drift_test_ctes(f"(SELECT *, 0 AS part FROM {_NUMBERED_INCIDENTS})")}
SELECT feature, n_ref, n_cur, statistic, p_value, drift_detected,
       sum(drift_detected::INT) OVER ()::INT AS features_drifted
FROM tests"""

DISTRICT_DRIFT = f"""
WITH {build_drift_test_ctes(f"(SELECT *, district AS part FROM {_HISTORY_AND_FEED})")}
SELECT part AS district, feature, n_ref, n_cur, statistic, p_value, drift_detected
FROM tests WHERE part IS NOT NULL AND feature <> 'arrest_rate'"""

CATEGORY_DRIFT = f"""
WITH observed AS (
    SELECT feature, count(*) FILTER (NOT is_current) AS ref, count(*) FILTER (is_current) AS cur
    FROM (SELECT is_current, primary_type, district::VARCHAR AS district FROM {_HISTORY_AND_FEED})
         UNPIVOT (value FOR feature IN (primary_type, district))
    GROUP BY feature, value),
expected AS (
    SELECT *, (ref + cur) * sum(ref) OVER whole / sum(ref + cur) OVER whole AS expected_ref,
           (ref + cur) * sum(cur) OVER whole / sum(ref + cur) OVER whole AS expected_cur
    FROM observed WINDOW whole AS (PARTITION BY feature)),
sums AS (
    SELECT feature, sum(ref)::BIGINT AS n_ref, sum(cur)::BIGINT AS n_cur,
           if(least(n_ref, n_cur) = 0, 0, count(*) - 1)::INT AS dof,
           if(dof = 0, 0,
              sum((ref - expected_ref) ** 2 / expected_ref + (cur - expected_cur) ** 2 / expected_cur)) AS x
    FROM expected GROUP BY feature),
tails AS (
    SELECT *, CASE WHEN x = 0 THEN 1 ELSE 1 - list_sum([
        exp((dof / 2 + k) * ln(x / 2) - x / 2 - lgamma(dof / 2 + k + 1)) FOR k IN range(x::BIGINT + 200)]) END AS p
    FROM sums)
SELECT feature, n_ref, n_cur, round(x, 4) AS statistic, dof, abs(round(p, 4)) AS p_value, p < 0.05 AS drift_detected
FROM tails"""
