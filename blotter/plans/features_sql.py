"""DuckDB reference queries for the feature jobs."""

from blotter.plans.inputs_sql import (
    CYCLICAL_ENCODINGS,
    DISTINCT_MESSAGES,
    CITY_INCIDENTS,
    VALID_INCIDENTS,
)

_CYCLICAL_FEATURES = (
    "hour_sin",
    "hour_cos",
    "day_sin",
    "day_cos",
    "month_sin",
    "month_cos",
)


def _min_max_scale_sql(column: str) -> str:
    return f"({column} - min({column}) OVER ()) / (max({column}) OVER () - min({column}) OVER ())"


FEATURE_MATRIX = f"""
SELECT id, COLUMNS(* EXCLUDE id)::DOUBLE FROM (
    SELECT id, {_min_max_scale_sql("latitude")} AS lat_norm, {_min_max_scale_sql("longitude")} AS lon_norm, {CYCLICAL_ENCODINGS}, is_weekend,
           severity, dense_rank() OVER (ORDER BY coalesce(primary_type, 'UNKNOWN')) - 1 AS primary_type_code,
           dense_rank() OVER (ORDER BY coalesce(location_description, 'UNKNOWN')) - 1 AS location_desc_code,
           arrest, domestic
    FROM {VALID_INCIDENTS})"""

_UNPIVOTED_FEATURES_CTES = f"""
    features AS ({FEATURE_MATRIX}),
    cells AS (SELECT * FROM features UNPIVOT (value FOR feature IN (* EXCLUDE id)))"""

BUILD_FEATURES = f"""
SELECT id, case_number, {", ".join(f"round({name}, 6) AS {name}" for name in _CYCLICAL_FEATURES)},
       is_weekend = 1 AS is_weekend, lat_norm, lon_norm, severity::INT AS severity
FROM ({FEATURE_MATRIX}) JOIN incidents USING (id)"""

TRANSFORM_FEED_FEATURES = f"""
WITH fitted AS (
    SELECT min(latitude) AS south, max(latitude) AS north, min(longitude) AS west, max(longitude) AS east,
           list_sort(list(DISTINCT coalesce(primary_type, 'UNKNOWN'))) AS offences,
           list_sort(list(DISTINCT coalesce(location_description, 'UNKNOWN'))) AS places
    FROM {CITY_INCIDENTS})
SELECT message_id, id,
       CASE WHEN NOT isnan(latitude) THEN least(greatest((latitude - south) / (north - south), 0), 1) END AS lat_norm,
       CASE WHEN NOT isnan(longitude) THEN least(greatest((longitude - west) / (east - west), 0), 1) END AS lon_norm,
       list_position(offences, coalesce(primary_type, 'UNKNOWN')) - 1 AS primary_type_code,
       list_position(places, coalesce(location_description, 'UNKNOWN')) - 1 AS location_desc_code,
       coalesce(severity, 2) AS severity
FROM {DISTINCT_MESSAGES} LEFT JOIN severity_scores USING (primary_type), fitted"""

FEATURE_CHECKS = f"""
WITH {_UNPIVOTED_FEATURES_CTES},
checked AS (
    SELECT *, CASE WHEN feature = 'severity' THEN value BETWEEN 1 AND 10
                   WHEN feature LIKE '%norm' THEN value BETWEEN 0 AND 1
                   ELSE abs(sum(value ** 2) OVER (PARTITION BY id, feature[:-4]) - 1) <= 0.00001 END AS is_fine
    FROM cells WHERE feature IN {("severity", "lat_norm", "lon_norm", *_CYCLICAL_FEATURES)}),
midnight AS (
    SELECT sqrt((avg(hour_sin) FILTER (hour = 0) - avg(hour_sin) FILTER (hour = 23)) ** 2
                + (avg(hour_cos) FILTER (hour = 0) - avg(hour_cos) FILTER (hour = 23)) ** 2) AS gap
    FROM (SELECT hour, {CYCLICAL_ENCODINGS} FROM {VALID_INCIDENTS}))
SELECT feature, round(min(value), 6) AS min_value, round(max(value), 6) AS max_value,
       round(avg(value), 6) AS mean_value, bool_and(is_fine) AS passed
FROM checked GROUP BY feature
UNION ALL
SELECT 'midnight_gap', NULL, NULL, round(gap, 6), coalesce(gap < 1, false) FROM midnight"""

STANDARDIZE_FEATURES = f"""
SELECT id, coalesce((COLUMNS(* EXCLUDE id) - avg(COLUMNS(* EXCLUDE id)) OVER ())
                    / nullif(stddev_pop(COLUMNS(* EXCLUDE id)) OVER (), 0), 0)
FROM ({FEATURE_MATRIX})"""

FEATURE_CORRELATIONS = f"""
WITH {_UNPIVOTED_FEATURES_CTES}
SELECT a.feature AS feature_a, b.feature AS feature_b, covar_pop(a.value, b.value) AS covariance,
       covariance / nullif(stddev_pop(a.value) * stddev_pop(b.value), 0) AS correlation,
       coalesce(abs(correlation) > 0.85, false) AS is_high
FROM cells a JOIN cells b USING (id) WHERE a.feature < b.feature GROUP BY a.feature, b.feature"""
