"""Shared SQL fragments for the `*_sql` modules, which define DuckDB reference queries for the Spark jobs.

The queries share no code or constants with the Spark jobs, so the tests compare two independent
implementations of the same rules. They favour clarity over speed and assume at least one valid incident.
"""

IN_CITY = "(latitude BETWEEN 41.6 AND 42.0 AND longitude BETWEEN -87.9 AND -87.5)"


def portal_timestamp_sql(expr: str) -> str:
    pattern = r"\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr}[7:10] <> '0000'
                    THEN try_strptime(upper({expr}), '%m/%d/%Y %I:%M:%S %p') END"""


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_flag_sql(expr: str) -> str:
    return f"coalesce(lower({trim_sql(expr)}) IN ('true', '1'), false)"


def number(expr: str) -> str:
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def filter_valid_dates_sql(relation: str) -> str:
    return f"""(
        SELECT *, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS day_of_week, month(ts)::INT AS month,
               year(ts)::INT AS event_year, isodow(ts) >= 6 AS is_weekend,
               CASE WHEN month(ts) IN (12, 1, 2) THEN 'Winter' WHEN month(ts) <= 5 THEN 'Spring'
                    WHEN month(ts) <= 8 THEN 'Summer' ELSE 'Fall' END AS season
        FROM (SELECT *, {portal_timestamp_sql("date")} AS ts FROM {relation}) WHERE ts IS NOT NULL)"""


def mode_sql(expr: str) -> str:
    """Build an aggregate expression for the most frequent non-null value, breaking ties by smallest value."""
    return f"list_min([{{'rank': -(e.value::BIGINT), 'key': e.key}} FOR e IN map_entries(histogram({expr}))]).key"


def nearest_geo_cluster_sql(
    relation: str, key: str = "id", version_filter: str = "true"
) -> str:
    return f"""(
        SELECT p.*, c.model_version, c.cluster_id,
               (p.latitude - c.latitude) ** 2 + (p.longitude - c.longitude) ** 2 AS squared_distance
        FROM {relation} p JOIN geo_centroids c ON {version_filter}
        QUALIFY row_number() OVER (
            PARTITION BY p.{key}, c.model_version ORDER BY squared_distance, c.cluster_id) = 1)"""


def served_geo_cluster_sql(relation: str, key: str = "id") -> str:
    return nearest_geo_cluster_sql(relation, key, "c.model_version = 'v1'")


TIME_FEATURE_COLUMNS = (
    "hour_sin",
    "hour_cos",
    "day_sin",
    "day_cos",
    "month_sin",
    "month_cos",
    "is_weekend",
)

CYCLICAL_ENCODINGS = """
    sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
    sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
    sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos"""


def squared_distance(
    left_alias: str, right_alias: str, features: tuple[str, ...]
) -> str:
    return " + ".join(
        f"({left_alias}.{feature}::DOUBLE - {right_alias}.{feature}::DOUBLE) ** 2"
        for feature in features
    )


def nearest_temporal_cluster_sql(relation: str, key: str = "id") -> str:
    return f"""(
        SELECT p.*, c.cluster_id, {squared_distance("p", "c", TIME_FEATURE_COLUMNS)} AS squared_distance
        FROM (SELECT *, {CYCLICAL_ENCODINGS} FROM {relation}) p, time_centroids c
        QUALIFY row_number() OVER (PARTITION BY p.{key} ORDER BY squared_distance, c.cluster_id) = 1)"""


def build_cluster_quality_ctes(features: tuple[str, ...]) -> str:
    """Build cluster quality CTEs ending in `indices`. Requires a `labelled` CTE with `model_version` and `cluster_id`."""
    means_sql = ", ".join(
        f"avg({feature}::DOUBLE) AS {feature}" for feature in features
    )
    return f"""
    means AS (SELECT model_version, cluster_id, count(*) AS size, {means_sql} FROM labelled GROUP BY 1, 2),
    middle AS (SELECT model_version, {means_sql} FROM labelled GROUP BY 1),
    shapes AS (
        SELECT m.*, avg(sqrt({squared_distance("p", "m", features)})) AS scatter,
               sum({squared_distance("p", "m", features)}) AS squares, sum(p.squared_distance) AS inertia
        FROM labelled p JOIN means m USING (model_version, cluster_id) GROUP BY ALL),
    worst AS (
        SELECT model_version, a.cluster_id,
               max((a.scatter + b.scatter) / sqrt({squared_distance("a", "b", features)})) AS ratio
        FROM shapes a JOIN shapes b USING (model_version) WHERE a.cluster_id <> b.cluster_id GROUP BY ALL),
    indices AS (
        SELECT model_version, sum(size)::BIGINT AS n_points, count(*)::INT AS n_clusters,
               sum(inertia) AS inertia, avg(ratio) AS davies_bouldin,
               CASE WHEN count(*) > 1 AND sum(squares) > 0
                    THEN sum(size * ({squared_distance("s", "o", features)})) / (count(*) - 1)
                         / (sum(squares) / (sum(size) - count(*))) END AS calinski_harabasz
        FROM shapes s JOIN middle o USING (model_version) LEFT JOIN worst USING (model_version, cluster_id)
        GROUP BY model_version)"""


INCIDENTS_WITH_SEVERITY = f"""(
    SELECT i.* REPLACE ({parse_flag_sql("arrest")} AS arrest, {parse_flag_sql("domestic")} AS domestic),
           coalesce(s.severity, 2) AS severity
    FROM incidents i LEFT JOIN severity_scores s USING (primary_type))"""
DATED_INCIDENTS = filter_valid_dates_sql(INCIDENTS_WITH_SEVERITY)
CITY_INCIDENTS = f"(SELECT * FROM {INCIDENTS_WITH_SEVERITY} WHERE {IN_CITY})"
VALID_INCIDENTS = filter_valid_dates_sql(CITY_INCIDENTS)
DISTINCT_MESSAGES = "(SELECT DISTINCT * FROM incident_feed)"
