"""DuckDB reference queries for the reports."""

from blotter.plans.inputs_sql import DATED_INCIDENTS, INCIDENTS_WITH_SEVERITY, mode_sql

_SEVERITY_BANDS_CTE = """bands(band, low, high) AS (
    VALUES ('Low (1-3)', 1, 3), ('Medium (4-6)', 4, 6), ('High (7-10)', 7, 10))"""


def _pct(condition: str) -> str:
    return f"100e0 * count(*) FILTER ({condition}) / nullif(count(*), 0)"


def _rank_by_rate_sql(key: str, measure: str, min_incidents: int, limit: int) -> str:
    return f"""(
        SELECT *, rate_pct >= overall_pct AS above_average FROM (
            SELECT {key}, row_number() OVER (ORDER BY {_pct(measure)} DESC, {key})::INT AS place, count(*) AS n,
                   {_pct(measure)} AS rate_pct, (SELECT {_pct(measure)} FROM {INCIDENTS_WITH_SEVERITY}) AS overall_pct
            FROM {INCIDENTS_WITH_SEVERITY} WHERE {key} IS NOT NULL GROUP BY {key} HAVING n >= {min_incidents})
        WHERE place <= {limit})"""


def _top_values_sql(column: str, limit: int) -> str:
    return f"""
        SELECT '{column}' AS dimension, row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS place,
               {column}::VARCHAR AS value, count(*) AS n
        FROM incidents WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY place <= {limit}"""


DASHBOARD_KPIS = f"""
SELECT count(*) AS n_records, min(ts)::DATE AS date_min, max(ts)::DATE AS date_max,
       count(DISTINCT primary_type) AS crime_types, {_pct("arrest")} AS arrest_pct,
       {_pct("domestic")} AS domestic_pct, {_pct("is_weekend")} AS weekend_pct,
       {mode_sql("hour")} AS peak_hour, {mode_sql("season")} AS peak_season
FROM {DATED_INCIDENTS}"""

EXPLORATION_REPORT = f"""
WITH used AS (
    SELECT arrest, domestic, primary_type, location_description, district::VARCHAR AS district,
           event_year::VARCHAR AS year, month::VARCHAR AS month, day_of_week::VARCHAR AS day_of_week,
           hour::VARCHAR AS hour, season, if(is_weekend, 'Weekend', 'Weekday') AS day_type,
           severity::VARCHAR AS severity
    FROM {DATED_INCIDENTS})
SELECT dimension, value, count(*) AS n, 100e0 * count(*) / (SELECT count(*) FROM used) AS share_pct,
       {_pct("arrest")} AS arrest_pct, {_pct("domestic")} AS domestic_pct,
       arrest_pct >= (SELECT {_pct("arrest")} FROM used) AS high_arrest
FROM used UNPIVOT (value FOR dimension IN (* EXCLUDE (arrest, domestic))) GROUP BY dimension, value"""

TOP_CATEGORIES = " UNION ALL ".join(
    [
        _top_values_sql("primary_type", 15),
        _top_values_sql("location_description", 15),
        _top_values_sql("district", 20),
    ]
)

TYPE_SHARE_TOP_TEN = f"""
WITH leaders AS ({_top_values_sql("primary_type", 10)}),
slices AS (
    SELECT place AS slice, value AS label, n FROM leaders
    UNION ALL
    SELECT 11, 'Others', count(primary_type) FROM incidents WHERE primary_type NOT IN (SELECT value FROM leaders))
SELECT *, 100e0 * n / nullif(sum(n) OVER (), 0) AS share_pct FROM slices"""

WEEKDAY_HOUR_HEATMAP = f"""
SELECT day_of_week::INT AS day_of_week,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_of_week + 1] AS day_name,
       {", ".join(f"count(*) FILTER (hour = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM range(7) days(day_of_week) LEFT JOIN {DATED_INCIDENTS} USING (day_of_week) GROUP BY day_of_week"""

MONTHLY_PROFILE = f"""
SELECT month, strftime(min(ts), '%b') AS month_name, count(DISTINCT event_year)::INT AS n_years,
       count(*) / n_years AS avg_count, row_number() OVER (ORDER BY avg_count DESC, month) = 1 AS is_peak
FROM {DATED_INCIDENTS} GROUP BY month"""

DISTRICT_ARREST_RANKING = f"""
SELECT * RENAME (rate_pct AS arrest_pct) FROM {_rank_by_rate_sql("district", "arrest", 100, 20)}"""

TYPE_RATE_RANKINGS = f"""
SELECT 'arrest' AS measure, * FROM {_rank_by_rate_sql("primary_type", "arrest", 50, 20)}
UNION ALL
SELECT 'domestic', * FROM {_rank_by_rate_sql("primary_type", "domestic", 50, 12)}"""

SEVERITY_BAND_REPORT = f"""
WITH {_SEVERITY_BANDS_CTE}
SELECT band, count(id) AS n, 100e0 * count(id) / (SELECT nullif(count(*), 0) FROM incidents) AS share_pct,
       {_pct("arrest")} AS arrest_pct, (SELECT {_pct("arrest")} FROM {INCIDENTS_WITH_SEVERITY}) AS overall_arrest_pct
FROM bands LEFT JOIN {INCIDENTS_WITH_SEVERITY} ON severity BETWEEN low AND high GROUP BY band"""

HOUR_DENSITY_BY_SEVERITY = f"""
WITH {_SEVERITY_BANDS_CTE},
hours AS (SELECT band, hour FROM bands JOIN {DATED_INCIDENTS} ON severity BETWEEN low AND high),
widths AS (
    SELECT band, stddev_samp(hour) * count(*) ** -0.2 AS width FROM hours
    GROUP BY band HAVING count(*) >= 10 AND count(DISTINCT hour) > 1)
SELECT band, grid_index::INT AS grid_index, x,
       avg(exp(-0.5 * ((x - hour) / width) ** 2) / (width * sqrt(2 * pi()))) AS density
FROM hours JOIN widths USING (band), (SELECT range AS grid_index, 23 * range / 499 AS x FROM range(500))
GROUP BY ALL"""
