"""DuckDB queries for the expected output of the feed jobs after all available data is processed."""

from blotter.plans.drift_sql import build_drift_test_ctes
from blotter.plans.inputs_sql import (
    IN_CITY,
    DISTINCT_MESSAGES,
    parse_flag_sql,
    number,
    portal_timestamp_sql,
)

STREAM_FEED_UPSERT = f"""
SELECT * EXCLUDE (message_id, received_at)
FROM (SELECT * FROM incidents UNION ALL BY NAME SELECT * FROM incident_feed)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY {portal_timestamp_sql("updated_on")} DESC NULLS LAST, received_at DESC NULLS LAST, message_id DESC) = 1"""

STREAM_CLEAN_FEED = f"""
WITH placed AS (SELECT * FROM incidents WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
beats AS (SELECT beat, median(latitude) AS lat, median(longitude) AS lon FROM placed GROUP BY beat),
first_reports AS (
    SELECT * FROM incident_feed f
    WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.case_number IS NOT DISTINCT FROM f.case_number)
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY received_at, message_id) = 1),
filled AS (
    SELECT message_id, id, case_number, {portal_timestamp_sql("date")} AS ts,
           coalesce({number("latitude")}, lat, (SELECT median(latitude) FROM placed)) AS latitude,
           coalesce({number("longitude")}, lon, (SELECT median(longitude) FROM placed)) AS longitude,
           coalesce(primary_type, 'UNKNOWN') AS primary_type, {parse_flag_sql("arrest")} AS arrest
    FROM first_reports LEFT JOIN beats USING (beat))
SELECT * FROM filled WHERE ts IS NOT NULL AND {IN_CITY}"""

STREAM_MONTHLY_DRIFT = f"""
WITH messages AS (SELECT *, date_trunc('month', received_at)::DATE AS part, true AS is_current FROM {DISTINCT_MESSAGES}),
sides AS (
    SELECT * FROM messages
    UNION ALL BY NAME
    SELECT *, false AS is_current FROM incidents, (SELECT DISTINCT part FROM messages)),
{build_drift_test_ctes("sides")}
SELECT part AS month_start, feature, n_ref, n_cur, statistic, p_value,
       CASE WHEN NOT drift_detected THEN 'none' WHEN feature = 'arrest_rate' OR p < 0.01 THEN 'retrain'
            ELSE 'monitor' END AS action
FROM tests"""
