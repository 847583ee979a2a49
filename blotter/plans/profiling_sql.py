"""DuckDB reference queries for the profiling jobs."""

from blotter.plans.inputs_sql import IN_CITY, number, portal_timestamp_sql, trim_sql

DIAGNOSE_RAW_COLUMNS = """
WITH described AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS position, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE incidents)),
cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM incidents) UNPIVOT (value FOR name IN (*)))
SELECT column_name, position, (SELECT count(*) FROM incidents) - count(value) AS n_null,
       100.0 - 100.0 * count(value) / (SELECT count(*) FROM incidents) AS null_pct,
       count(DISTINCT value) AS n_distinct,
       min(try_cast(value AS DOUBLE)) FILTER (NOT is_text) AS min_number,
       max(try_cast(value AS DOUBLE)) FILTER (NOT is_text) AS max_number,
       min(value) FILTER (is_text) AS min_text, max(value) FILTER (is_text) AS max_text
FROM described LEFT JOIN cells ON name = column_name AND (is_text OR value <> 'nan')
GROUP BY column_name, position"""

RAW_VALUE_COUNTS = """
SELECT column_name, value, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share_pct,
       row_number() OVER (PARTITION BY column_name ORDER BY value)::INT AS position
FROM incidents UNPIVOT (value FOR column_name IN (arrest, domestic, primary_type))
GROUP BY column_name, value"""

QUALITY_EXPECTATIONS = f"""
WITH records AS (
    SELECT *, {portal_timestamp_sql("date")} AS ts,
           {number("latitude")} IS NOT NULL AND {number("longitude")} IS NOT NULL AS is_placed
    FROM incidents),
broken AS (
    SELECT beat IS NULL AS beat_filled, district IS NULL AS district_filled, ward IS NULL AS ward_filled,
           community_area IS NULL AS community_area_filled, primary_type IS NULL AS primary_type_filled,
           location_description IS NULL AS location_description_filled,
           NOT is_placed AS coordinates_filled, is_placed AND NOT {IN_CITY} AS coordinates_in_box,
           ts IS NULL AS date_valid, ts IS NOT NULL AND year(ts) IS DISTINCT FROM year AS year_matches,
           coalesce(lower({trim_sql("arrest")}), '') NOT IN ('true', 'false', '1', '0') AS arrest_boolean,
           coalesce(lower({trim_sql("domestic")}), '') NOT IN ('true', 'false', '1', '0') AS domestic_boolean,
           row_number() OVER (PARTITION BY case_number) > 1 AS case_unique
    FROM records)
SELECT expectation, count(*) FILTER (is_broken) AS n_failed, count(*) AS n_rows, n_failed = 0 AS passed
FROM broken UNPIVOT (is_broken FOR expectation IN (*)) GROUP BY expectation"""

PARSE_MIXED_DATES = rf"""
WITH texts AS (SELECT id, {trim_sql("date")} AS text FROM incidents),
shaped AS (
    SELECT *, CASE WHEN regexp_matches(text, '^0000|/0000') THEN NULL
                   WHEN {portal_timestamp_sql("text")} IS NOT NULL THEN 'portal'
                   WHEN regexp_full_match(text, '\d\d/\d\d/\d{{4}} ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?') THEN 'us_24h'
                   WHEN regexp_full_match(text, '\d\d/\d\d/\d{{4}}') THEN 'us_day'
                   WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'iso'
                   WHEN regexp_full_match(text, '\d{{4}}-\d\d-\d\d') THEN 'iso_day' END AS shape
    FROM texts)
SELECT id,
       CASE WHEN shape IS NOT NULL THEN try_strptime(upper(text), [
           '%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y',
           '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END AS ts,
       if(ts IS NULL, 'unparsed', shape) AS form
FROM shaped"""
