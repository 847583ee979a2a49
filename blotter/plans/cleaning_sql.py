"""DuckDB reference queries for the cleaning jobs."""

from blotter.plans.inputs_sql import (
    IN_CITY,
    mode_sql,
    filter_valid_dates_sql,
    parse_flag_sql,
    number,
    portal_timestamp_sql,
)

_NEWEST_FIRST = f"ORDER BY {portal_timestamp_sql('date')} DESC NULLS LAST, id"


def _impute_coordinates_sql(relation: str) -> str:
    return f"""(
        WITH given AS (
            SELECT * REPLACE ({number("latitude")} AS latitude, {number("longitude")} AS longitude) FROM {relation}),
        beats AS (
            SELECT beat, median(latitude) AS lat, median(longitude) AS lon
            FROM given WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY beat),
        by_beat AS (
            SELECT given.* REPLACE (coalesce(latitude, lat) AS latitude, coalesce(longitude, lon) AS longitude),
                   if(latitude IS NOT NULL, 'given', if(lat IS NOT NULL, 'beat', 'overall')) AS lat_source,
                   if(longitude IS NOT NULL, 'given', if(lon IS NOT NULL, 'beat', 'overall')) AS lon_source
            FROM given LEFT JOIN beats USING (beat))
        SELECT * REPLACE (coalesce(latitude, (SELECT median(latitude) FROM by_beat)) AS latitude,
                          coalesce(longitude, (SELECT median(longitude) FROM by_beat)) AS longitude)
        FROM by_beat)"""


def _impute_admin_areas_sql(relation: str) -> str:
    area_columns = ("district", "ward", "community_area")
    return f"""(
        WITH unfilled AS (SELECT * FROM {relation}),
        with_beat AS (
            SELECT * REPLACE (coalesce(beat, (SELECT {mode_sql("beat")} FROM unfilled)) AS beat) FROM unfilled),
        usual AS (
            SELECT beat, {", ".join(f"{mode_sql(c)} AS {c}" for c in area_columns)} FROM with_beat GROUP BY beat),
        from_beat AS (
            SELECT w.* REPLACE ({", ".join(f"coalesce(w.{c}, usual.{c}) AS {c}" for c in area_columns)})
            FROM with_beat w LEFT JOIN usual USING (beat))
        SELECT * REPLACE ({", ".join(f"coalesce({c}, (SELECT {mode_sql(c)} FROM from_beat)) AS {c}" for c in area_columns)})
        FROM from_beat)"""


def _cleaning_ctes(relation: str) -> str:
    """Build the cleaning CTEs, including `cases`, `dated_cases` and `cleaned`."""
    return f"""
    cases AS (SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY case_number {_NEWEST_FIRST}) = 1),
    dated_cases AS {filter_valid_dates_sql(_impute_coordinates_sql("cases"))},
    named AS (
        SELECT * REPLACE (coalesce(primary_type, 'UNKNOWN') AS primary_type,
                          coalesce(location_description, 'UNKNOWN') AS location_description,
                          {parse_flag_sql("arrest")} AS arrest, {parse_flag_sql("domestic")} AS domestic)
        FROM {_impute_admin_areas_sql("dated_cases")}),
    coded AS (
        SELECT *, (dense_rank() OVER (ORDER BY primary_type) - 1)::INT AS primary_type_code,
               (dense_rank() OVER (ORDER BY location_description) - 1)::INT AS location_desc_code
        FROM named),
    cleaned AS (SELECT * FROM coded WHERE {IN_CITY})"""


def _count_null_cells_sql(relation: str) -> str:
    return f"""(
        SELECT count(*) FILTER (is_empty)
        FROM (SELECT COLUMNS(*) IS NULL FROM (
            SELECT * REPLACE ({number("latitude")} AS latitude, {number("longitude")} AS longitude) FROM {relation}))
        UNPIVOT (is_empty FOR name IN (*)))"""


CLEAN_INCIDENTS = f"""
WITH {_cleaning_ctes("incidents")}
SELECT id, case_number, ts, primary_type, location_description, arrest, domestic, beat, district, ward,
       community_area, latitude::FLOAT AS latitude, longitude::FLOAT AS longitude, hour, day_of_week, month,
       event_year, season, is_weekend, primary_type_code, location_desc_code
FROM cleaned"""

ACQUIRE_TRAINING_SET = f"""
WITH selection AS (SELECT * FROM incidents {_NEWEST_FIRST} LIMIT 500000), {_cleaning_ctes("selection")}
SELECT (SELECT count(*) FROM incidents) AS n_raw, (SELECT count(*) FROM selection) AS n_selected,
       count(*) AS n_records, min(ts)::DATE AS date_min, max(ts)::DATE AS date_max,
       count(DISTINCT primary_type) AS crime_types, (SELECT count(*) >= 10000 FROM incidents) AS enough_rows
FROM cleaned"""

CLEANING_REPORT = f"""
WITH {_cleaning_ctes("incidents")},
sizes AS (
    SELECT (SELECT count(*) FROM incidents) AS n_raw, (SELECT count(*) FROM cases) AS n_cases,
           (SELECT count(*) FROM dated_cases) AS n_dated, (SELECT count(*) FROM cleaned) AS n_clean)
SELECT n_raw AS rows_raw, n_raw - n_cases AS duplicates_removed, n_cases - n_dated AS bad_dates_removed,
       n_dated - n_clean AS out_of_box_removed, n_clean AS rows_clean,
       {_count_null_cells_sql("incidents")} AS nulls_before, {_count_null_cells_sql("cleaned")} AS nulls_after
FROM sizes"""

RECENT_INCIDENTS = f"""
SELECT id, row_number() OVER ({_NEWEST_FIRST}) AS recency_rank, {portal_timestamp_sql("date")} AS ts,
       case_number, primary_type
FROM incidents QUALIFY recency_rank <= 50000"""

DEDUPE_CASES = f"""
SELECT id, case_number, {portal_timestamp_sql("date")} AS ts, primary_type,
       count(*) OVER (PARTITION BY case_number) AS n_records
FROM incidents QUALIFY row_number() OVER (PARTITION BY case_number {_NEWEST_FIRST}) = 1"""

IMPUTE_COORDINATES = f"SELECT id, latitude, longitude, lat_source, lon_source FROM {_impute_coordinates_sql('incidents')}"

IMPUTE_ADMIN_AREAS = f"""
SELECT id, f.beat, f.district, f.ward, f.community_area,
       (list_count([f.beat, f.district, f.ward, f.community_area])
        - list_count([i.beat, i.district, i.ward, i.community_area]))::INT AS n_filled
FROM {_impute_admin_areas_sql("incidents")} f JOIN incidents i USING (id)"""

CATEGORY_CODES = """
SELECT column_name, coalesce(text, 'UNKNOWN') AS value,
       (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INT AS code, count(*) AS n
FROM incidents UNPIVOT INCLUDE NULLS (text FOR column_name IN (primary_type, location_description))
GROUP BY column_name, value"""
