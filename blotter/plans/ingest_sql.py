"""DuckDB reference queries for the ingest jobs."""

from blotter.plans.inputs_sql import portal_timestamp_sql, trim_sql

_COLUMNS = (
    "id case_number date block iucr primary_type description location_description arrest domestic beat district "
    "ward community_area fbi_code x_coordinate y_coordinate year updated_on latitude longitude location"
).split()
_INTEGER_COLUMNS = (
    "id",
    "beat",
    "district",
    "ward",
    "community_area",
    "x_coordinate",
    "y_coordinate",
    "year",
)
_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

_FILE_CTES = f"""
    figures AS (
        SELECT file_id, count(*) FILTER (octet_length(line) > 0) AS n_lines,
               bool_or(try(decode(line)) IS NULL) AS is_latin_1
        FROM export_lines GROUP BY file_id),
    files AS (
        SELECT f.*, coalesce(n_lines, 0) AS n_lines, coalesce(is_latin_1, false) AS is_latin_1,
               coalesce([replace(lower({trim_sql("h")}), ' ', '_') FOR h IN string_split(header, ',')], []) AS names
        FROM export_files f LEFT JOIN figures USING (file_id)),
    texts AS (
        SELECT line_id, file_id, file_name, names,
               CASE WHEN is_latin_1
                    THEN array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(line), '..')], '')
                    ELSE try(decode(line)) END AS text
        FROM export_lines JOIN files USING (file_id) WHERE header IS NOT NULL AND octet_length(line) > 0),
    lines AS (
        SELECT *, CASE WHEN regexp_full_match(text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*')
                       THEN [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                             FOR f IN regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
        FROM texts)"""


def _cast_column_sql(name: str) -> str:
    field_expr = f"fields[list_position(names, '{name}')]"
    if name in _INTEGER_COLUMNS:
        return rf"CASE WHEN regexp_full_match({field_expr}, '\s*[+-]?\d+\s*') THEN try_cast({field_expr} AS BIGINT) END"
    if name in ("latitude", "longitude"):
        return rf"CASE WHEN regexp_full_match({field_expr}, '[\s\d.eE+-]+') THEN try_cast({field_expr} AS DOUBLE) END"
    return portal_timestamp_sql(field_expr) if name == "date" else field_expr


AUDIT_EXPORT_FILES = f"""
WITH {_FILE_CTES}
SELECT file_id,
       CASE WHEN NOT contains(lower(file_name), '.csv') THEN 'wrong_type' WHEN header IS NULL THEN 'empty_file'
            WHEN n_lines = 0 THEN 'no_rows' WHEN NOT list_has_all(names, {_COLUMNS}) THEN 'missing_columns'
            ELSE 'ok' END AS verdict,
       if(is_latin_1, 'latin-1', 'utf-8') AS encoding, n_lines, n_lines >= 10000 AS enough_rows,
       array_to_string(list_sort([c FOR c IN {_COLUMNS} IF c NOT IN names]), ',') AS missing_columns,
       array_to_string(list_sort(list_distinct([c FOR c IN names IF c NOT IN {_COLUMNS}])), ',') AS extra_columns
FROM files"""

QUARANTINE_EXPORT_LINES = f"""
WITH {_FILE_CTES}
SELECT line_id, file_id, if(fields IS NULL, 'broken_quoting', 'too_many_fields') AS reason,
       len(fields)::INT AS n_fields, len(names)::INT AS n_expected
FROM lines WHERE fields IS NULL OR len(fields) > len(names)"""

INGEST_EXPORTS = f"""
WITH {_FILE_CTES}
SELECT file_id, {", ".join(f"{_cast_column_sql(name)} AS {name}" for name in _COLUMNS)}
FROM lines
WHERE contains(lower(file_name), '.csv') AND list_has_all(names, {_COLUMNS}) AND len(fields) <= len(names)"""

PICK_EXPORT_SOURCE = f"""
WITH {_FILE_CTES},
sources AS (
    SELECT folder, count(*) OVER (PARTITION BY folder) AS n_candidates, file_id, file_name, n_lines
    FROM files
    WHERE starts_with(file_name, 'Crimes_') AND (file_name LIKE '%.csv' OR file_name LIKE '%.csv.gz')
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY file_name LIKE '%.csv', file_name, file_id) = 1)
SELECT folder, coalesce(n_candidates, 0)::INT AS n_candidates, file_id, file_name, n_lines,
       folder IS NOT DISTINCT FROM (SELECT min(folder) FROM sources) AS is_used
FROM (SELECT DISTINCT folder FROM files) LEFT JOIN sources USING (folder)"""

CSV_ROUNDTRIP = "SELECT * FROM incidents"
