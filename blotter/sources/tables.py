"""Schemas and batch and streaming readers for the input tables."""

import logging
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.errors import InputError
from blotter.session import configure_session
from blotter.sources.files import glob_escaped

logger = logging.getLogger(__name__)

# The 22 columns of the data portal's incident records, in the portal's order.
INCIDENT_TYPES = {
    "id": "bigint",
    "case_number": "string",
    "date": "string",
    "block": "string",
    "iucr": "string",
    "primary_type": "string",
    "description": "string",
    "location_description": "string",
    "arrest": "string",
    "domestic": "string",
    "beat": "bigint",
    "district": "bigint",
    "ward": "bigint",
    "community_area": "bigint",
    "fbi_code": "string",
    "x_coordinate": "bigint",
    "y_coordinate": "bigint",
    "year": "bigint",
    "updated_on": "string",
    "latitude": "double",
    "longitude": "double",
    "location": "string",
}
INCIDENT_COLUMNS = tuple(INCIDENT_TYPES)
INCIDENT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in INCIDENT_TYPES.items()
)

# Output and intermediate columns added by the cleaning, feature and training jobs.
RESERVED_COLUMNS = """
    ts hour day_of_week month event_year season is_weekend primary_type_code location_desc_code
    severity hour_sin hour_cos day_sin day_cos month_sin month_cos lat_norm lon_norm line_id file_id extras
    latitude_fill longitude_fill district_fill ward_fill community_area_fill repeated_case place
    candidates cluster_id squared_distance
""".split()

SCHEMAS = {
    "incidents": INCIDENT_SCHEMA,
    "incident_feed": f"message_id bigint, received_at timestamp, {INCIDENT_SCHEMA}",
    "export_files": "file_id bigint, folder string, file_name string, header string",
    "export_lines": "line_id bigint, file_id bigint, line binary",
    "severity_scores": "primary_type string, severity int",
    "geo_centroids": (
        "model_version string, cluster_id bigint, live_from timestamp, latitude double, longitude double"
    ),
    "time_centroids": (
        "cluster_id bigint, hour_sin double, hour_cos double, day_sin double, day_cos double, "
        "month_sin double, month_cos double, is_weekend double"
    ),
    "served_profiles": (
        "model_version string, cluster_id bigint, risk_level string, dominant_crime string, "
        "avg_severity_score double, arrest_rate double"
    ),
    "api_requests": "request_id bigint, received_at timestamp, endpoint string, body string",
    "serving_events": (
        "event_id bigint, served_at timestamp, instance string, endpoint string, status int, "
        "cluster_id bigint, latency_s double, model_name string, model_version string"
    ),
    "drift_counters": "instance string, feature string, scraped_at timestamp, total bigint",
    "drift_snapshot": "id bigint, latitude double, longitude double, hour int, arrest boolean, primary_type string",
    "experiment_runs": (
        "run_id string, experiment string, run_name string, status string, start_time timestamp, "
        "metrics array<struct<name: string, value: double>>, "
        "params array<struct<name: string, value: string>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<data_dir>/<name>.parquet` with its declared schema. Missing columns are null."""
    configure_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_whole_incidents(
    spark: SparkSession, data_dir: str, required: Iterable[str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Read all incident columns and check that the `required` ones exist, for jobs with downstream consumers.

    Extra columns from any file are logged, renamed by `normalize_extra_column_names` and placed after the declared ones.
    """
    configure_session(spark)
    path = f"{data_dir}/incidents.parquet"
    inferred_df = spark.read.option("mergeSchema", "true").parquet(path)
    require_columns(inferred_df, required)
    extra_fields = [
        field
        for field in inferred_df.schema
        if field.name.lower() not in INCIDENT_TYPES
    ]
    if extra_fields:
        logger.warning(
            "%s has further columns, which are kept: %s",
            path,
            ", ".join(field.name for field in extra_fields),
        )
    incidents = spark.read.schema(
        StructType([*StructType.fromDDL(INCIDENT_SCHEMA), *extra_fields])
    ).parquet(path)
    return incidents.toDF(
        *INCIDENT_COLUMNS,
        *normalize_extra_column_names([field.name for field in extra_fields]),
    )


def normalize_extra_column_names(names: Iterable[str]) -> list[str]:
    """Lowercase and sanitize extra column names, prefixing reserved or duplicate names with `extra_`."""
    normalized = []
    for name in names:
        name = re.sub(r"\W", "_", name.lower())
        while name in (*INCIDENT_COLUMNS, *RESERVED_COLUMNS, *normalized):
            name = f"extra_{name}"
        normalized.append(name)
    return normalized


def stream_table(
    spark: SparkSession, data_dir: str, name: str, options: Mapping[str, str]
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    configure_session(spark)
    escaped_dir = glob_escaped(str(data_dir))
    # The file stream source only accepts a single file through a glob pattern, so wrap the name in braces.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**options)
        .parquet(f"{escaped_dir}/{{{name}.parquet}}")
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise `InputError` if `df` is missing any of `columns` (case-insensitive). Extra columns are allowed."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name.lower() not in present]
    if missing:
        raise InputError(f"Missing columns: {', '.join(missing)}")
