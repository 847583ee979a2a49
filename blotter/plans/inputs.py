"""Shared readers and transformations for the input tables."""

from collections.abc import Collection

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import MissingArtifactError
from blotter.functions.dates import (
    TIME_FEATURES,
    calendar_fields,
    parse_mixed_timestamp,
    parse_portal_timestamp,
)
from blotter.functions.incident import in_city_bounds
from blotter.functions.text import parse_boolean, trim_whitespace
from blotter.operators.bounded import collect_bounded
from blotter.operators.centres import Centres
from blotter.operators.staging import with_column_evaluated_once
from blotter.settings import COORDINATES, DEFAULT_SEVERITY, SERVED_VERSION
from blotter.sources.tables import read_table

FLAGS = ("arrest", "domestic")

# Centroids are collected to the driver. At this limit they use about 50 MB.
MAX_CENTRES = 1_000_000


def with_timestamp(df: DataFrame) -> DataFrame:
    """Parse `date` into a `ts` timestamp column, which is null for invalid dates."""
    return with_column_evaluated_once(df, "ts", parse_portal_timestamp("date"))


def with_mixed_format_timestamp(df: DataFrame) -> DataFrame:
    """Trim and parse `date` in any supported format, adding the timestamp `ts` and the detected format `form`."""
    parsed_df = with_timestamp(df.withColumn("date", trim_whitespace(F.col("date"))))
    return parsed_df.select(
        *df.columns, F.inline(F.array(parse_mixed_timestamp("date", F.col("ts"))))
    )


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep records with a valid date, adding `ts` and its calendar fields."""
    return (
        with_timestamp(df).filter("ts IS NOT NULL").withColumns(calendar_fields("ts"))
    )


def with_boolean_flags(df: DataFrame) -> DataFrame:
    """Parse the `arrest` and `domestic` string columns as booleans."""
    return df.withColumns({name: parse_boolean(name) for name in FLAGS})


def with_severity(df: DataFrame, data_dir: str) -> DataFrame:
    """Add `severity` for each record's offence type. Spark auto-broadcasts the lookup table based on its file size."""
    scores_df = read_table(df.sparkSession, data_dir, "severity_scores")
    severity = F.coalesce("severity", F.lit(DEFAULT_SEVERITY)).alias("severity")
    return df.join(scores_df, "primary_type", "left").select(df["*"], severity)


def read_dated_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_dates(read_table(spark, data_dir, "incidents"))


def read_city_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incidents located within the city's bounding box."""
    return read_table(spark, data_dir, "incidents").filter(in_city_bounds())


def read_valid_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read incidents within the city bounds that have a valid date, with flags parsed as booleans."""
    return with_boolean_flags(filter_valid_dates(read_city_incidents(spark, data_dir)))


def read_feed_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the given columns of the live feed and deduplicate messages. Redeliveries are exact duplicates."""
    return (
        read_table(spark, data_dir, "incident_feed")
        .select("message_id", *columns)
        .distinct()
    )


def load_geo_models(
    spark: SparkSession, data_dir: str, versions: Collection[str] | None = None
) -> dict[str, Centres]:
    """Load the centroids for the given released `versions` of the geographic model (all versions by default)."""
    centroids_df = read_table(spark, data_dir, "geo_centroids").drop("live_from")
    if versions is not None:
        centroids_df = centroids_df.filter(F.col("model_version").isin(list(versions)))
    table = collect_bounded(centroids_df, MAX_CENTRES, "geographic centres")
    available_versions = sorted(table["model_version"].unique().to_pylist())
    return {
        version: Centres.from_table(
            table.filter(pc.field("model_version") == version), COORDINATES
        )
        for version in available_versions
    }


def load_geo_model(
    spark: SparkSession, data_dir: str, version: str = SERVED_VERSION
) -> Centres:
    models = load_geo_models(spark, data_dir, [version])
    if version not in models:
        raise MissingArtifactError(
            f"The geographic model {version} has no centres; train and release it first."
        )
    return models[version]


def load_temporal_model(spark: SparkSession, data_dir: str) -> Centres:
    table = collect_bounded(
        read_table(spark, data_dir, "time_centroids"), MAX_CENTRES, "temporal centres"
    )
    if not table.num_rows:
        raise MissingArtifactError(
            "The temporal model has no centres; train and release it first."
        )
    return Centres.from_table(table, TIME_FEATURES)
