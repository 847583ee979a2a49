"""Request validation and scoring against the released models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.dates import cyclical_features, is_weekend
from blotter.functions.formats import parse_json_object
from blotter.functions.literals import map_lookup
from blotter.functions.text import decimal_number
from blotter.operators.centres import Centres, with_nearest_centre
from blotter.operators.staging import stage, with_column_evaluated_once
from blotter.plans.inputs import load_geo_model, load_temporal_model
from blotter.plans.releases import PROFILE_FIELDS, Releases
from blotter.plans.time_patterns import (
    DAY_PARTS,
    SLOT_COLUMNS,
    TEMPORAL_MODEL_PATH,
    name_temporal_clusters,
)
from blotter.session import run_concurrently
from blotter.settings import LATITUDE_RANGE, LONGITUDE_RANGE, SERVED_VERSION
from blotter.sources.tables import read_table
from blotter.sources.workspace import Workspace

ENDPOINT_FIELDS = {
    "geographic": ("lat", "lon"),
    "temporal": (*SLOT_COLUMNS, "is_weekend"),
}
DECIMAL_RANGES = {"lat": LATITUDE_RANGE, "lon": LONGITUDE_RANGE}
INTEGER_RANGES = {"hour": (0, 23), "day_of_week": (0, 6), "month": (1, 12)}
REQUEST_FIELDS = (*DECIMAL_RANGES, *INTEGER_RANGES, "is_weekend")

# Defaults the service returns for null fields in a cluster's profile.
PROFILE_DEFAULTS = {"risk_level": "MEDIUM", "dominant_crime": "THEFT"}

# The served temporal model's cluster IDs are ordered by time of day.
TEMPORAL_CLUSTER_LABELS = dict(enumerate(DAY_PARTS))


def parse_and_validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's typed fields and rejection `reason`, if any. Only rejected requests retain their body.

    Supports both batch and streaming DataFrames.
    """
    parsed = with_column_evaluated_once(
        requests, "given", parse_json_object(F.col("body"), REQUEST_FIELDS)
    )
    numeric_df = parsed.withColumns(
        {
            name: decimal_number(F.col("given")[name])
            for name in DECIMAL_RANGES | INTEGER_RANGES
        }
    )

    def parse_field(name: str) -> Column:
        if name == "is_weekend":
            return map_lookup(F.col("given")[name], {"true": True, "false": False})
        value = F.col(name)
        if name in DECIMAL_RANGES:
            return F.when(value.between(*DECIMAL_RANGES[name]), value)
        return F.when(
            value.between(*INTEGER_RANGES[name]) & (value % 1 == 0),
            value.try_cast("int"),
        )

    def is_invalid(name: str) -> Column:
        return (
            F.isnull(name) & F.col("given")[name].isNotNull()
            if name == "is_weekend"
            else F.isnull(name)
        )

    is_applicable = {
        name: F.col("endpoint") == endpoint
        for endpoint, names in ENDPOINT_FIELDS.items()
        for name in names
    }
    typed_df = numeric_df.withColumns(
        {
            name: F.when(is_applicable[name], parse_field(name))
            for name in REQUEST_FIELDS
        }
    )
    invalid_fields = F.concat_ws(
        ",",
        *[
            F.when(is_applicable[name] & is_invalid(name), name)
            for name in REQUEST_FIELDS
        ],
    )
    reason = (
        F.when(~F.col("endpoint").isin(*ENDPOINT_FIELDS), "unknown_endpoint")
        .when(F.isnull("given"), "bad_body")
        .otherwise(F.nullif(invalid_fields, F.lit("")))
    )
    validated = typed_df.withColumn("reason", reason).drop("given")
    return validated.withColumn("body", F.when(F.isnotnull("reason"), F.col("body")))


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").select(
        "request_id", "received_at", "endpoint", "body", "reason"
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NULL").drop("body", "reason")


def with_coordinates(requests: DataFrame) -> DataFrame:
    return requests.withColumns({"latitude": F.col("lat"), "longitude": F.col("lon")})


def with_risk_profile(clustered: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join the risk profiles on `model_version` and `cluster_id`, and add a `status` column."""
    filled_profiles = profiles.fillna(PROFILE_DEFAULTS).withColumn(
        "status", F.lit("ok")
    )
    unmatched_status = F.when(F.isnull("model_version"), "no_model").otherwise(
        "no_profile"
    )
    joined = clustered.join(filled_profiles, ["model_version", "cluster_id"], "left")
    return joined.withColumn("status", F.coalesce("status", unmatched_status))


def validate_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each request to the accepted or quarantine table, and return its outcome and any rejection reason."""
    workspace = Workspace.open(spark, out_dir)
    validated = _validate_and_deduplicate(read_table(spark, data_dir, "api_requests"))
    accepted_df, rejected_df = run_concurrently(
        spark,
        lambda: workspace.write_table("requests/accepted", accepted(validated)),
        lambda: workspace.write_table(
            "requests/quarantine", get_rejected_requests(validated)
        ),
    )
    results = accepted_df.unionByName(rejected_df, allowMissingColumns=True)
    return results.select(
        "request_id", "endpoint", F.isnull("reason").alias("accepted"), "reason"
    )


def score_geo_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Assign each valid geographic request to its nearest cluster and add that cluster's risk profile.

    Uses the latest model published to `models_dir` if given, otherwise the served model.
    """
    if models_dir:
        published = Releases.newest_published(Workspace.open(spark, models_dir))
        (version,) = published.centres
        centres = published.centres[version]
        profiles = published.profiles
    else:
        version = SERVED_VERSION
        centres = load_geo_model(spark, data_dir)
        profiles = read_table(spark, data_dir, "served_profiles")
    validated = _validate_and_deduplicate(
        read_table(spark, data_dir, "api_requests").filter("endpoint = 'geographic'")
    )
    clustered = with_nearest_centre(with_coordinates(accepted(validated)), centres)
    scored = with_risk_profile(
        clustered.withColumn("model_version", F.lit(version)), profiles
    ).select(
        "request_id",
        "lat",
        "lon",
        "cluster_id",
        F.concat(F.lit("District Cluster "), "cluster_id").alias("cluster_label"),
        "status",
        *PROFILE_FIELDS,
        F.lit("kmeans_geo").alias("model_name"),
        "model_version",
    )
    return _save_scores(Workspace.open(spark, out_dir), "geographic", scored, validated)


def score_temporal_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Assign each valid temporal request to its nearest cluster and label it with that activity pattern.

    Uses the model published to `models_dir` if given, otherwise the served model.
    """
    if models_dir:
        model = Workspace.open(spark, models_dir).read_document(TEMPORAL_MODEL_PATH)
        version = model["version"]
        centres = Centres.from_document(model["centres"])
        labels = name_temporal_clusters(centres)
    else:
        version = SERVED_VERSION
        centres = load_temporal_model(spark, data_dir)
        labels = TEMPORAL_CLUSTER_LABELS
    validated = _validate_and_deduplicate(
        read_table(spark, data_dir, "api_requests").filter("endpoint = 'temporal'")
    )
    weekend = F.coalesce("is_weekend", is_weekend(F.col("day_of_week")))
    clustered = with_nearest_centre(
        accepted(validated).withColumns({**cyclical_features(), "is_weekend": weekend}),
        centres,
    )
    label = F.coalesce(
        map_lookup(F.col("cluster_id"), labels),
        F.concat(F.lit("Cluster "), "cluster_id"),
    )
    scored = clustered.select(
        "request_id",
        *ENDPOINT_FIELDS["temporal"],
        "cluster_id",
        label.alias("cluster_label"),
        F.lit("kmeans_temporal").alias("model_name"),
        F.lit(version).alias("model_version"),
    )
    return _save_scores(Workspace.open(spark, out_dir), "temporal", scored, validated)


def _validate_and_deduplicate(requests: DataFrame) -> DataFrame:
    """Parse and validate each body once before deduplicating, so only rejected requests' bodies are shuffled."""
    return stage(parse_and_validate_requests(requests).distinct())


def _save_scores(
    workspace: Workspace, endpoint: str, scored: DataFrame, validated: DataFrame
) -> DataFrame:
    saved, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.write_table(f"scoring/{endpoint}", scored),
        lambda: workspace.write_table(
            f"scoring/{endpoint}_quarantine", get_rejected_requests(validated)
        ),
    )
    return saved
