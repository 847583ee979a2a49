"""Cluster assignments, risk profiles and quality metrics for the released geographic models."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.errors import SizeLimitExceededError
from blotter.functions.dates import hour_span_label
from blotter.functions.incident import risk_level
from blotter.functions.text import parse_boolean, coalesce_unknown
from blotter.operators import kmeans
from blotter.operators.bounded import (
    materialize_lookup,
    collect_bounded,
    create_local_dataframe,
)
from blotter.operators.centres import (
    Centres,
    nearest_cluster_ids,
    with_nearest_centre,
    with_nearest_centre_per_model,
)
from blotter.operators.cluster_quality import cluster_shapes
from blotter.operators.dbscan import NOISE
from blotter.operators.grid import Grid, fit_grid
from blotter.operators.groups import mode_from_counts, top_per_group
from blotter.operators.sampling import sample_rows
from blotter.operators.silhouette import mean_silhouettes, probe_silhouettes
from blotter.operators.staging import materialize_with_sums
from blotter.plans.inputs import (
    MAX_CENTRES,
    read_city_incidents,
    filter_valid_dates,
    load_geo_model,
    load_geo_models,
    with_boolean_flags,
    with_severity,
)
from blotter.settings import COORDINATES, SERVED_VERSION, SILHOUETTE_TARGET
from blotter.sources.tables import read_table
from blotter.sources.workspace import Workspace

# In degrees; divides the city bounding box into at most 53 by 53 cells.
GRID_CELL_SIZE = 2**-7

ALL_TYPES = "All Crime Types"
MIN_PLOTTED_ROWS, MAX_PLOTTED_ROWS = 20, 100_000


@dataclass(frozen=True)
class Places:
    """Incident `rows` and their deduplicated `positions`, each with a count (`weight`) and minimum ID (`first_id`).

    Addresses repeat, so deduplicating greatly reduces the row count and removes skew from high-volume addresses.
    """

    rows: DataFrame
    positions: DataFrame
    n_points: int
    n_positions: int

    @classmethod
    def of(cls, df: DataFrame) -> "Places":
        grouped = df.groupBy(
            *[F.col(name).cast("double").alias(name) for name in COORDINATES]
        )
        weighted_df = grouped.agg(
            F.count("*").alias("weight"), F.min("id").alias("first_id")
        )
        positions_df, counts = materialize_with_sums(
            weighted_df, F.col("weight"), F.lit(1)
        )
        return cls(df, positions_df, *counts)

    def grid(self, min_cells: int) -> tuple[Grid, pa.Table]:
        return fit_grid(self.positions, COORDINATES, GRID_CELL_SIZE, min_cells)


def build_cluster_ids(spark: SparkSession, models: Mapping[str, Centres]) -> DataFrame:
    """Return one (`model`, `cluster_id`) row per centroid."""
    rows = [
        (name, cluster_id)
        for name, centroids in models.items()
        for cluster_id in centroids.ids
    ]
    return create_local_dataframe(spark, rows, "model string, cluster_id bigint")


def risk_profiles(
    points_df: DataFrame, models: Mapping[str, Centres], data_dir: str
) -> pa.Table:
    """Compute size, mean severity, risk level, top offence and arrest rate per cluster, including empty clusters."""
    cluster_keys = ["model", "cluster_id"]
    labelled_df = with_nearest_centre_per_model(
        points_df.select(
            *COORDINATES, "primary_type", parse_boolean("arrest").alias("arrest")
        ),
        models,
    )
    type_counts_df = labelled_df.groupBy(*cluster_keys, "primary_type").agg(
        F.count("*").alias("n"), F.count_if("arrest").alias("arrests")
    )
    stats_df = (
        with_severity(type_counts_df, data_dir)
        .groupBy(*cluster_keys)
        .agg(
            F.sum("n").alias("crime_count"),
            (F.sum(F.col("n") * F.col("severity")) / F.sum("n")).alias("severity"),
            mode_from_counts("primary_type", "n").alias("dominant_crime"),
            (F.sum("arrests") / F.sum("n")).alias("arrest_rate"),
        )
    )
    stats_df = (
        build_cluster_ids(points_df.sparkSession, models)
        .join(stats_df, cluster_keys, "left")
        .fillna(0, ["crime_count", "severity"])
    )
    profiles_df = stats_df.select(
        F.col("model").alias("model_version"),
        "cluster_id",
        "crime_count",
        F.round("severity", 3).alias("avg_severity_score"),
        risk_level(F.col("severity")).alias("risk_level"),
        coalesce_unknown("dominant_crime").alias("dominant_crime"),
        F.round("arrest_rate", 3).alias("arrest_rate"),
    )
    return collect_bounded(profiles_df, MAX_CENTRES, "zones").sort_by(
        [("model_version", "ascending"), ("cluster_id", "ascending")]
    )


def index_profiles_by_cluster(profiles: pa.Table) -> dict[str, dict[int, dict]]:
    """Convert risk profiles to a nested dictionary keyed by model version, then cluster ID."""
    profiles_by_version = {}
    for profile in profiles.to_pylist():
        profiles_by_version.setdefault(profile.pop("model_version"), {})[
            profile.pop("cluster_id")
        ] = profile
    return profiles_by_version


def labels_table_name(algorithm: str) -> str:
    """Return the name of the labels table that training writes for `kmeans`, `dbscan` or `hierarchical`."""
    return f"geographic/{algorithm}_labels"


def read_clustered_incidents(
    spark: SparkSession, data_dir: str, models_dir: str | None, algorithm: str
) -> DataFrame:
    """Read incidents with a `cluster_id` from the served model, or from `algorithm`'s labels if `models_dir` is set.

    Saved labels are joined on `id` and supply the coordinates used for clustering. Noise points are excluded.
    """
    if not models_dir:
        return with_nearest_centre(
            read_city_incidents(spark, data_dir), load_geo_model(spark, data_dir)
        )
    saved_labels_df = (
        Workspace.open(spark, models_dir)
        .read_table(labels_table_name(algorithm))
        .filter(F.col("cluster") != NOISE)
    )
    labels_df = saved_labels_df.select(
        "id", *COORDINATES, F.col("cluster").cast("bigint").alias("cluster_id")
    )
    return labels_df.join(
        read_table(spark, data_dir, "incidents").drop(*COORDINATES), "id", "left"
    )


def assign_geo_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    version: str = SERVED_VERSION,
) -> DataFrame:
    """Label every incident in the city with its nearest cluster and its distance to the centroid, in degrees."""
    labelled_df = with_nearest_centre(
        read_city_incidents(spark, data_dir), load_geo_model(spark, data_dir, version)
    )
    labels_df = labelled_df.selectExpr(
        "id",
        "case_number",
        *COORDINATES,
        "cluster_id",
        "sqrt(squared_distance) AS distance",
    )
    return Workspace.open(spark, out_dir).write_table("zones/labels", labels_df)


def cluster_risk_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute risk profiles for all released models and save them as JSON keyed by version and cluster ID."""
    profiles = risk_profiles(
        read_city_incidents(spark, data_dir), load_geo_models(spark, data_dir), data_dir
    )
    Workspace.open(spark, out_dir).write_document(
        "zones/risk_profiles.json", index_profiles_by_cluster(profiles)
    )
    return spark.createDataFrame(profiles)


def zone_map_points(
    spark: SparkSession,
    data_dir: str,
    primary_type: str | None = None,
    size: int = 2_000,
    models_dir: str | None = None,
    algorithm: str = "kmeans",
) -> DataFrame:
    """Sample incidents for the zone map, optionally filtered by offence type, with their cluster's incident count."""
    incidents_df = read_clustered_incidents(spark, data_dir, models_dir, algorithm)
    points_df = incidents_df.select("id", *COORDINATES, "primary_type", "cluster_id")
    if primary_type is not None:
        points_df = points_df.filter(F.col("primary_type") == primary_type)
    cluster_sizes_df = materialize_lookup(
        points_df.groupBy("cluster_id").agg(F.count("*").alias("zone_count"))
    )
    return (
        sample_rows(points_df, "id", size)
        .join(cluster_sizes_df, "cluster_id")
        .select(*points_df.columns, "zone_count")
    )


def hotspot_cards(
    spark: SparkSession,
    data_dir: str,
    cards: int = 4,
    models_dir: str | None = None,
    algorithm: str = "kmeans",
) -> DataFrame:
    """Return the top clusters by count, overall and per offence type, with peak hour, top offence and arrest rate."""
    labelled_df = with_boolean_flags(
        filter_valid_dates(
            read_clustered_incidents(spark, data_dir, models_dir, algorithm)
        )
    )
    counts_df = labelled_df.groupBy(
        coalesce_unknown("primary_type").alias("primary_type"), "cluster_id", "hour"
    ).agg(F.count("*").alias("n"), F.count_if("arrest").alias("arrests"))
    group_keys = ["crime_filter", "cluster_id"]
    subtotals_df = (
        counts_df.withColumn(
            "crime_filter",
            F.explode(F.array_distinct(F.array(F.lit(ALL_TYPES), "primary_type"))),
        )
        .groupingSets(
            [[*group_keys, "hour"], [*group_keys, "primary_type"]],
            *group_keys,
            "hour",
            "primary_type",
        )
        .agg(F.sum("n").alias("n"), F.sum("arrests").alias("arrests"))
    )
    crime_count, arrest_count = (
        F.sum(F.when(F.col("hour").isNotNull(), F.col(name)))
        for name in ("n", "arrests")
    )
    stats_df = subtotals_df.groupBy(*group_keys).agg(
        crime_count.alias("crime_count"),
        mode_from_counts("hour", "n").alias("peak_hour"),
        mode_from_counts("primary_type", "n").alias("top_crime"),
        (arrest_count / crime_count).alias("arrest_rate"),
    )
    top_clusters_df = top_per_group(
        stats_df, ["crime_filter"], [F.desc("crime_count"), "cluster_id"], cards
    )
    peak_label = hour_span_label(F.col("peak_hour")).alias("peak_label")
    return top_clusters_df.select(
        "crime_filter",
        "place",
        "cluster_id",
        "crime_count",
        "peak_hour",
        peak_label,
        "top_crime",
        "arrest_rate",
    )


def model_profile_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile centroids with served profiles, returning each cluster's match status and incident count."""
    models = load_geo_models(spark, data_dir)
    cluster_keys = ["model", "cluster_id"]
    cluster_sizes_df = (
        with_nearest_centre_per_model(read_city_incidents(spark, data_dir), models)
        .groupBy(*cluster_keys)
        .count()
    )
    centroids_df = build_cluster_ids(spark, models).withColumn(
        "has_centre", F.lit(True)
    )
    profiles_df = read_table(spark, data_dir, "served_profiles")
    profiles_df = profiles_df.selectExpr(
        "model_version AS model", "cluster_id", "true AS has_profile"
    )
    sync_state = (
        F.when(F.isnull("has_profile"), "no_profile")
        .when(F.isnull("has_centre"), "no_centre")
        .otherwise("ok")
    )
    joined_df = centroids_df.join(profiles_df, cluster_keys, "full").join(
        cluster_sizes_df, cluster_keys, "left"
    )
    return joined_df.select(
        F.col("model").alias("model_version"),
        "cluster_id",
        sync_state.alias("state"),
        F.coalesce("count", F.lit(0)).alias("n_points"),
        F.bool_and(sync_state == "ok")
        .over(Window.partitionBy("model"))
        .alias("version_in_sync"),
    )


def geo_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact inertia, Davies-Bouldin and Calinski-Harabasz over all city incidents for each released model."""
    models = load_geo_models(spark, data_dir)
    points_df = read_city_incidents(spark, data_dir).select(
        *COORDINATES, F.lit(1).alias("weight")
    )
    rows = [
        (
            version,
            stats.n_points,
            stats.n_clusters,
            stats.inertia(models[version]),
            stats.davies_bouldin,
            stats.calinski_harabasz,
        )
        for version, stats in cluster_shapes(
            with_nearest_centre_per_model(points_df, models), COORDINATES, models
        ).items()
    ]
    schema = (
        "model_version string, n_points bigint, n_clusters int, inertia double, davies_bouldin double, "
        "calinski_harabasz double"
    )
    return create_local_dataframe(spark, rows, schema)


def approx_geo_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each released model's mean silhouette score and compare it with the target.

    Sampled positions are scored against all incidents.
    """
    models = load_geo_models(spark, data_dir)
    locations = Places.of(read_city_incidents(spark, data_dir))
    labelled_df = locations.positions.withColumn(
        "clusters", nearest_cluster_ids(list(models.values()))
    )
    rows = [
        (
            version,
            locations.n_points,
            silhouette.n_clusters,
            silhouette.score,
            (silhouette.score or 0) > SILHOUETTE_TARGET,
        )
        for version, silhouette in zip(
            models, mean_silhouettes(labelled_df, COORDINATES, len(models))
        )
    ]
    schema = "model_version string, n_points bigint, n_clusters int, silhouette double, target_met boolean"
    return create_local_dataframe(spark, rows, schema)


def silhouette_plot_sample(
    spark: SparkSession, data_dir: str, size: int = 3_000
) -> DataFrame:
    """Compute exact silhouette scores within a sample and rank them per cluster for plotting."""
    if size > MAX_PLOTTED_ROWS:
        raise SizeLimitExceededError(
            f"A silhouette plot has at most {MAX_PLOTTED_ROWS} bars."
        )
    sample_df = sample_rows(
        read_city_incidents(spark, data_dir).select("id", *COORDINATES), "id", size
    )
    sample_table = sample_df.withColumns(
        {
            "weight": F.lit(1),
            "clusters": nearest_cluster_ids([load_geo_model(spark, data_dir)]),
        }
    ).toArrow()
    indexed_df = spark.createDataFrame(
        sample_table.append_column("probe", pa.array(np.arange(sample_table.num_rows)))
    )
    scores_df = (
        probe_silhouettes(indexed_df, sample_table, COORDINATES)
        .select("probe", "silhouette")
        .dropna()
    )
    plot_df = indexed_df.join(scores_df, "probe").filter(
        F.lit(sample_table.num_rows >= MIN_PLOTTED_ROWS)
    )
    plot_df = plot_df.selectExpr(
        "id", *COORDINATES, "clusters[0] AS cluster_id", "silhouette"
    )
    rank_window = Window.partitionBy("cluster_id").orderBy("silhouette", "id")
    return plot_df.withColumn("place", F.row_number().over(rank_window))


def refit_geo_centroids(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0001
) -> DataFrame:
    """Refit the served model on current incidents, warm-starting from its centroids to keep cluster IDs stable."""
    initial_centroids = load_geo_model(spark, data_dir)
    positions_df = Places.of(read_city_incidents(spark, data_dir)).positions
    k = len(initial_centroids.ids)
    last_step = kmeans.run_lloyd(positions_df, {k: initial_centroids}, tolerance)[k]
    result = kmeans.assign(positions_df, {k: last_step.moved_centres()})[k]
    centroid_shifts = np.linalg.norm(
        result.centres.points - initial_centroids.points, axis=1
    )
    rows = zip(
        initial_centroids.ids,
        *result.centres.points.T,
        centroid_shifts,
        result.sizes,
        result.inertias,
        [last_step.iteration] * k,
    )
    schema = (
        "cluster_id bigint, latitude double, longitude double, moved double, n_points bigint, inertia double, "
        "rounds int"
    )
    return create_local_dataframe(spark, rows, schema)
