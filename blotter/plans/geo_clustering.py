"""Geographic clustering of incidents with k-means, DBSCAN and Ward's method.

Every algorithm labels every incident. Models are fitted on distinct coordinates weighted by incident
count; the incidents themselves are only scanned, once to count them and once to label them.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import VerificationError
from blotter.operators.bounded import materialize_lookup, create_local_dataframe
from blotter.operators.centres import Centres, with_nearest_centre
from blotter.operators.cluster_quality import cluster_shapes
from blotter.operators.dbscan import NOISE, DensityClusters, fit_dbscan
from blotter.operators.groups import mode_from_counts, total, with_global_aggregates
from blotter.operators.kmeans import fit_kmeans
from blotter.operators.neighbours import NeighbourSearch
from blotter.operators.silhouette import mean_silhouettes
from blotter.operators.staging import materialize_with_sums
from blotter.operators.ward import merge_cells, with_cell_cluster
from blotter.plans.inputs import read_city_incidents
from blotter.plans.releases import publish
from blotter.plans.sweeps import run_k_sweep
from blotter.plans.zones import (
    Places,
    index_profiles_by_cluster,
    labels_table_name,
    risk_profiles,
)
from blotter.session import run_concurrently
from blotter.settings import COORDINATES, SEED
from blotter.sources.run_log import RunLog
from blotter.sources.workspace import Workspace

EXPERIMENT = "geographic"
N_ZONES = 8
MAX_K = 15

# Convergence tolerance: maximum distance from a centroid to its cluster mean, in degrees (about 25 metres).
CENTRE_TOLERANCE = 0.00025

# DBSCAN parameters: a core point has at least HOTSPOT_MIN_POINTS incidents within HOTSPOT_RADIUS degrees.
HOTSPOT_RADIUS = 0.008
HOTSPOT_MIN_POINTS = 100

# The DBSCAN silhouette score is only computed when the non-noise incident count exceeds this threshold.
MIN_SCORED_POINTS = 100

LABEL_COLUMNS = ("id", "case_number", *COORDINATES)

# The most recently fitted model. It is not served until it is published.
FITTED_ZONES = "geographic/kmeans_centres.json"


@dataclass(frozen=True)
class Clustering:
    """A clustering result: the saved `labels` for all incidents and their quality `metrics`."""

    labels: DataFrame
    metrics: dict


def fit_geo_centroids(places: Places, k: int = N_ZONES) -> Centres:
    """Fit k-means centroids, capping `k` at the number of distinct positions."""
    _, cells = places.grid(min_cells=k)
    k = min(k, places.n_positions)
    if not k:
        return Centres.none(COORDINATES)
    return fit_kmeans(places.positions, cells, COORDINATES, [k], CENTRE_TOLERANCE)[
        k
    ].centres


def compute_cluster_profiles(
    points: DataFrame, centres: Centres, data_dir: str
) -> dict[int, dict]:
    """Compute each cluster's risk profile from `points`, keyed by cluster ID."""
    return index_profiles_by_cluster(
        risk_profiles(points, {"fitted": centres}, data_dir)
    ).get("fitted", {})


def load_fitted_centroids(workspace: Workspace) -> Centres:
    return Centres.from_document(workspace.read_document(FITTED_ZONES))


def run_kmeans(
    places: Places, centres: Centres, run_log: RunLog, k: int = N_ZONES
) -> Clustering:
    """Save the fitted centroids, labels and metrics, and log the run. Does not publish the model."""
    run_log.workspace.write_document(FITTED_ZONES, centres.to_document())
    if not np.array_equal(
        load_fitted_centroids(run_log.workspace).points, centres.points
    ):
        raise VerificationError(
            "The saved geographic model would label incidents differently."
        )

    def assign_clusters(df: DataFrame) -> DataFrame:
        return with_nearest_centre(df, centres).select(
            *df.columns, F.col("cluster_id").cast("int").alias("cluster")
        )

    centroid_lat, centroid_lon = (
        F.lit(axis.tolist()).cast("array<double>")[F.col("cluster")]
        for axis in centres.points.T
    )
    clustered_df = assign_clusters(places.rows.select(*LABEL_COLUMNS)).withColumns(
        {"centre_lat": centroid_lat, "centre_lon": centroid_lon}
    )
    labels_df, metrics = run_concurrently(
        clustered_df.sparkSession,
        lambda: run_log.workspace.write_table(
            labels_table_name("kmeans"), clustered_df
        ),
        lambda: _compute_cluster_metrics(assign_clusters(places.positions), centres),
    )
    _log_run(
        run_log,
        "kmeans",
        {"k": k, "random_state": SEED, "n_samples": places.n_points},
        metrics,
    )
    return Clustering(labels_df, metrics)


def run_hierarchical(places: Places, run_log: RunLog, k: int = N_ZONES) -> Clustering:
    grid, cells = places.grid(min_cells=k)
    cell_clusters = merge_cells(places.rows.sparkSession, grid, cells, k)
    clustered_df = with_cell_cluster(
        places.rows.select(*LABEL_COLUMNS), grid, cell_clusters
    )
    labels_df, metrics = run_concurrently(
        clustered_df.sparkSession,
        lambda: run_log.workspace.write_table(
            labels_table_name("hierarchical"), clustered_df
        ),
        lambda: _compute_cluster_metrics(
            with_cell_cluster(places.positions, grid, cell_clusters)
        ),
    )
    _log_run(
        run_log,
        "hierarchical",
        {"n_clusters": k, "linkage": "ward", "n_samples": places.n_points},
        metrics,
    )
    return Clustering(labels_df, metrics)


def run_dbscan(
    places: Places,
    run_log: RunLog,
    radius: float = HOTSPOT_RADIUS,
    min_points: int = HOTSPOT_MIN_POINTS,
) -> Clustering:
    model = _fit_density_clusters(places, radius, min_points)
    labels_df, metrics = run_concurrently(
        places.rows.sparkSession,
        lambda: run_log.workspace.write_table(
            labels_table_name("dbscan"), model.label(places.rows.select(*LABEL_COLUMNS))
        ),
        lambda: _compute_dbscan_metrics(places, model),
    )
    _log_run(
        run_log,
        "dbscan",
        {"eps": radius, "min_samples": min_points, "n_samples": places.n_points},
        metrics,
    )
    return Clustering(labels_df, metrics)


def _fit_density_clusters(
    places: Places, radius: float, min_points: int
) -> DensityClusters:
    return fit_dbscan(
        places.positions,
        COORDINATES,
        NeighbourSearch.among(places.n_positions, radius),
        min_points,
    )


def _to_cluster_assignments(positions_df: DataFrame) -> DataFrame:
    return positions_df.selectExpr(
        *COORDINATES, "weight", "'fitted' AS model", "cluster AS cluster_id"
    )


def _compute_silhouette(positions_df: DataFrame) -> float | None:
    return mean_silhouettes(
        positions_df.withColumn("clusters", F.array("cluster")), COORDINATES, 1
    )[0].score


def _compute_cluster_metrics(
    positions_df: DataFrame, centres: Centres | None = None
) -> dict:
    silhouette, cluster_stats = run_concurrently(
        positions_df.sparkSession,
        lambda: _compute_silhouette(positions_df),
        lambda: cluster_shapes(
            _to_cluster_assignments(positions_df), COORDINATES, ["fitted"]
        )["fitted"],
    )
    return {
        "n_clusters": cluster_stats.n_clusters,
        "silhouette": silhouette,
        "davies_bouldin": cluster_stats.davies_bouldin,
        "calinski_harabasz": cluster_stats.calinski_harabasz,
        "inertia": (
            cluster_stats.inertia(centres)
            if centres
            else float(cluster_stats.squares.sum())
        ),
    }


def _compute_dbscan_metrics(places: Places, model: DensityClusters) -> dict:
    n_clusters = model.n_clusters
    is_clustered = F.col("cluster") != NOISE
    clustered_df, (n_clustered,) = materialize_with_sums(
        model.label(places.positions).filter(is_clustered), F.col("weight")
    )
    n_noise = places.n_points - n_clustered
    return {
        "n_clusters": n_clusters,
        "noise_count": n_noise,
        "noise_fraction": n_noise / places.n_points if places.n_points else None,
        "silhouette": (
            _compute_silhouette(clustered_df)
            if n_clusters > 1 and n_clustered > MIN_SCORED_POINTS
            else None
        ),
    }


def _log_run(run_log: RunLog, algorithm: str, params: dict, metrics: dict) -> None:
    run_log.workspace.write_document(
        f"geographic/{algorithm}_metrics.json", params | metrics
    )
    run_log.record(EXPERIMENT, f"geo_{algorithm}", params, metrics)


def train_geo_kmeans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = N_ZONES
) -> DataFrame:
    """Fit k-means with `k` zones on all incident coordinates, and save the labels and metrics.

    The model and its risk profiles are published as a new version only after all of these steps succeed.
    """
    places = Places.of(read_city_incidents(spark, data_dir))
    run_log = RunLog(Workspace.open(spark, out_dir))
    centroids = fit_geo_centroids(places, k)
    clustering, profiles = run_concurrently(
        spark,
        lambda: run_kmeans(places, centroids, run_log, k),
        lambda: compute_cluster_profiles(places.rows, centroids, data_dir),
    )
    publish(run_log.workspace, run_log.training_id, centroids, profiles)
    return clustering.labels


def geo_hierarchical_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = N_ZONES
) -> DataFrame:
    """Group all incident coordinates into `k` zones using agglomerative clustering with Ward linkage."""
    return run_hierarchical(
        Places.of(read_city_incidents(spark, data_dir)),
        RunLog(Workspace.open(spark, out_dir)),
        k,
    ).labels


def geo_density_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius: float = HOTSPOT_RADIUS,
    min_points: int = HOTSPOT_MIN_POINTS,
) -> DataFrame:
    """Find arbitrarily shaped hotspots with DBSCAN, and label each incident as core, border or noise."""
    run_log = RunLog(Workspace.open(spark, out_dir))
    return run_dbscan(
        Places.of(read_city_incidents(spark, data_dir)), run_log, radius, min_points
    ).labels


def geo_model_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all three algorithms on the same incidents and compare their metrics. Does not publish a model."""
    places = Places.of(read_city_incidents(spark, data_dir))
    run_log = RunLog(Workspace.open(spark, out_dir))
    algorithms = {
        "kmeans": lambda: run_kmeans(
            places, fit_geo_centroids(places), run_log
        ).metrics,
        "dbscan": lambda: run_dbscan(places, run_log).metrics,
        "hierarchical": lambda: run_hierarchical(places, run_log).metrics,
    }
    metric_defaults = {
        "n_clusters": 0,
        "noise_count": 0,
        "noise_fraction": 0.0,
        "silhouette": None,
        "davies_bouldin": None,
    }
    rows = [
        (
            algorithm,
            places.n_points,
            *[metrics.get(name, default) for name, default in metric_defaults.items()],
        )
        for algorithm, metrics in zip(
            algorithms, run_concurrently(spark, *algorithms.values())
        )
    ]
    schema = (
        "algorithm string, n_points bigint, n_clusters int, noise_count bigint, noise_fraction double, "
        "silhouette double, davies_bouldin double"
    )
    return create_local_dataframe(spark, rows, schema).withColumn(
        "noise_fraction", F.round("noise_fraction", 6)
    )


def geo_elbow_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_k: int = MAX_K
) -> DataFrame:
    """Fit k-means for k from 2 to `max_k` and compare inertia and silhouette scores to choose the number of zones."""
    results_df = run_geo_k_sweep(
        Places.of(read_city_incidents(spark, data_dir)),
        RunLog(Workspace.open(spark, out_dir)),
        max_k,
    )
    centroid_exprs = ["centre[0] AS centre_lat", "centre[1] AS centre_lon"]
    return results_df.selectExpr(
        "k", "cluster", *centroid_exprs, "n_points", "inertia", "silhouette", "is_best"
    )


def run_geo_k_sweep(places: Places, run_log: RunLog, max_k: int = MAX_K) -> DataFrame:
    _, cells = places.grid(min_cells=max_k)
    results = run_k_sweep(places.positions, cells, COORDINATES, max_k, CENTRE_TOLERANCE)
    results.save(run_log, EXPERIMENT, "geo_elbow", best_k_metric="best_k_silhouette")
    return results.to_frame(run_log.workspace.spark)


def neighbour_counts(
    spark: SparkSession,
    data_dir: str,
    radius: float = HOTSPOT_RADIUS,
    min_points: int = HOTSPOT_MIN_POINTS,
) -> DataFrame:
    """Compute local density as the exact number of incidents within `radius` of each incident, including itself."""
    places = Places.of(read_city_incidents(spark, data_dir))
    xy_df = places.positions.withColumnsRenamed(dict(zip(COORDINATES, "xy")))
    counts_df = (
        NeighbourSearch.among(places.n_positions, radius)
        .count(xy_df, xy_df)
        .toDF(*COORDINATES, "n_neighbours")
    )
    joined_df = places.rows.join(materialize_lookup(counts_df), list(COORDINATES))
    return joined_df.select(
        "id", "n_neighbours", (F.col("n_neighbours") >= min_points).alias("is_core")
    )


def density_hotspot_summary(
    spark: SparkSession,
    data_dir: str,
    radius: float = HOTSPOT_RADIUS,
    min_points: int = HOTSPOT_MIN_POINTS,
) -> DataFrame:
    """Return each DBSCAN hotspot's size, centroid and most frequent offence, plus overall noise statistics."""
    points = read_city_incidents(spark, data_dir).select(
        "id", *COORDINATES, "primary_type"
    )
    labelled_df = _fit_density_clusters(Places.of(points), radius, min_points).label(
        points
    )
    type_stats_df = labelled_df.groupBy("cluster", "primary_type").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("role") == "core").alias("n_core"),
        *[F.sum(name).alias(name) for name in COORDINATES],
    )
    hotspots_df = type_stats_df.groupBy("cluster").agg(
        F.sum("n").alias("crime_count"),
        F.sum("n_core").alias("n_core"),
        (F.sum("latitude") / F.sum("n")).alias("centre_lat"),
        (F.sum("longitude") / F.sum("n")).alias("centre_lon"),
        mode_from_counts("primary_type", "n").alias("top_crime"),
    )
    noise_count = total(F.when(F.col("cluster") == NOISE, F.col("crime_count")))
    hotspots_df = with_global_aggregates(
        hotspots_df,
        noise_count=noise_count,
        noise_fraction=noise_count / F.sum("crime_count"),
    )
    return hotspots_df.filter(F.col("cluster") != NOISE)
