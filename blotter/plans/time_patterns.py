"""Temporal clustering of incidents by hour, day of week and month.

Incidents are pre-aggregated into at most 24 * 7 * 12 time slots, regardless of input size. Each slot is weighted
by its incident count, so fitting and scoring on the slots is exact for the underlying incidents.
"""

import logging
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.errors import VerificationError
from blotter.functions.dates import (
    TIME_FEATURES,
    decode_cyclical_hour,
    cyclical_features,
    is_weekend,
)
from blotter.functions.numbers import percentage
from blotter.operators.bounded import collect_bounded, create_local_dataframe
from blotter.operators.centres import (
    Centres,
    nearest_cluster_ids,
    with_nearest_centre,
    with_nearest_centre_per_model,
)
from blotter.operators.cluster_quality import cluster_shapes
from blotter.operators.groups import total
from blotter.operators.kmeans import fit_kmeans
from blotter.operators.silhouette import mean_silhouettes
from blotter.plans.inputs import read_dated_incidents, load_temporal_model
from blotter.plans.sweeps import run_k_sweep
from blotter.session import run_concurrently
from blotter.settings import SEED
from blotter.sources.run_log import RunLog
from blotter.sources.workspace import Workspace

logger = logging.getLogger(__name__)

EXPERIMENT = "temporal"
N_TEMPORAL_CLUSTERS = 4
MAX_K = 8
CENTROID_TOLERANCE = 1e-9

SLOT_COLUMNS = ("hour", "day_of_week", "month")
N_SLOTS = 24 * 7 * 12

# Clusters with fewer incidents than this are considered degenerate.
MIN_CLUSTER_SIZE = 10

# Day parts used to name clusters, mapped to their exclusive end hour.
DAY_PARTS = {
    "Late Night / Early Morning": 6,
    "Morning Commute": 11,
    "Midday Activity": 16,
    "Evening Peak": 24,
}

TEMPORAL_MODEL_PATH = "models/temporal.json"
TEMPORAL_LABELS_TABLE = "temporal/labels"


def count_by_time_slot(records: DataFrame) -> pa.Table:
    """Aggregate dated `records` into non-empty time slots, with the count as `weight` and the seven time features."""
    slots_df = records.groupBy(*SLOT_COLUMNS).agg(F.count("*").alias("weight"))
    features_df = slots_df.withColumns(
        {
            **cyclical_features(),
            "is_weekend": is_weekend(F.col("day_of_week")).cast("double"),
        }
    )
    return collect_bounded(features_df, N_SLOTS, "calendar slots").sort_by(
        [(name, "ascending") for name in SLOT_COLUMNS]
    )


def name_temporal_clusters(centroids: Centres) -> dict[int, str]:
    """Map each cluster ID to the name of the day part containing its centroid's hour."""
    hours = (
        np.arctan2(centroids.points[:, 0], centroids.points[:, 1]) * 12 / np.pi + 24
    ) % 24
    day_part_indices = np.searchsorted(list(DAY_PARTS.values()), hours, "right")
    return {
        cluster_id: list(DAY_PARTS)[index]
        for cluster_id, index in zip(centroids.ids, day_part_indices)
    }


def run_temporal_kmeans(
    records: DataFrame, log: RunLog, k: int = N_TEMPORAL_CLUSTERS
) -> DataFrame:
    """Fit and save a k-means model on dated `records`, label them with the reloaded model and validate the labels."""
    spark = records.sparkSession
    workspace = log.workspace
    slots = count_by_time_slot(records)
    fitted_centroids = _fit_temporal_centroids(spark, slots, min(k, slots.num_rows))
    workspace.write_document(
        TEMPORAL_MODEL_PATH,
        {"version": log.training_id, "centres": fitted_centroids.to_document()},
    )
    saved_centroids = Centres.from_document(
        workspace.read_document(TEMPORAL_MODEL_PATH)["centres"]
    )
    if not np.array_equal(saved_centroids.points, fitted_centroids.points):
        raise VerificationError(
            "The saved temporal model would label incidents differently."
        )

    labelled_df = with_nearest_centre(
        records.withColumns(cyclical_features()), saved_centroids
    )
    labels_df, metrics = run_concurrently(
        spark,
        lambda: workspace.write_table(
            TEMPORAL_LABELS_TABLE,
            labelled_df.selectExpr("id", *SLOT_COLUMNS, "int(cluster_id) AS cluster"),
        ),
        lambda: _compute_cluster_metrics(spark.createDataFrame(slots), saved_centroids),
    )
    metrics["is_sound"] = _validate_clusters(labels_df, k)
    params = {"k": k, "random_state": SEED, "n_samples": metrics.pop("n_points")}
    workspace.write_document("temporal/kmeans_metrics.json", params | metrics)
    log.record(EXPERIMENT, "temporal_kmeans", params, metrics)
    return labels_df


def _fit_temporal_centroids(spark: SparkSession, slots: pa.Table, k: int) -> Centres:
    if not k:
        return Centres.none(TIME_FEATURES)
    return fit_kmeans(
        spark.createDataFrame(slots), slots, TIME_FEATURES, [k], CENTROID_TOLERANCE
    )[k].centres


def _compute_cluster_metrics(slots_df: DataFrame, centroids: Centres) -> dict:
    labelled_df = with_nearest_centre_per_model(slots_df, {EXPERIMENT: centroids})
    stats, silhouette = run_concurrently(
        slots_df.sparkSession,
        lambda: cluster_shapes(labelled_df, TIME_FEATURES, [EXPERIMENT])[EXPERIMENT],
        lambda: mean_silhouettes(
            slots_df.withColumn("clusters", nearest_cluster_ids([centroids])),
            TIME_FEATURES,
            1,
        )[0].score,
    )
    return {
        "n_points": stats.n_points,
        "n_clusters": stats.n_clusters,
        "inertia": stats.inertia(centroids),
        "silhouette": silhouette,
        "davies_bouldin": stats.davies_bouldin,
        "calinski_harabasz": stats.calinski_harabasz,
    }


def _validate_clusters(labels_df: DataFrame, k: int) -> bool:
    """Raise if any incident is unlabelled. Warn and return False if clusters are too few or too small."""
    cluster_sizes = dict(labels_df.groupBy("cluster").count().collect())
    if None in cluster_sizes:
        raise VerificationError(
            f"{cluster_sizes[None]} incidents have no time pattern."
        )
    is_valid = (
        len(cluster_sizes) == k and min(cluster_sizes.values()) >= MIN_CLUSTER_SIZE
    )
    if not is_valid:
        logger.warning(
            "Wanted %d patterns of at least %d incidents, but got %s.",
            k,
            MIN_CLUSTER_SIZE,
            cluster_sizes,
        )
    return is_valid


def train_temporal_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = N_TEMPORAL_CLUSTERS,
) -> DataFrame:
    """Train a temporal model with `k` clusters and save the model, labels and metrics."""
    return run_temporal_kmeans(
        read_dated_incidents(spark, data_dir), RunLog(Workspace.open(spark, out_dir)), k
    )


def temporal_elbow_sweep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_k: int = MAX_K
) -> DataFrame:
    """Sweep k from 2 to `max_k`, flagging the best k by silhouette score and the configured k."""
    return run_temporal_k_sweep(
        read_dated_incidents(spark, data_dir),
        RunLog(Workspace.open(spark, out_dir)),
        max_k,
    )


def run_temporal_k_sweep(
    records: DataFrame, log: RunLog, max_k: int = MAX_K
) -> DataFrame:
    spark = records.sparkSession
    slots = count_by_time_slot(records)
    results = run_k_sweep(
        spark.createDataFrame(slots), slots, TIME_FEATURES, max_k, CENTROID_TOLERANCE
    )
    results.save(
        log, EXPERIMENT, "temporal_elbow", best_k_metric="best_k_by_silhouette"
    )
    return results.to_frame(spark).withColumn(
        "is_chosen", F.col("k") == N_TEMPORAL_CLUSTERS
    )


def temporal_cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inertia, exact silhouette, Davies-Bouldin and Calinski-Harabasz for the served temporal model."""
    slots_df = spark.createDataFrame(
        count_by_time_slot(read_dated_incidents(spark, data_dir))
    )
    schema = (
        "n_points bigint, n_clusters int, inertia double, silhouette double, davies_bouldin double, "
        "calinski_harabasz double"
    )
    return create_local_dataframe(
        spark,
        [
            _compute_cluster_metrics(
                slots_df, load_temporal_model(spark, data_dir)
            ).values()
        ],
        schema,
    )


def cluster_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly incident distribution of each served cluster, normalised by cluster size."""
    model = load_temporal_model(spark, data_dir)
    slots = count_by_time_slot(read_dated_incidents(spark, data_dir))
    keys = ["cluster_id", "hour"]
    cluster_hours_df = create_local_dataframe(
        spark, product(model.ids, range(24)), "cluster_id bigint, hour int"
    )
    counts_df = cluster_hours_df.join(
        with_nearest_centre(spark.createDataFrame(slots), model), keys, "left"
    )
    share = F.try_divide("n", F.sum("n").over(Window.partitionBy("cluster_id")))
    return (
        counts_df.groupBy(*keys)
        .agg(total("weight").alias("n"))
        .withColumn("share", F.coalesce(share, F.lit(0.0)))
    )


def temporal_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, weekday/weekend split and circular mean hour of each served cluster.

    Cluster IDs are arbitrary, so each cluster is named after the day part containing its mean hour.
    """
    model = load_temporal_model(spark, data_dir)
    slots = count_by_time_slot(read_dated_incidents(spark, data_dir))
    clusters_df = create_local_dataframe(spark, zip(model.ids), "cluster_id bigint")
    weight, cluster_size = F.col("weight"), F.col("n")
    stats_df = (
        clusters_df.join(
            with_nearest_centre(spark.createDataFrame(slots), model),
            "cluster_id",
            "left",
        )
        .groupBy("cluster_id")
        .agg(
            total(weight).alias("n"),
            total(F.when(F.col("is_weekend") == 1, weight)).alias("n_weekend"),
            decode_cyclical_hour(
                F.sum(weight * F.col("hour_sin")), F.sum(weight * F.col("hour_cos"))
            ).alias("mean_hour"),
        )
    )
    return stats_df.select(
        "cluster_id",
        cluster_size,
        "n_weekend",
        (cluster_size - F.col("n_weekend")).alias("n_weekday"),
        percentage(cluster_size, F.lit(int(slots["weight"].to_numpy().sum()))).alias(
            "share_pct"
        ),
        (cluster_size < MIN_CLUSTER_SIZE).alias("is_degenerate"),
        "mean_hour",
        F.coalesce(
            *[
                F.when(F.col("mean_hour") < end_hour, name)
                for name, end_hour in DAY_PARTS.items()
            ]
        ).alias("window_name"),
    )
