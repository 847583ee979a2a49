"""Euclidean silhouette scores without computing all pairwise distances.

A bounded sample of points (probes) is scored exactly against all points. Each task computes partial distance sums
per probe and cluster, which are then aggregated by probe block. Points are distinct positions with a `weight`
and a `clusters` array holding one label per model, so each distance is computed once for all models.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.arrays import to_matrix, squared_distances
from blotter.operators.sampling import priority_sample
from blotter.session import get_partition_count

# At this sample size, the standard error of the mean is 0.011 times the scores' standard deviation: about 0.002.
PROBES = 8192

PROBES_PER_BLOCK = 512
POINTS_PER_BLOCK = 128


@dataclass(frozen=True)
class MeanSilhouette:
    """A model's non-empty cluster count and mean silhouette `score` (None with fewer than two clusters)."""

    n_clusters: int = 0
    score: float | None = None


def mean_silhouettes(
    points: DataFrame, columns: Sequence[str], n_models: int
) -> list[MeanSilhouette]:
    """Compute each model's mean silhouette: exact for up to `PROBES` points, otherwise an unbiased estimate."""
    points = points.select(*columns, "clusters", "weight")
    scores_df = probe_silhouettes(
        points, priority_sample(points, columns, PROBES), columns
    )
    # Round away floating-point differences caused by the order in which partial sums are added.
    weighted_mean = F.expr("round(sum(silhouette * weight) / sum(weight), 10)")
    means_df = scores_df.groupBy("model").agg(F.max("n_clusters"), weighted_mean)
    means_by_model = {
        model: MeanSilhouette(*metrics) for model, *metrics in means_df.collect()
    }
    return [means_by_model.get(model, MeanSilhouette()) for model in range(n_models)]


def probe_silhouettes(
    points: DataFrame, probes: pa.Table, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact `silhouette` per `probe` and `model` index. `probes` must be a subset of `points`."""
    probe_coords = to_matrix(probes, columns)
    weights = probes["weight"].to_numpy().astype(float)
    probe_labels = np.array(probes["clusters"].to_pylist())
    blocks = [
        slice(start, start + PROBES_PER_BLOCK)
        for start in range(0, len(probe_coords), PROBES_PER_BLOCK)
    ]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums, sizes = defaultdict(float), defaultdict(int)
        for batch in batches:
            coords = to_matrix(batch, columns)
            row_weights = batch["weight"].to_numpy()
            labels = batch["clusters"].flatten().to_numpy().reshape(len(batch), -1)
            label_combinations, group_ids = np.unique(
                labels, axis=0, return_inverse=True
            )
            for index, combination in enumerate(label_combinations.tolist()):
                group_coords, group_weights = (
                    coords[group_ids == index],
                    row_weights[group_ids == index],
                )
                distances = np.concatenate(
                    [
                        _distance_sums(probe_coords[block], group_coords, group_weights)
                        for block in blocks
                    ]
                )
                for key in enumerate(combination):
                    sums[key] += distances
                    sizes[key] += int(group_weights.sum())
        for index, block in enumerate(blocks if sums else []):
            models, clusters = zip(*sums)
            aggregates = [sizes[key] for key in sums], [
                cluster_sums[block] for cluster_sums in sums.values()
            ]
            yield pa.record_batch(
                [[index] * len(sums), models, clusters, *aggregates], partial_columns
            )

    def score_block(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block = blocks[key[0].as_py()]
        totals = defaultdict(lambda: defaultdict(float))
        for batch in batches:
            sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            rows = np.column_stack([batch["size"].to_numpy(), sums])
            for model, cluster, row in zip(
                batch["model"].to_pylist(), batch["cluster"].to_pylist(), rows
            ):
                totals[model][cluster] += row
        for model, cluster_totals in totals.items():
            is_own_cluster = (
                np.array(list(cluster_totals))[:, None] == probe_labels[block, model]
            )
            scores = _silhouette_scores(
                np.array(list(cluster_totals.values())), is_own_cluster
            )
            yield pa.record_batch(
                {
                    "probe": np.arange(len(probe_coords))[block],
                    "model": np.full(len(scores), model),
                    "n_clusters": np.full(len(scores), len(cluster_totals)),
                    "weight": weights[block],
                    "silhouette": pa.array(scores, from_pandas=True),
                }
            )

    partial_columns = ["block", "model", "cluster", "size", "sums"]
    # Repartition explicitly: rows are small but CPU-intensive, so data size is a poor guide to parallelism.
    partitioned_df = points.select(*columns, "clusters", "weight").repartition(
        get_partition_count(points.sparkSession), *columns
    )
    partial_sums_df = partitioned_df.mapInArrow(
        compute_partial_sums,
        "block long, model long, cluster long, size long, sums array<double>",
    )
    schema = "probe bigint, model bigint, n_clusters bigint, weight double, silhouette double"
    return partial_sums_df.groupBy("block").applyInArrow(score_block, schema)


def _distance_sums(
    probes: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    blocks = (
        slice(start, start + POINTS_PER_BLOCK)
        for start in range(0, len(points), POINTS_PER_BLOCK)
    )
    return sum(
        weights[block] @ np.sqrt(squared_distances(points[block], probes))
        for block in blocks
    )


def _silhouette_scores(totals: np.ndarray, is_own_cluster: np.ndarray) -> np.ndarray:
    """Score probes from one row of (size, distance sums) per cluster. Points in singleton clusters score 0."""
    sizes, sums = totals[:, :1], totals[:, 1:]
    if len(sizes) < 2:
        return np.full(sums.shape[1], np.nan)
    n_others = (sizes * is_own_cluster).sum(axis=0) - 1
    intra_dist = (sums * is_own_cluster).sum(axis=0) / np.maximum(n_others, 1)
    inter_dist = np.where(is_own_cluster, np.inf, sums / sizes).min(axis=0)
    return np.where(
        n_others > 0,
        (inter_dist - intra_dist)
        / np.maximum(intra_dist, inter_dist).clip(np.finfo(float).tiny),
        0.0,
    )
