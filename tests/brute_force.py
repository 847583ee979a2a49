"""Brute-force reference implementations of the algorithms, for small inputs."""

import numpy as np
import pandas as pd

from blotter.plans.inputs_sql import (
    CYCLICAL_ENCODINGS,
    DATED_INCIDENTS,
    CITY_INCIDENTS,
    TIME_FEATURE_COLUMNS,
)
from tests.compare import run_sql


def query(statement: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement, data_dir).to_pandas()


def positions(df: pd.DataFrame) -> np.ndarray:
    return df[["latitude", "longitude"]].to_numpy(float)


def read_city_coordinates(data_dir: str) -> np.ndarray:
    return positions(query(f"SELECT * FROM {CITY_INCIDENTS} ORDER BY id", data_dir))


def read_time_features(data_dir: str) -> np.ndarray:
    return query(
        f"SELECT is_weekend, {CYCLICAL_ENCODINGS} FROM {DATED_INCIDENTS} ORDER BY id",
        data_dir,
    )[list(TIME_FEATURE_COLUMNS)].to_numpy(float)


def distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def assign_nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return distances(points, centroids).argmin(axis=1)


def inertia(points: np.ndarray, centroids: np.ndarray) -> float:
    return np.square(distances(points, centroids).min(axis=1)).sum()


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float = 0.0
) -> tuple[np.ndarray, int]:
    for iteration in range(1, 301):
        labels, previous = assign_nearest_centroid(points, centroids), centroids
        centroids = np.array(
            [
                points[labels == k].mean(axis=0) if k in labels else centroid
                for k, centroid in enumerate(previous)
            ]
        )
        if np.linalg.norm(centroids - previous, axis=1).max() <= tolerance:
            break
    return centroids, iteration


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten converged k-means++ fits."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        inertias.append(inertia(points, run_lloyd_kmeans(points, centroids)[0]))
    return min(inertias)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    _, assignments, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for index, cluster in enumerate(assignments):
        distance_sums = np.bincount(
            assignments, np.linalg.norm(points - points[index], axis=1)
        )
        if sizes[cluster] > 1:
            a = distance_sums[cluster] / (sizes[cluster] - 1)
            b = np.delete(distance_sums / sizes, cluster).min()
            scores[index] = (b - a) / max(a, b)
    return scores


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = [points[labels == label] for label in set(labels)]
    stats = [
        (
            cluster.mean(axis=0),
            np.linalg.norm(cluster - cluster.mean(axis=0), axis=1).mean(),
        )
        for cluster in clusters
    ]
    return np.mean(
        [
            max(
                (a[1] + b[1]) / np.linalg.norm(a[0] - b[0]) for b in stats if b is not a
            )
            for a in stats
        ]
    )


def dbscan(
    points: np.ndarray, radius: float, min_points: int
) -> tuple[list[str], list[int]]:
    """Return each point's role (core, border or noise) and cluster label. Points must be sorted by id."""
    is_neighbor = distances(points, points) <= radius
    is_core = is_neighbor.sum(axis=1) >= min_points
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(is_core):
        cluster_id = labels.max() + 1
        frontier = [seed] if labels[seed] < 0 else []
        while len(frontier):
            reached = is_neighbor[frontier].any(axis=0) & (labels < 0)
            labels[reached] = cluster_id
            frontier = np.flatnonzero(reached & is_core)
    return (
        np.where(is_core, "core", np.where(labels < 0, "noise", "border")).tolist(),
        labels.tolist(),
    )


def ward(points: np.ndarray, k: int) -> list[list[int]]:
    def compute_merge_cost(pair: tuple[list[int], list[int]]) -> float:
        first, second = (points[cluster] for cluster in pair)
        return np.square(first.mean(axis=0) - second.mean(axis=0)).sum() / (
            1 / len(first) + 1 / len(second)
        )

    clusters = [[index] for index in range(len(points))]
    while len(clusters) > k:
        pair = min(
            ((a, b) for a in clusters for b in clusters if a < b),
            key=compute_merge_cost,
        )
        clusters = [cluster for cluster in clusters if cluster not in pair] + [
            sorted(pair[0] + pair[1])
        ]
    return sorted(clusters)


def ks_statistic(sample_a, sample_b) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between two samples' empirical CDFs."""
    pooled = np.concatenate([sample_a, sample_b])
    cdfs = [
        np.searchsorted(np.sort(sample), pooled, "right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(cdfs[0] - cdfs[1]).max()


def run_ward_linkage(
    points: np.ndarray, initial_labels: np.ndarray, k: int
) -> np.ndarray:
    """Starting from `initial_labels`, merge the pair of clusters with the lowest Ward cost until `k` remain."""
    labels = initial_labels.copy()
    sizes = np.bincount(initial_labels).astype(float)
    means = np.column_stack(
        [np.bincount(initial_labels, axis) / sizes for axis in points.T]
    )

    def compute_merge_costs(cluster: int) -> np.ndarray:
        sse_increase = (
            sizes
            * sizes[cluster]
            / (sizes + sizes[cluster])
            * np.square(means - means[cluster]).sum(axis=1)
        )
        return np.where(
            (sizes > 0) & (np.arange(len(sizes)) != cluster), sse_increase, np.inf
        )

    costs = np.array([compute_merge_costs(cluster) for cluster in range(len(sizes))])
    for _ in range(len(sizes) - k):
        dst, src = np.unravel_index(costs.argmin(), costs.shape)
        labels[labels == src] = dst
        means[dst], sizes[dst], sizes[src] = (
            points[labels == dst].mean(axis=0),
            sizes[dst] + sizes[src],
            0,
        )
        costs[src] = costs[:, src] = np.inf
        costs[dst] = costs[:, dst] = compute_merge_costs(dst)
    return labels
