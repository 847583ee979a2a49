"""Cluster quality metrics: inertia, Davies-Bouldin and Calinski-Harabasz.

Inputs are weighted points labelled with a `model` and a `cluster_id`, so several models share each pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.arrays import to_matrix, squared_distances
from blotter.operators.bounded import materialize_lookup, collect_bounded
from blotter.operators.centres import Centres

MAX_CLUSTERS = 1_000_000


@dataclass(frozen=True)
class ClusterStats:
    """Each non-empty cluster's total weight, mean, and weighted sums of distances and squared distances to the mean."""

    ids: list[int]
    sizes: np.ndarray
    means: np.ndarray
    distances: np.ndarray
    squares: np.ndarray

    @property
    def n_points(self) -> int:
        return int(self.sizes.sum())

    @property
    def n_clusters(self) -> int:
        return len(self.ids)

    def inertia(self, centres: Centres) -> float:
        """Return the sum of squared distances to the model's centres, which may differ from the cluster means."""
        centre_points = centres.points[
            [centres.ids.index(cluster_id) for cluster_id in self.ids]
        ]
        return float(
            self.squares.sum()
            + self.sizes @ np.square(self.means - centre_points).sum(axis=1)
        )

    @property
    def davies_bouldin(self) -> float | None:
        if self.n_clusters < 2:
            return None
        scatter = self.distances / self.sizes
        separation = np.sqrt(squared_distances(self.means, self.means))
        return float(
            (
                (scatter[:, None] + scatter)
                / np.where(separation > 0, separation, np.inf)
            )
            .max(axis=1)
            .mean()
        )

    @property
    def calinski_harabasz(self) -> float | None:
        if self.n_clusters < 2 or not self.squares.any():
            return None
        global_mean = np.average(self.means, axis=0, weights=self.sizes)
        between_ss = self.sizes @ np.square(self.means - global_mean).sum(axis=1)
        return float(
            between_ss
            / (self.n_clusters - 1)
            / (self.squares.sum() / (self.n_points - self.n_clusters))
        )


def cluster_shapes(
    assignments: DataFrame, columns: Sequence[str], models: Sequence[str]
) -> dict[str, ClusterStats]:
    """Compute exact cluster statistics per model, using one pass for the means and one for the distances."""
    keys = ["model", "cluster_id"]
    # Clamp each mean to [min, max] so that it is exact when all values are equal.
    means = [
        f"least(greatest(sum(weight * {c}) / sum(weight), min({c})), max({c})) AS mean_{c}"
        for c in columns
    ]
    centres = materialize_lookup(assignments.groupBy(*keys).agg(*map(F.expr, means)))
    squared_distance = F.expr(
        " + ".join(f"({c} - mean_{c}) * ({c} - mean_{c})" for c in columns)
    )
    weight = F.col("weight")
    stats_df = (
        assignments.join(centres, keys, "left")
        .groupBy(*keys)
        .agg(
            F.sum(weight).alias("size"),
            F.sum(weight * F.sqrt(squared_distance)).alias("distances"),
            F.sum(weight * squared_distance).alias("squares"),
            *[F.min(f"mean_{c}").alias(c) for c in columns],
        )
    )
    table = collect_bounded(stats_df, MAX_CLUSTERS, "clusters").sort_by("cluster_id")

    def build_stats(clusters: pa.Table) -> ClusterStats:
        sizes, distances, squares = (
            clusters[name].to_numpy() for name in ("size", "distances", "squares")
        )
        return ClusterStats(
            clusters["cluster_id"].to_pylist(),
            sizes,
            to_matrix(clusters, columns),
            distances,
            squares,
        )

    return {
        model: build_stats(table.filter(pc.field("model") == model)) for model in models
    }
