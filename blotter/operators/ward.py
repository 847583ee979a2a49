"""Scalable hierarchical clustering with Ward linkage.

Clustering raw points needs quadratic memory, so Spark approximates the lowest levels of the hierarchy by
aggregating points into grid cells. The bounded set of weighted cells is then clustered exactly.

Merges are irreversible, so in regions of uniform density the earliest ones determine the final boundaries. Several
dendrograms are therefore built in parallel from differently shifted grids, and the cut with the lowest inertia is kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.arrays import to_matrix, squared_distances
from blotter.operators.components import local_connected_components
from blotter.operators.grid import Grid
from blotter.settings import SEED

# Cell size of each shifted grid, as a fraction of the points' root-mean-square distance from their centroid.
# The first trial uses the original cells.
SHIFTED_CELL_SIZES = (0.06, 0.07, 0.08, 0.09, 0.10, 0.11, 0.12)


def merge_cells(spark: SparkSession, grid: Grid, cells: pa.Table, k: int) -> pa.Table:
    """Merge cells into `k` clusters and return each `cell` with its `cluster`. With `k` or fewer, none are merged."""
    centroids = to_matrix(cells, grid.columns)
    weights = cells["weight"].to_numpy().astype(float)
    if cells.num_rows <= k:
        return pa.table(
            {
                "cell": cells["cell"],
                "cluster": np.arange(cells.num_rows, dtype=np.int32),
            }
        )

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trial in (trial for batch in batches for trial in batch["id"].to_pylist()):
            leaves = assign_leaves(centroids, weights, trial)
            labels = _cut_dendrogram(*_pool_groups(centroids, weights, leaves), k)[
                leaves
            ]
            inertia = weights @ np.square(
                centroids - _pool_groups(centroids, weights, labels)[0][labels]
            ).sum(axis=1)
            yield pa.record_batch(
                {"trial": [trial], "squares": [inertia], "clusters": [labels]}
            )

    n_trials = 1 + len(SHIFTED_CELL_SIZES)
    trials_df = spark.range(n_trials, numPartitions=n_trials)
    results_df = trials_df.mapInArrow(
        run_trials, "trial bigint, squares double, clusters array<bigint>"
    )
    best_trial = results_df.orderBy(
        F.array_max("clusters").desc(), "squares", "trial"
    ).first()
    return pa.table(
        {
            "cell": cells["cell"],
            "cluster": np.array(best_trial.clusters, dtype=np.int32),
        }
    )


def with_cell_cluster(df: DataFrame, grid: Grid, cell_clusters: pa.Table) -> DataFrame:
    """Add the `cluster` of each row's cell. The lookup table is broadcast because the cell count is bounded."""
    lookup_df = F.broadcast(df.sparkSession.createDataFrame(cell_clusters))
    return (
        df.withColumn("cell", grid.cell()).join(lookup_df, "cell", "left").drop("cell")
    )


def assign_leaves(centroids: np.ndarray, weights: np.ndarray, trial: int) -> np.ndarray:
    """Return each cell's zero-based leaf index in the dendrogram for `trial`."""
    if not trial:
        return np.arange(len(centroids))
    centered = centroids - np.average(centroids, axis=0, weights=weights)
    cell_size = SHIFTED_CELL_SIZES[trial - 1] * np.sqrt(
        np.average(np.square(centered).sum(axis=1), weights=weights)
    )
    shift = np.random.default_rng([SEED, trial]).random(centroids.shape[1])
    return np.unique(
        np.floor(centered / cell_size + shift), axis=0, return_inverse=True
    )[1]


def _pool_groups(
    centroids: np.ndarray, weights: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    group_weights = np.bincount(group_ids, weights)
    return (
        np.array(
            [
                np.bincount(group_ids, weights * coords) / group_weights
                for coords in centroids.T
            ]
        ).T,
        group_weights,
    )


def _cut_dendrogram(centroids: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    lowest_cost_merges = sorted(_build_dendrogram(centroids, weights))[
        : max(len(centroids) - k, 0)
    ]
    pairs = np.array([pair for _, *pair in lowest_cost_merges], dtype=int).reshape(
        -1, 2
    )
    return np.unique(
        local_connected_components(len(centroids), *pairs.T), return_inverse=True
    )[1]


def _build_dendrogram(
    centroids: np.ndarray, weights: np.ndarray
) -> list[tuple[float, int, int]]:
    """Return all merges as (inertia increase, cluster, cluster), using the nearest-neighbor chain (Murtagh, 1983)."""
    is_inactive = np.zeros(len(centroids), dtype=bool)
    chain = []
    merges = []
    while len(merges) < len(centroids) - 1:
        chain = chain or [int(is_inactive.argmin())]
        current = chain[-1]
        costs = squared_distances(centroids[[current]], centroids)[0] * (
            weights * weights[current] / (weights + weights[current])
        )
        costs[is_inactive] = costs[current] = np.inf
        if len(chain) == 1 or costs.min() < costs[chain[-2]]:
            chain.append(int(costs.argmin()))
            continue
        pair, chain = chain[-2:], chain[:-2]
        merges.append((float(costs[pair[0]]), *pair))
        centroids[current], weights[current] = (
            weights[pair] @ centroids[pair] / weights[pair].sum(),
            weights[pair].sum(),
        )
        is_inactive[pair[0]] = True
    return merges
