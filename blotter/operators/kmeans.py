"""Weighted k-means for several values of k at once.

Restarts improve cluster quality, but passes over the full data are expensive. All restarts therefore run as
parallel tasks on a bounded summary of the points. Only the best initialization for each k is refined on the
full data, and every pass is shared across all values of k.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.arrays import to_matrix, squared_distances
from blotter.operators.centres import Centres
from blotter.settings import SEED

RESTARTS = 16
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class KMeansResult:
    """Per-cluster statistics from one assignment pass: total weight, mean and sum of squared distances."""

    centres: Centres
    sizes: np.ndarray
    means: np.ndarray
    inertias: np.ndarray
    iteration: int = 1

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    @property
    def largest_move(self) -> float:
        return float(np.linalg.norm(self.means - self.centres.points, axis=1).max())

    def moved_centres(self) -> Centres:
        return replace(self.centres, points=self.means)


def fit_kmeans(
    points: DataFrame,
    summary: pa.Table,
    columns: Sequence[str],
    ks: Sequence[int],
    tolerance: float,
    seed: int = SEED,
) -> dict[int, KMeansResult]:
    """Fit a model to `points` for each k. Both `points` and `summary` need a `weight` column.

    No k may exceed the row count of `summary`. Every returned centre is within `tolerance` of its cluster's mean.
    """
    return run_lloyd(
        points,
        _select_initial_centres(points.sparkSession, summary, columns, ks, seed),
        tolerance,
    )


def run_lloyd(
    points: DataFrame,
    initial_centres: Mapping[int, Centres],
    tolerance: float,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, KMeansResult]:
    """Run Lloyd's algorithm on each model until no centre would move more than `tolerance`, up to `max_iterations`."""
    active, results = dict(initial_centres), {}
    for iteration in range(1, max_iterations + 1):
        if not active:
            break
        results |= {
            key: replace(result, iteration=iteration)
            for key, result in assign(points, active).items()
        }
        active = {
            key: results[key].moved_centres()
            for key in active
            if results[key].largest_move > tolerance
        }
    return results


def assign(points: DataFrame, models: Mapping[int, Centres]) -> dict[int, KMeansResult]:
    """Run one assignment pass for all models. Each task emits one row of partial sums for Spark to aggregate."""
    columns = next(iter(models.values())).columns
    centre_sets = [centres.points for centres in models.values()]
    shape = (sum(map(len, centre_sets)), len(columns) + 2)

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows, weights = to_matrix(batch, columns), batch["weight"].to_numpy()
            sums += np.vstack(
                [_cluster_sums(rows, weights, centres) for centres in centre_sets]
            )
        yield pa.record_batch({"sums": [sums.ravel()]})

    partials = points.select(*columns, "weight").mapInArrow(
        partial_sums, "sums array<double>"
    )
    aggregated = (
        partials.select(F.posexplode("sums")).groupBy("pos").sum("col").toArrow()
    )
    totals = np.zeros(shape)
    totals.put(*(column.to_numpy() for column in aggregated.columns))
    per_model = np.split(
        totals, np.cumsum([len(centres) for centres in centre_sets])[:-1]
    )
    return {
        key: KMeansResult(
            centres,
            sums[:, 0].astype(int),
            _update_centres(centres.points, sums),
            sums[:, 1],
        )
        for (key, centres), sums in zip(models.items(), per_model)
    }


def _cluster_sums(
    rows: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return each cluster's total weight and weighted sums of squared distances and per-axis offsets."""
    nearest = squared_distances(rows, centres).argmin(axis=1)
    offsets = [rows[:, axis] - centres[nearest, axis] for axis in range(rows.shape[1])]
    terms = [1.0, sum(offset * offset for offset in offsets), *offsets]
    return np.column_stack(
        [np.bincount(nearest, weights * term, len(centres)) for term in terms]
    )


def _update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return the updated centres. The centre of an empty cluster is unchanged."""
    return centres + sums[:, 2:] / np.maximum(sums[:, :1], 1)


def _select_initial_centres(
    spark: SparkSession,
    summary: pa.Table,
    columns: Sequence[str],
    ks: Sequence[int],
    seed: int,
) -> dict[int, Centres]:
    rows = to_matrix(summary, columns)
    weights = summary["weight"].to_numpy()

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trial in (trial for batch in batches for trial in batch["id"].to_pylist()):
            restart, k = trial // len(ks), ks[trial % len(ks)]
            centres, inertia = _fit_local_kmeans(
                rows, weights, k, np.random.default_rng([seed, k, restart])
            )
            yield pa.record_batch(
                {"k": [k], "inertia": [inertia], "centres": [sorted(centres.tolist())]}
            )

    n_trials = len(ks) * RESTARTS
    trials = spark.range(
        0,
        n_trials,
        numPartitions=max(1, min(n_trials, spark.sparkContext.defaultParallelism)),
    )
    results = trials.mapInArrow(
        run_trials, "k bigint, inertia double, centres array<array<double>>"
    ).collect()
    return {
        k: Centres.numbered(
            columns, np.array(min(row for row in results if row.k == k).centres)
        )
        for k in ks
    }


def _fit_local_kmeans(
    rows: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Seed with greedy k-means++ (Arthur and Vassilvitskii, 2007), then iterate until inertia stops decreasing."""
    seed_indexes = [rng.choice(len(rows), p=weights / weights.sum())]
    sq_dists = squared_distances(rows[seed_indexes], rows)[0]
    while len(seed_indexes) < k:
        candidates = rng.choice(
            len(rows),
            size=2 + int(np.log(k)),
            p=sq_dists * weights / (sq_dists * weights).sum(),
        )
        candidate_sq_dists = np.minimum(
            sq_dists, squared_distances(rows[candidates], rows)
        )
        best = (candidate_sq_dists * weights).sum(axis=1).argmin()
        seed_indexes.append(candidates[best])
        sq_dists = candidate_sq_dists[best]

    centres, inertia = rows[seed_indexes], np.inf
    for _ in range(MAX_ITERATIONS):
        sums = _cluster_sums(rows, weights, centres)
        if sums[:, 1].sum() >= inertia:
            break
        centres = _update_centres(centres, sums)
        inertia = float(sums[:, 1].sum())
    return centres, inertia
