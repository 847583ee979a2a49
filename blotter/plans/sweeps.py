"""Elbow-method k-means sweeps over a range of k, shared by the geographic and temporal jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.operators.bounded import create_local_dataframe
from blotter.operators.centres import nearest_cluster_ids
from blotter.operators.kmeans import KMeansResult, fit_kmeans
from blotter.operators.silhouette import mean_silhouettes
from blotter.settings import SEED
from blotter.sources.run_log import RunLog


@dataclass(frozen=True)
class KSweepResult:
    fits: dict[int, KMeansResult]
    silhouettes: dict[int, float]

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette score. Ties resolve to the smallest k."""
        return max(sorted(self.silhouettes), key=self.silhouettes.get, default=None)

    def save(
        self, run_log: RunLog, experiment: str, run_name: str, best_k_metric: str
    ) -> None:
        """Save the inertia and silhouette curves as JSON and log them as a run, with the best k as `best_k_metric`."""
        k_values = sorted(self.fits)
        curves = {
            "inertia": [self.fits[k].inertia for k in k_values],
            "silhouette": [self.silhouettes[k] for k in k_values],
        }
        run_log.workspace.write_document(
            f"{experiment}/elbow.json", {"k": k_values, **curves, "best_k": self.best_k}
        )
        metrics = {
            f"{name}_k{k}": value
            for name, curve in curves.items()
            for k, value in zip(k_values, curve)
        }
        params = {"k_range": f"2-{max(k_values, default=2)}", "random_state": SEED}
        run_log.record(
            experiment, run_name, params, {**metrics, best_k_metric: self.best_k}
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the sweep results with one row per k and cluster."""
        rows = [
            (
                k,
                cluster_id,
                centroid,
                size,
                fit.inertia,
                self.silhouettes[k],
                k == self.best_k,
            )
            for k, fit in self.fits.items()
            for cluster_id, centroid, size in zip(
                fit.centres.ids, fit.centres.points, fit.sizes
            )
        ]
        schema = (
            "k int, cluster int, centre array<double>, n_points bigint, inertia double, silhouette double, "
            "is_best boolean"
        )
        return create_local_dataframe(spark, rows, schema)


def run_k_sweep(
    points_df: DataFrame,
    summary: pa.Table,
    columns: Sequence[str],
    max_k: int,
    tolerance: float,
) -> KSweepResult:
    """Fit k-means for k from 2 to `max_k`. The bounded `summary` seeds the centroids, and its row count caps k."""
    fits = fit_kmeans(
        points_df,
        summary,
        columns,
        range(2, min(max_k, summary.num_rows) + 1),
        tolerance,
    )
    labelled_df = points_df.withColumn(
        "clusters", nearest_cluster_ids([fit.centres for fit in fits.values()])
    )
    return KSweepResult(
        fits,
        {
            k: silhouette.score
            for k, silhouette in zip(
                fits, mean_silhouettes(labelled_df, columns, len(fits))
            )
        },
    )
