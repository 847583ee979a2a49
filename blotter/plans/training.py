"""End-to-end training pipeline, and retraining triggered by drift in the live feed."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.errors import StageError
from blotter.functions.dates import cyclical_features
from blotter.functions.incident import in_city_bounds
from blotter.operators.bounded import create_local_dataframe
from blotter.operators.centres import with_nearest_centre
from blotter.operators.groups import first_per_group, anti_join_archive
from blotter.operators.staging import stage
from blotter.operators.two_sample import union_samples
from blotter.plans import drift, geo_clustering
from blotter.plans.cleaning import CLEANED_TABLE, clean_archive
from blotter.plans.experiments import save_best_runs, save_run_export
from blotter.plans.features import FEATURE_TABLE, save_features
from blotter.plans.inputs import filter_valid_dates, load_geo_model
from blotter.plans.reduction import PROJECTION_TABLE, save_projection
from blotter.plans.releases import publish
from blotter.plans.time_patterns import (
    TEMPORAL_LABELS_TABLE,
    run_temporal_kmeans,
    run_temporal_k_sweep,
)
from blotter.plans.zones import Places, labels_table_name
from blotter.settings import COORDINATES
from blotter.sources.run_log import RunLog
from blotter.sources.tables import read_table
from blotter.sources.workspace import Workspace

logger = logging.getLogger(__name__)

PROGRESS_DOCUMENT = "training_progress.json"


@dataclass
class Training:
    """Training pipeline stages. Each reads the saved output of upstream stages and overwrites its own."""

    data_dir: str
    log: RunLog

    @property
    def workspace(self) -> Workspace:
        return self.log.workspace

    @cached_property
    def features(self) -> DataFrame:
        return self.workspace.read_table(FEATURE_TABLE)

    @cached_property
    def places(self) -> Places:
        return Places.of(self.features)

    def stages(self, diagnostics: bool) -> dict[str, Callable[[], object]]:
        workspace = self.workspace
        data_dir = self.data_dir
        run_log = self.log
        diagnostic_stages = {
            "geo_elbow": lambda: geo_clustering.run_geo_k_sweep(self.places, run_log),
            "temporal_elbow": lambda: run_temporal_k_sweep(self.features, run_log),
        }
        return {
            "clean": lambda: clean_archive(data_dir, workspace),
            "features": lambda: save_features(
                workspace.read_table(CLEANED_TABLE), data_dir, workspace
            ),
            "drift_snapshot": lambda: drift.save_baseline_snapshot(
                self.features, workspace
            ),
            "geo_kmeans": lambda: geo_clustering.run_kmeans(
                self.places, geo_clustering.fit_geo_centroids(self.places), run_log
            ),
            "geo_dbscan": lambda: geo_clustering.run_dbscan(self.places, run_log),
            "geo_hierarchical": lambda: geo_clustering.run_hierarchical(
                self.places, run_log
            ),
            "temporal_kmeans": lambda: run_temporal_kmeans(self.features, run_log),
            # The saved cyclical features are rounded, so recompute them at full precision for the projection.
            "projection": lambda: save_projection(
                self.features.withColumns(cyclical_features()), run_log
            ),
            **(diagnostic_stages if diagnostics else {}),
            "export_runs": lambda: save_run_export(run_log.runs(), workspace),
            "best_models": lambda: save_best_runs(run_log.runs(), workspace),
            "publish": self.publish_zones,
        }

    def publish_zones(self) -> None:
        centroids = geo_clustering.load_fitted_centroids(self.workspace)
        profiles = geo_clustering.compute_cluster_profiles(
            self.features, centroids, self.data_dir
        )
        publish(self.workspace, self.log.training_id, centroids, profiles)

    def results(self) -> DataFrame:
        """Join the cleaned incidents to their saved cluster labels and projection components on `id`."""
        label_tables = {
            "geo_cluster": labels_table_name("kmeans"),
            "density_cluster": labels_table_name("dbscan"),
            "hierarchy_cluster": labels_table_name("hierarchical"),
            "time_cluster": TEMPORAL_LABELS_TABLE,
        }
        result_df = self.features.select("id", "case_number", "severity")
        for label_column, table in label_tables.items():
            result_df = result_df.join(
                self.workspace.read_table(table).select(
                    "id", F.col("cluster").alias(label_column)
                ),
                "id",
            )
        return result_df.join(self.workspace.read_table(PROJECTION_TABLE), "id")


def train_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    resume: bool = True,
    diagnostics: bool = False,
) -> DataFrame:
    """Run cleaning, feature engineering, clustering, projection and run export, then publish the geographic model.

    The first failure raises a `StageError` naming the stage. Progress is saved after every stage, so rerunning
    with the same directories resumes an incomplete run unless `resume` is False. `diagnostics` adds the
    geographic and temporal elbow sweeps.
    """
    workspace = Workspace.open(spark, out_dir)
    progress = {
        "training_id": uuid.uuid4().hex,
        "data_dir": str(data_dir),
        "finished": [],
        "is_complete": False,
    }
    if resume and workspace.has(PROGRESS_DOCUMENT):
        saved_progress = workspace.read_document(PROGRESS_DOCUMENT)
        if (
            saved_progress["data_dir"] == progress["data_dir"]
            and not saved_progress["is_complete"]
        ):
            progress = saved_progress
    workspace.write_document(PROGRESS_DOCUMENT, progress)

    training = Training(data_dir, RunLog(workspace, progress["training_id"]))
    stages = training.stages(diagnostics)
    for name in [name for name in stages if name not in progress["finished"]]:
        logger.info("Starting stage %s", name)
        try:
            stages[name]()
        except Exception as error:
            raise StageError(name, error) from error
        progress["finished"].append(name)
        progress["is_complete"] = stages.keys() <= set(progress["finished"])
        workspace.write_document(PROGRESS_DOCUMENT, progress)
    return training.results()


def retrain_on_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain and publish the geographic model if new feed incidents show significant geographic drift.

    The model and snapshot are promoted only after both are built, so an interrupted run leaves the previous ones
    usable. Returns the active centroids with the number of historical and new incidents assigned to each.
    """
    run_log = RunLog(Workspace.open(spark, out_dir))
    points_df = _union_history_and_new_points(spark, data_dir)
    drift_results = (
        drift.run_drift_tests(
            drift.overall_counts(points_df, drift.location_features())
        )
        .toArrow()
        .to_pylist()
    )
    should_retrain = any(
        result["p_value"] < drift.RETRAIN_P_VALUE for result in drift_results
    )
    run_log.workspace.write_document(
        "drift/retraining_decision.json",
        {"retrain": should_retrain, "tests": drift_results},
    )
    if should_retrain:
        centroids = geo_clustering.fit_geo_centroids(Places.of(points_df))
        profiles = geo_clustering.compute_cluster_profiles(
            points_df, centroids, data_dir
        )
        snapshot = drift.create_snapshot(
            filter_valid_dates(points_df), run_log.workspace
        )
        publish(run_log.workspace, run_log.training_id, centroids, profiles)
        drift.promote_snapshot(snapshot, run_log.workspace)
        cluster_sizes = {
            cluster_id: profile["crime_count"]
            for cluster_id, profile in profiles.items()
        }
    else:
        centroids = load_geo_model(spark, data_dir)
        cluster_sizes = dict(
            with_nearest_centre(points_df, centroids)
            .groupBy("cluster_id")
            .count()
            .collect()
        )
    rows = [
        (cluster_id, *centroid, cluster_sizes.get(cluster_id, 0), should_retrain)
        for cluster_id, centroid in zip(centroids.ids, centroids.points)
    ]
    schema = "cluster_id bigint, latitude double, longitude double, n_points bigint, retrained boolean"
    return create_local_dataframe(spark, rows, schema)


def _union_history_and_new_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union in-city points from the archive and from the latest feed record per new ID (flagged `is_current`)."""
    columns = ["id", "date", "primary_type", "arrest", *COORDINATES]
    history_df = read_table(spark, data_dir, "incidents")
    feed_df = read_table(spark, data_dir, "incident_feed")
    latest_df = first_per_group(
        feed_df, ["id"], [F.desc("received_at"), F.desc("message_id")]
    )
    new_df = stage(
        anti_join_archive(
            latest_df.filter(in_city_bounds()).select(*columns), history_df, "id"
        )
    )
    return union_samples(history_df.filter(in_city_bounds()).select(*columns), new_df)
