import json

import numpy as np
import pytest
from pytest import approx

from blotter.plans import time_patterns
from tests import brute_force
from tests.tables import make_incident, write_tables


def test_temporal_clusters_are_near_optimal_and_match_saved_model(
    spark, awkward_dir, tmp_path
):
    labels = (
        time_patterns.train_temporal_kmeans(spark, awkward_dir, tmp_path)
        .toArrow()
        .sort_by("id")
    )
    points = brute_force.read_time_features(awkward_dir)
    clusters = labels["cluster"].to_numpy()
    centroids = np.array(
        json.loads((tmp_path / "models/temporal.json").read_text())["centres"]["points"]
    )
    assert np.array_equal(
        clusters, brute_force.assign_nearest_centroid(points, centroids)
    )
    assert brute_force.compute_inertia(
        points, clusters
    ) <= 1.02 * brute_force.best_inertia(points, 4)

    metrics = json.loads((tmp_path / "temporal/kmeans_metrics.json").read_text())
    assert metrics["is_sound"]
    assert metrics["silhouette"] == approx(
        brute_force.silhouettes(points, clusters).mean()
    )
    assert metrics["inertia"] == approx(brute_force.compute_inertia(points, clusters))


@pytest.mark.parametrize("n_slots", [0, 1, 4])
def test_training_on_too_few_incidents_assigns_labels_but_flags_model(
    spark, tiny_dir, tmp_path, n_slots
):
    rows = [
        make_incident(hour, date=f"05/01/2024 {hour:02d}:00:00 AM")
        for hour in range(1, n_slots + 1)
    ]
    data_dir = write_tables(tiny_dir, tmp_path / "tables", incidents=rows)
    labels_df = time_patterns.train_temporal_kmeans(spark, data_dir, tmp_path)
    assert sorted(row.cluster for row in labels_df.collect()) == list(range(n_slots))
    assert not json.loads((tmp_path / "temporal/kmeans_metrics.json").read_text())[
        "is_sound"
    ]
    assert time_patterns.temporal_elbow_sweep(spark, data_dir).count() == sum(
        range(2, n_slots + 1)
    )


def test_elbow_sweep_reports_near_optimal_fits_with_exact_silhouettes(spark, tiny_dir):
    points = brute_force.read_time_features(tiny_dir)
    sweep = time_patterns.temporal_elbow_sweep(spark, tiny_dir).toPandas()
    assert sorted(set(sweep.k)) == list(range(2, 9))
    assert set(sweep[sweep.is_chosen].k) == {4}
    for k, fit in sweep.groupby("k"):
        centroids = np.stack(fit.centre)
        clusters = brute_force.assign_nearest_centroid(points, centroids)
        assert fit.n_points.tolist() == np.bincount(clusters).tolist()
        assert fit.inertia.max() == approx(brute_force.inertia(points, centroids))
        assert fit.inertia.max() <= 1.02 * brute_force.best_inertia(points, k)
        assert fit.silhouette.max() == approx(
            brute_force.silhouettes(points, clusters).mean()
        )
