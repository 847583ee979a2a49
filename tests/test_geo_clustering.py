import json

import numpy as np
import pytest
from pytest import approx

from blotter.operators import bounded, dbscan, neighbours, silhouette, ward
from blotter.plans import geo_clustering, zones
from tests import brute_force
from tests.brute_force import read_city_coordinates, positions, query
from tests.tables import make_incident, read_published_models, write_tables


def collect_sorted_by_id(df):
    return df.toArrow().sort_by("id").to_pandas()


def write_tables_with_points(points, tiny_dir, output_dir) -> str:
    rows = [
        make_incident(i, latitude=lat, longitude=lon)
        for i, (lat, lon) in enumerate(points)
    ]
    return write_tables(tiny_dir, output_dir, incidents=rows)


def make_clustered_points(seed: int) -> np.ndarray:
    """Generate blobs of widely varying density, a thin chain, noise and one address with a third of all points."""
    rng = np.random.default_rng(seed)
    blobs = [
        rng.normal(rng.uniform(0, 0.08, 2), stddev, (120, 2))
        for stddev in (1e-5, 0.002, 0.004, 0.008)
    ]
    chain = np.linspace((0, 0.1), (0.12, 0.11), 150)
    offsets = np.vstack(
        [*blobs, chain, rng.uniform(0, 0.12, (500, 2)), np.full((560, 2), 0.05)]
    )
    return rng.permutation(offsets + (41.7, -87.8))


@pytest.mark.parametrize(("seed", "min_points"), [(1, 9), (2, 15), (3, 1), (4, 5_000)])
def test_dbscan_matches_brute_force(spark, tiny_dir, tmp_path, seed, min_points):
    points = make_clustered_points(seed)
    data_dir = write_tables_with_points(points, tiny_dir, tmp_path)
    actual = collect_sorted_by_id(
        geo_clustering.geo_density_clusters(spark, data_dir, min_points=min_points)
    )
    assert (actual.role.tolist(), actual.cluster.tolist()) == brute_force.dbscan(
        points, 0.008, min_points
    )


def test_neighbour_counts_and_dbscan_are_exact_with_sharding_and_no_broadcast(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "PROBES_PER_TASK", 40)
    monkeypatch.setattr(neighbours, "POINTS_PER_TASK", 90)
    monkeypatch.setattr(neighbours, "PAIRS_PER_BLOCK", 50)
    monkeypatch.setattr(dbscan, "BLOCK_SIDE", 5)
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    points = make_clustered_points(5)
    data_dir = write_tables_with_points(points, tiny_dir, tmp_path)
    counts = collect_sorted_by_id(geo_clustering.neighbour_counts(spark, data_dir))
    assert (
        counts.n_neighbours.tolist()
        == (brute_force.distances(points, points) <= 0.008).sum(axis=1).tolist()
    )
    actual = collect_sorted_by_id(
        geo_clustering.geo_density_clusters(spark, data_dir, min_points=9)
    )
    assert (actual.role.tolist(), actual.cluster.tolist()) == brute_force.dbscan(
        points, 0.008, 9
    )


def test_points_exactly_one_radius_apart_are_neighbours(spark, tiny_dir, tmp_path):
    radius = 2**-7
    lattice = [
        (41.75 + i * radius, -87.75 + j * radius) for i in range(3) for j in range(3)
    ]
    counts = collect_sorted_by_id(
        geo_clustering.neighbour_counts(
            spark, write_tables_with_points(lattice, tiny_dir, tmp_path), radius=radius
        )
    )
    assert counts.n_neighbours.tolist() == [3, 4, 3, 4, 5, 4, 3, 4, 3]


def test_kmeans_converges_with_low_inertia_and_is_deterministic(
    spark, awkward_dir, tmp_path
):
    labels = collect_sorted_by_id(
        geo_clustering.train_geo_kmeans(spark, awkward_dir, tmp_path)
    )
    points = positions(labels)
    clusters = labels.cluster.to_numpy()
    (model,) = read_published_models(tmp_path)
    centroids = np.array(model["centres"]["points"])
    assert np.array_equal(points, read_city_coordinates(awkward_dir))
    assert np.array_equal(
        clusters, brute_force.assign_nearest_centroid(points, centroids)
    )
    assert np.array_equal(labels[["centre_lat", "centre_lon"]], centroids[clusters])
    assert positions(labels.groupby("cluster").mean(numeric_only=True)) == approx(
        centroids, abs=0.00025
    )
    assert brute_force.inertia(points, centroids) <= 1.02 * brute_force.best_inertia(
        points, 8
    )
    assert [zone["crime_count"] for zone in model["profile"].values()] == np.bincount(
        clusters
    ).tolist()

    metrics = json.loads((tmp_path / "geographic/kmeans_metrics.json").read_text())
    assert metrics["inertia"] == approx(brute_force.inertia(points, centroids))
    assert collect_sorted_by_id(
        geo_clustering.train_geo_kmeans(spark, awkward_dir, tmp_path)
    ).equals(labels)


def test_ward_is_exact_when_every_point_has_its_own_cell(spark, tiny_dir, tmp_path):
    points = (
        np.random.default_rng(0)
        .uniform((41.6, -87.9), (42.0, -87.5), (40, 2))
        .repeat([1, 3] * 20, axis=0)
    )
    labels = collect_sorted_by_id(
        geo_clustering.geo_hierarchical_clusters(
            spark, write_tables_with_points(points, tiny_dir, tmp_path)
        )
    )
    assert sorted(labels.groupby("cluster").id.agg(list)) == brute_force.ward(points, 8)


@pytest.mark.parametrize("seed", range(4))
def test_ward_has_low_inertia_on_skewed_data(spark, tiny_dir, tmp_path, seed):
    uniform_points = np.random.default_rng(seed).uniform(
        (41.6, -87.9), (42.0, -87.5), (600, 2)
    )
    points = np.vstack([uniform_points, np.full((900, 2), (41.8, -87.7))])
    labels = collect_sorted_by_id(
        geo_clustering.geo_hierarchical_clusters(
            spark, write_tables_with_points(points, tiny_dir, tmp_path)
        )
    )
    assert brute_force.compute_inertia(
        points, labels.cluster.to_numpy()
    ) <= 1.25 * brute_force.best_inertia(points, 8)


@pytest.mark.parametrize(
    "job", [geo_clustering.train_geo_kmeans, geo_clustering.geo_hierarchical_clusters]
)
@pytest.mark.parametrize(
    ("n_positions", "gap"), [(0, 1e-5), (1, 1e-5), (8, 1e-5), (8, 1e-13)]
)
def test_up_to_k_distinct_points_get_separate_clusters_at_any_spacing(
    spark, tiny_dir, tmp_path, job, n_positions, gap
):
    points = [(41.8 + gap * i, -87.7) for i in range(n_positions)] * 3
    labels = collect_sorted_by_id(
        job(spark, write_tables_with_points(points, tiny_dir, tmp_path))
    )
    assert sorted(labels.cluster) == sorted(list(range(n_positions)) * 3)


def test_model_comparison_metrics_match_saved_labels(spark, small_dir, tmp_path):
    rows = {
        row.algorithm: row
        for row in geo_clustering.geo_model_comparison(
            spark, small_dir, tmp_path
        ).collect()
    }
    inertia_by_algorithm = {}
    for algorithm, row in rows.items():
        labels = collect_sorted_by_id(
            spark.read.parquet(str(tmp_path / zones.labels_table_name(algorithm)))
        )
        members = labels[labels.cluster >= 0]
        points = positions(members)
        clusters = members.cluster.to_numpy()
        assert (row.n_points, row.n_clusters) == (len(labels), len(set(clusters)))
        assert row.noise_count == len(labels) - len(members)
        assert row.silhouette == approx(
            brute_force.silhouettes(points, clusters).mean(), abs=0.01
        )
        if algorithm != "dbscan":
            assert row.davies_bouldin == approx(
                brute_force.davies_bouldin(points, clusters)
            )
        inertia_by_algorithm[algorithm] = brute_force.compute_inertia(points, clusters)
    assert inertia_by_algorithm["hierarchical"] <= 1.3 * inertia_by_algorithm["kmeans"]
    assert len(list((tmp_path / "runs").glob("*.json"))) == 3


def test_ward_on_uniform_data_is_a_valid_dendrogram_cut_with_low_inertia(
    spark, tiny_dir, tmp_path
):
    points = np.random.default_rng(0).uniform((41.6, -87.9), (42.0, -87.5), (3_000, 2))
    data_dir = write_tables_with_points(points, tiny_dir, tmp_path)
    clusters = collect_sorted_by_id(
        geo_clustering.geo_hierarchical_clusters(spark, data_dir)
    ).cluster.to_numpy()
    assert brute_force.compute_inertia(
        points, clusters
    ) <= 1.3 * brute_force.best_inertia(points, 8)

    _, cell_ids = np.unique(
        np.floor(points / zones.GRID_CELL_SIZE), axis=0, return_inverse=True
    )
    weights = np.bincount(cell_ids)
    means = np.column_stack(
        [np.bincount(cell_ids, axis) / weights for axis in points.T]
    )
    leaf_assignments = (
        ward.assign_leaves(means, weights, trial)[cell_ids]
        for trial in reversed(range(1 + len(ward.SHIFTED_CELL_SIZES)))
    )
    compatible_assignments = (
        leaves
        for leaves in leaf_assignments
        if len(set(zip(leaves, clusters))) == leaves.max() + 1
    )
    assert any(
        len(set(zip(brute_force.run_ward_linkage(points, leaves, 8), clusters))) == 8
        for leaves in compatible_assignments
    )


def test_silhouette_of_many_hotspots_on_snapped_addresses(spark, tiny_dir, tmp_path):
    hotspots = np.array(
        [
            (41.6505 + 0.01875 * i, -87.8495 + 0.01875 * j)
            for i in range(15)
            for j in range(15)
        ]
    )
    points = np.vstack(
        [hotspots.repeat(95, axis=0), (hotspots + 0.005).repeat(5, axis=0)]
    )
    comparison_df = geo_clustering.geo_model_comparison(
        spark, write_tables_with_points(points, tiny_dir, tmp_path)
    )
    row = comparison_df.where("algorithm = 'dbscan'").first()
    assert (row.n_clusters, row.silhouette) == (225, approx(0.959, abs=0.001))


def test_small_weighted_sample_approximates_silhouette_on_skewed_data(
    spark, awkward_dir, monkeypatch
):
    exact = (
        zones.approx_geo_silhouette(spark, awkward_dir).dropna().toPandas().silhouette
    )
    monkeypatch.setattr(silhouette, "PROBES", 600)
    estimated = (
        zones.approx_geo_silhouette(spark, awkward_dir).dropna().toPandas().silhouette
    )
    assert estimated.tolist() == approx(
        exact.tolist(), abs=0.02
    ) and not estimated.equals(exact)


def test_elbow_sweep_reports_low_inertia_fits_with_correct_metrics(spark, tiny_dir):
    points = read_city_coordinates(tiny_dir)
    sweep = geo_clustering.geo_elbow_sweep(spark, tiny_dir).toPandas()
    assert sorted(set(sweep.k)) == list(range(2, 16))
    for k, fit in sweep.groupby("k"):
        centroids = fit[["centre_lat", "centre_lon"]].to_numpy()
        clusters = brute_force.assign_nearest_centroid(points, centroids)
        assert fit.n_points.tolist() == np.bincount(clusters).tolist()
        assert fit.inertia.max() == approx(brute_force.inertia(points, centroids))
        assert fit.inertia.max() <= 1.05 * brute_force.best_inertia(points, k)
        assert fit.silhouette.max() == approx(
            brute_force.silhouettes(points, clusters).mean(), abs=0.01
        )
    assert set(sweep[sweep.is_best].k) == {sweep.k[sweep.silhouette.idxmax()]}


def read_released_centroids(data_dir: str, version: str) -> np.ndarray:
    return positions(
        query(
            f"FROM geo_centroids WHERE model_version = '{version}' ORDER BY cluster_id",
            data_dir,
        )
    )


def test_refit_matches_reference_lloyd_kmeans(spark, awkward_dir):
    points = read_city_coordinates(awkward_dir)
    initial_centroids = read_released_centroids(awkward_dir, "v1")
    centroids, iterations = brute_force.run_lloyd_kmeans(
        points, initial_centroids, tolerance=0.0001
    )
    refit = zones.refit_geo_centroids(spark, awkward_dir).toPandas()
    assert positions(refit) == approx(centroids, abs=1e-10)
    assert set(refit["rounds"]) == {iterations}
    assert refit.moved.tolist() == approx(
        np.linalg.norm(centroids - initial_centroids, axis=1), abs=1e-10
    )
    assert (
        refit.n_points.tolist()
        == np.bincount(
            brute_force.assign_nearest_centroid(points, centroids), minlength=8
        ).tolist()
    )
    assert refit.inertia.sum() == approx(brute_force.inertia(points, centroids))


def test_estimated_silhouettes_are_close_to_exact(spark, awkward_dir):
    points = read_city_coordinates(awkward_dir)
    for row in zones.approx_geo_silhouette(spark, awkward_dir).collect():
        clusters = brute_force.assign_nearest_centroid(
            points, read_released_centroids(awkward_dir, row.model_version)
        )
        exact = (
            brute_force.silhouettes(points, clusters).mean()
            if len(set(clusters)) > 1
            else None
        )
        assert row[1:] == (
            len(points),
            len(set(clusters)),
            approx(exact, abs=0.005),
            (exact or 0) > 0.5,
        )


def test_silhouette_plot_scores_are_exact_within_sample(spark, awkward_dir):
    sample = collect_sorted_by_id(
        zones.silhouette_plot_sample(spark, awkward_dir, size=500)
    )
    assert len(sample) == 500
    assert sample.silhouette.tolist() == approx(
        brute_force.silhouettes(positions(sample), sample.cluster_id), abs=1e-9
    )
    assert (
        sample.place.tolist()
        == sample.groupby("cluster_id").silhouette.rank(method="first").tolist()
    )
    assert zones.silhouette_plot_sample(spark, awkward_dir, size=19).isEmpty()


def test_map_points_include_cluster_id_and_filtered_zone_count(spark, awkward_dir):
    population = collect_sorted_by_id(
        zones.zone_map_points(spark, awkward_dir, "SWINDLING", size=10_000)
    )
    sample = collect_sorted_by_id(
        zones.zone_map_points(spark, awkward_dir, "SWINDLING", size=50)
    )
    clusters = brute_force.assign_nearest_centroid(
        positions(population), read_released_centroids(awkward_dir, "v1")
    )
    assert set(population.primary_type) == {"SWINDLING"}
    assert population.cluster_id.tolist() == clusters.tolist()
    assert population.zone_count.tolist() == np.bincount(clusters)[clusters].tolist()
    assert len(sample.merge(population)) == 50
