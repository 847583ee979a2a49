"""Tests that the files each job writes to its output directory match its returned result."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest
from pytest import approx

from blotter.jobs import JOBS
from blotter.plans.features import MODEL_FEATURES, build_feature_matrix
from blotter.plans.scoring_sql import VALIDATE_REQUESTS
from tests import brute_force
from tests.compare import run_sql
from tests.tables import read_arrow_table


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return lambda job_name: JOBS[job_name](spark, awkward_dir, tmp_path).toPandas()


@pytest.fixture
def document(tmp_path):
    return lambda relative_path: json.loads((tmp_path / relative_path).read_text())


def read_json_lines(directory) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.glob("[!.]*.json")
        for line in file.read_text().splitlines()
    ]


def read_logged_metrics(out_dir) -> dict:
    (logged_run,) = read_json_lines(out_dir / "runs")
    return {
        metric["name"].removeprefix("metrics."): metric["value"]
        for metric in logged_run["metrics"]
    }


@pytest.mark.parametrize(
    ("name", "table", "endpoint"),
    [
        ("validate_requests", "requests/quarantine", None),
        ("score_geo_requests", "scoring/geographic_quarantine", "geographic"),
        ("score_temporal_requests", "scoring/temporal_quarantine", "temporal"),
        (
            "stream_score_with_reload",
            "live_scores/quarantine/through-0-level-0",
            "geographic",
        ),
    ],
)
def test_rejected_requests_are_quarantined_once_with_body_and_reason(
    run, awkward_dir, tmp_path, name, table, endpoint
):
    run(name)
    bodies = {
        row["request_id"]: row["body"]
        for row in read_arrow_table(awkward_dir, "api_requests").to_pylist()
    }
    validation_results = run_sql(VALIDATE_REQUESTS, awkward_dir).to_pylist()
    rejected = [
        row
        for row in validation_results
        if row["reason"] and endpoint in (None, row["endpoint"])
    ]
    saved = [
        (row["request_id"], row["body"], row["reason"])
        for row in pq.read_table(tmp_path / table).to_pylist()
    ]
    assert sorted(saved) == sorted(
        (row["request_id"], bodies[row["request_id"]], row["reason"])
        for row in rejected
    )


@pytest.mark.parametrize(
    ("name", "topic"),
    [("geo_elbow_sweep", "geographic"), ("temporal_elbow_sweep", "temporal")],
)
def test_elbow_sweep_saves_and_logs_curves(run, document, tmp_path, name, topic):
    curves = run(name).groupby("k", as_index=False).first()
    expected = {key: curves[key].tolist() for key in ("k", "inertia", "silhouette")}
    assert document(f"{topic}/elbow.json") == {
        **expected,
        "best_k": curves.k[curves.is_best].item(),
    }
    assert [
        read_logged_metrics(tmp_path)[f"inertia_k{k}"] for k in curves.k
    ] == expected["inertia"]


def test_saved_scaler_recovers_raw_features_from_z_scores(
    spark, awkward_dir, run, document
):
    z_scores = run("standardize_features").sort_values("id")
    scaler = document("features/scaler.json")
    raw_features = (
        build_feature_matrix(spark, awkward_dir)
        .toPandas()
        .sort_values("id")[list(MODEL_FEATURES)]
        .astype(float)
    )
    assert np.allclose(
        z_scores[scaler["features"]].to_numpy() * scaler["deviations"]
        + scaler["means"],
        raw_features,
    )


def test_risk_profiles_are_saved_by_version_and_cluster(run, document):
    profiles = run("cluster_risk_profile")
    saved = document("zones/risk_profiles.json")
    assert sum(map(len, saved.values())) == len(profiles)
    for row in profiles.itertuples():
        saved_profile = saved[row.model_version][str(row.cluster_id)]
        assert (saved_profile["crime_count"], saved_profile["risk_level"]) == (
            row.crime_count,
            row.risk_level,
        )


def test_cleaning_report_is_saved(run, document):
    (report,) = run("cleaning_report").to_dict("records")
    saved = document("cleaned/report.json")
    assert "season" in saved.pop("added_columns") and saved == report


def test_best_runs_are_exported(run, tmp_path):
    best_runs = run("best_runs")
    saved = [
        (row["experiment"], row["model"], row["run_id"])
        for row in read_json_lines(tmp_path / "exports/best_models")
    ]
    assert sorted(saved) == sorted(
        zip(best_runs.experiment, best_runs.model, best_runs.run_id)
    )


def test_dbscan_metrics_match_cluster_labels(run, document, tmp_path):
    clusters = run("geo_density_clusters").cluster
    saved = document("geographic/dbscan_metrics.json")
    is_noise = clusters < 0
    expected = {
        "n_clusters": clusters.max() + 1,
        "noise_count": is_noise.sum(),
        "noise_fraction": is_noise.mean(),
    }
    assert (
        expected.items() <= saved.items()
        and expected.items() <= read_logged_metrics(tmp_path).items()
    )


@pytest.mark.parametrize(
    ("name", "algorithm"),
    [("geo_hierarchical_clusters", "hierarchical"), ("train_geo_kmeans", "kmeans")],
)
def test_geo_clustering_metrics_match_cluster_labels(
    run, document, tmp_path, name, algorithm
):
    labels = run(name)
    saved = document(f"geographic/{algorithm}_metrics.json")
    points = brute_force.positions(labels)
    clusters = labels.cluster.to_numpy()
    assert saved["silhouette"] == approx(
        brute_force.silhouettes(points, clusters).mean()
    )
    assert saved["davies_bouldin"] == approx(
        brute_force.davies_bouldin(points, clusters)
    )
    assert read_logged_metrics(tmp_path).items() <= saved.items()


def test_pca_projection_saves_explained_variance_and_scatter_sample(
    run, document, tmp_path
):
    projection = run("pca_projection")
    saved = document("reduction/pca_metrics.json")
    variance_ratios = [
        projection[f"pc{component}"].var(ddof=0) / len(MODEL_FEATURES)
        for component in (1, 2, 3)
    ]
    assert [saved[f"variance_pc{component}"] for component in (1, 2, 3)] == approx(
        variance_ratios
    )
    assert (
        read_logged_metrics(tmp_path)["cumulative_variance"]
        == saved["cumulative_variance"]
        == approx(sum(variance_ratios))
    )
    assert len(
        pq.read_table(tmp_path / "reduction/scatter_sample")
        .to_pandas()
        .merge(projection)
    ) == len(projection)


def test_temporal_kmeans_saves_model_and_metrics(run, document, tmp_path):
    labels = run("train_temporal_kmeans")
    saved = document("temporal/kmeans_metrics.json")
    assert (saved["n_samples"], saved["n_clusters"]) == (
        len(labels),
        labels.cluster.nunique(),
    )
    assert np.shape(document("models/temporal.json")["centres"]["points"]) == (4, 7)
    assert read_logged_metrics(tmp_path).items() <= saved.items()
