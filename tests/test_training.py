"""End-to-end tests for the training pipeline and the downstream jobs that consume its artifacts."""

import json
from datetime import datetime, timedelta

import numpy as np
import pytest
from pytest import approx

from blotter.errors import MissingArtifactError, StageError
from blotter.plans import drift, experiments, scoring, training, zones
from blotter.plans.cleaning_sql import CLEAN_INCIDENTS
from blotter.plans.inputs_sql import IN_CITY, DISTINCT_MESSAGES, filter_valid_dates_sql
from blotter.plans.time_patterns import DAY_PARTS
from blotter.streaming.live_scoring import stream_score_with_reload
from tests import brute_force
from tests.brute_force import positions, query
from tests.compare import assert_same_rows
from tests.tables import (
    NOON,
    make_incident,
    read_published_models,
    read_arrow_table,
    write_part_file,
    write_tables,
)


@pytest.fixture(scope="module")
def models_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("trained")


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, models_dir):
    return (
        training.train_all_stages(spark, awkward_dir, models_dir, diagnostics=True)
        .toArrow()
        .sort_by("id")
    )


def read_published_centroids(models_dir) -> np.ndarray:
    return np.array(read_published_models(models_dir)[-1]["centres"]["points"])


def test_every_cleaned_row_has_cluster_labels_and_pca_components(
    awkward_dir, models_dir, trained
):
    cleaned = query(f"{CLEAN_INCIDENTS} ORDER BY id", awkward_dir)
    result = trained.to_pandas()
    points = positions(cleaned)
    components = result[["pc1", "pc2", "pc3"]].to_numpy()
    assert result.id.tolist() == cleaned.id.tolist()
    assert result.drop(columns="case_number").notna().all(axis=None)
    assert (
        result.geo_cluster.tolist()
        == brute_force.assign_nearest_centroid(
            points, read_published_centroids(models_dir)
        ).tolist()
    )
    assert result.density_cluster.tolist() == brute_force.dbscan(points, 0.008, 100)[1]
    assert (set(result.hierarchy_cluster), set(result.time_cluster)) == (
        set(range(8)),
        set(range(4)),
    )
    assert np.allclose(
        components.T @ components / len(result),
        np.diag(np.sort(components.var(axis=0))[::-1]),
    )


def test_failed_run_reports_and_resumes_from_failed_stage(
    spark, awkward_dir, trained, tmp_path, monkeypatch
):
    original_fit = training.run_temporal_kmeans

    def fit_then_crash(*args):
        original_fit(*args)
        raise OSError("lost before the stage was marked")

    with monkeypatch.context() as patch, pytest.raises(
        StageError, match="temporal_kmeans"
    ):
        patch.setattr(training, "run_temporal_kmeans", fit_then_crash)
        training.train_all_stages(spark, awkward_dir, tmp_path)
    assert not (tmp_path / "exports").exists() and not read_published_models(tmp_path)
    cleaned_files = sorted((tmp_path / "cleaned/incidents").iterdir())

    assert_same_rows(
        training.train_all_stages(spark, awkward_dir, tmp_path).toArrow(), trained
    )
    assert sorted((tmp_path / "cleaned/incidents").iterdir()) == cleaned_files
    exported_runs = sorted(
        row.run_name
        for row in spark.read.json(str(tmp_path / "exports/runs")).collect()
    )
    assert exported_runs == [
        "geo_dbscan",
        "geo_hierarchical",
        "geo_kmeans",
        "pca",
        "temporal_kmeans",
    ]


@pytest.mark.usefixtures("trained")
def test_trained_models_score_requests(spark, awkward_dir, models_dir, tmp_path):
    geo_scores = scoring.score_geo_requests(
        spark, awkward_dir, models_dir=models_dir
    ).toPandas()
    expected = brute_force.assign_nearest_centroid(
        geo_scores[["lat", "lon"]].to_numpy(), read_published_centroids(models_dir)
    )
    assert geo_scores.cluster_id.tolist() == expected.tolist()
    assert set(geo_scores.status) == {"ok"}
    temporal_scores = scoring.score_temporal_requests(
        spark, awkward_dir, models_dir=models_dir
    ).toPandas()
    assert set(temporal_scores.cluster_label) <= set(DAY_PARTS)
    with pytest.raises(MissingArtifactError):
        scoring.score_geo_requests(spark, awkward_dir, models_dir=tmp_path)


@pytest.mark.usefixtures("trained")
def test_live_scoring_switches_to_published_model(
    spark, awkward_dir, models_dir, tmp_path
):
    model = read_published_models(models_dir)[-1]
    request = {"endpoint": "geographic", "body": '{"lat": 41.8, "lon": -87.7}'}
    live_from = datetime.fromisoformat(model["live_from"])
    requests = [
        request
        | {"request_id": n, "received_at": live_from + timedelta(microseconds=n)}
        for n in (-1, 0)
    ]
    data_dir = write_tables(
        awkward_dir, tmp_path, api_requests=requests, geo_centroids=[]
    )
    scores = sorted(
        stream_score_with_reload(spark, data_dir, models_dir=str(models_dir)).collect()
    )
    assert [(row.model_version, row.status) for row in scores] == [
        (None, "no_model"),
        (model["version"], "ok"),
    ]


@pytest.mark.usefixtures("trained")
def test_experiment_reports_read_logged_training_metrics(
    spark, awkward_dir, models_dir
):
    comparison_rows = experiments.run_comparison(
        spark, awkward_dir, models_dir
    ).collect()
    logged_metrics = {
        row.run_name: row.metric for row in comparison_rows if row.value is not None
    }
    assert logged_metrics == {
        name: metric
        for name, metric in experiments.PRIMARY_METRICS.items()
        if name != "tsne"
    }
    assert (
        experiments.logged_elbow_curves(spark, awkward_dir, models_dir).dropna().count()
        == 14 + 7
    )
    assert (
        experiments.reproducibility_check(spark, awkward_dir, models_dir=models_dir)
        .dropna()
        .count()
        == 8
    )


def test_hotspot_cards_use_saved_clusters_and_exclude_noise(
    spark, awkward_dir, models_dir, trained
):
    cards_df = zones.hotspot_cards(
        spark, awkward_dir, cards=99, models_dir=models_dir, algorithm="dbscan"
    )
    counts = {
        row.cluster_id: row.crime_count
        for row in cards_df.collect()
        if row.crime_filter == zones.ALL_TYPES
    }
    assert (
        counts == trained.to_pandas().density_cluster.value_counts().drop(-1).to_dict()
    )


@pytest.mark.usefixtures("trained")
@pytest.mark.parametrize("from_training", [True, False])
def test_drift_report_compares_feed_with_snapshot(
    spark, awkward_dir, models_dir, from_training
):
    baseline = query(
        CLEAN_INCIDENTS if from_training else "FROM drift_snapshot", awkward_dir
    )
    feed = query(
        f"FROM {filter_valid_dates_sql(DISTINCT_MESSAGES)} WHERE {IN_CITY}", awkward_dir
    )
    report_df = drift.snapshot_drift_report(
        spark, awkward_dir, models_dir if from_training else None
    )
    rows_by_feature = {row.feature: row for row in report_df.collect()}
    for feature, column in (
        ("latitude", "latitude"),
        ("longitude", "longitude"),
        ("hour_of_day", "hour"),
    ):
        baseline_values = baseline[column].dropna()
        expected_ks = brute_force.ks_statistic(
            baseline_values, feed[column].astype(baseline_values.dtype)
        )
        assert rows_by_feature[feature][1:4] == (
            len(baseline_values),
            len(feed),
            approx(expected_ks, abs=5e-5),
        )
        assert (rows_by_feature[feature].method, rows_by_feature[feature].skipped) == (
            "kolmogorov_smirnov",
            False,
        )


def test_drift_report_runs_without_archive_and_flags_skipped_features(
    spark, tiny_dir, tmp_path
):
    for name, rows in (
        ("drift_snapshot", None),
        ("incident_feed", make_feed_messages(41.95, 9)),
    ):
        table = read_arrow_table(tiny_dir, name)
        write_part_file(tmp_path, name, rows or table.to_pylist(), table.schema)
    report_df = (
        drift.snapshot_drift_report(spark, str(tmp_path))
        .orderBy("feature")
        .select("method", "skipped")
    )
    assert report_df.collect() == [
        ("rate_shift", False),
        *[("kolmogorov_smirnov", True)] * 3,
    ]


def make_feed_messages(latitude: float, count: int) -> list[dict]:
    return [
        make_incident(n, message_id=n, received_at=NOON, latitude=latitude + n / 1e4)
        for n in range(count)
    ]


def test_significant_drift_retrains_and_publishes_zone_model(spark, tiny_dir, tmp_path):
    feed = make_feed_messages(41.95, 200)
    data_dir = write_tables(tiny_dir, tmp_path / "tables", incident_feed=feed * 2)
    active_zones = training.retrain_on_drift(spark, data_dir, tmp_path).toPandas()
    points = np.vstack(
        [
            brute_force.read_city_coordinates(data_dir),
            [(m["latitude"], m["longitude"]) for m in feed],
        ]
    )
    centroids = positions(active_zones)
    assert active_zones.retrained.all() and np.array_equal(
        centroids, read_published_centroids(tmp_path)
    )
    assert (
        active_zones.n_points.tolist()
        == np.bincount(brute_force.assign_nearest_centroid(points, centroids)).tolist()
    )
    assert brute_force.inertia(points, centroids) <= 1.03 * brute_force.best_inertia(
        points, 8
    )
    snapshot_path = json.loads((tmp_path / drift.SNAPSHOT_DOCUMENT).read_text())[
        "table"
    ]
    assert (
        spark.read.parquet(str(tmp_path / snapshot_path))
        .where("primary_type = 'SWINDLING' AND id < 200")
        .count()
        == 200
    )
    decision = json.loads((tmp_path / "drift/retraining_decision.json").read_text())
    assert decision["retrain"]
    assert [(test["n_cur"], test["p_value"] < 0.01) for test in decision["tests"]] == [
        (200, True)
    ] * 2


def test_corrections_and_superseded_messages_do_not_trigger_retraining(
    spark, tiny_dir, tmp_path
):
    existing_ids = query("SELECT id FROM incidents LIMIT 50", tiny_dir).id
    corrections = [
        message | {"id": id_, "message_id": -id_}
        for message, id_ in zip(make_feed_messages(41.95, 50), existing_ids)
    ]
    out_of_bounds_updates = [
        message | {"message_id": 900 + message["id"]}
        for message in make_feed_messages(0.0, 50)[9:]
    ]
    feed = corrections + make_feed_messages(41.95, 50) + out_of_bounds_updates
    data_dir = write_tables(tiny_dir, tmp_path / "tables", incident_feed=feed)
    active_zones = training.retrain_on_drift(spark, data_dir, tmp_path).toPandas()
    deployed_centroids = query(
        "FROM geo_centroids WHERE model_version = 'v1' ORDER BY cluster_id", data_dir
    )
    assert not active_zones.retrained.any() and not (tmp_path / "models").exists()
    assert np.array_equal(positions(active_zones), positions(deployed_centroids))
    assert (
        active_zones.n_points.sum()
        == len(brute_force.read_city_coordinates(data_dir)) + 9
    )
