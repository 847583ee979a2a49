"""Tests that model publishing is durable, atomic, and never a side effect of another job."""

from datetime import datetime, timedelta

import pytest

from blotter.operators.centres import Centres
from blotter.plans import drift, geo_clustering, inputs, training, zones
from blotter.plans.releases import Releases, publish
from blotter.settings import COORDINATES
from blotter.sources.workspace import Workspace
from blotter.streaming.live_scoring import stream_score_with_reload
from tests.compare import assert_same_rows, run_sql, get_job_sql
from tests.tables import (
    NOON,
    make_incident,
    read_published_models,
    read_arrow_table,
    write_part_file,
    write_tables,
)


def publish_single_cluster_model(workspace: Workspace, version: str) -> None:
    centroids = Centres.from_document(
        {"columns": COORDINATES, "ids": [0], "points": [41.8, -87.7]}
    )
    publish(workspace, version, centroids, {})


def fail(*_):
    raise OSError("the step failed")


def test_late_request_is_scored_by_version_live_at_request_time(
    spark, tiny_dir, tmp_path
):
    for version in ("first", "second", "first"):
        publish_single_cluster_model(Workspace.open(spark, tmp_path), version)
    release_times = [
        datetime.fromisoformat(model["live_from"])
        for model in read_published_models(tmp_path)
    ]
    body = '{"lat": 41.8, "lon": -87.7}'
    requests = [
        {"request_id": n, "received_at": ts, "endpoint": "geographic", "body": body}
        for n, ts in enumerate(release_times)
    ]
    data_dir = write_tables(tiny_dir, tmp_path / "tables", api_requests=requests)
    scores_df = stream_score_with_reload(spark, data_dir, models_dir=str(tmp_path))
    assert [row.model_version for row in sorted(scores_df.collect())] == [
        "first",
        "second",
    ]
    live_releases = Releases.live_between(
        spark,
        data_dir,
        Workspace.open(spark, tmp_path),
        release_times[0],
        release_times[0],
    )
    assert list(live_releases.centres) == ["first"]


def test_model_comparison_requires_only_incidents_and_does_not_publish(
    spark, tiny_dir, tmp_path
):
    incidents = read_arrow_table(tiny_dir, "incidents")
    write_part_file(tmp_path, "incidents", incidents.to_pylist(), incidents.schema)
    publish_single_cluster_model(Workspace.open(spark, tmp_path), "live")
    assert (
        geo_clustering.geo_model_comparison(spark, str(tmp_path), tmp_path).count() == 3
    )
    assert [model["version"] for model in read_published_models(tmp_path)] == ["live"]


def test_failed_training_does_not_publish(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(geo_clustering, "cluster_shapes", fail)
    with pytest.raises(OSError):
        geo_clustering.train_geo_kmeans(spark, tiny_dir, tmp_path)
    assert not read_published_models(tmp_path)


def test_failed_retraining_leaves_model_and_baseline_unchanged(
    spark, tiny_dir, tmp_path, monkeypatch
):
    feed = [
        make_incident(n, message_id=n, received_at=NOON, latitude=41.95)
        for n in range(200)
    ]
    data_dir = write_tables(tiny_dir, tmp_path / "tables", incident_feed=feed)
    drift.reference_snapshot(spark, data_dir, tmp_path, size=50)
    monkeypatch.setattr(training, "publish", fail)
    with pytest.raises(OSError):
        training.retrain_on_drift(spark, data_dir, tmp_path)
    assert not read_published_models(tmp_path)
    assert {
        row.n_ref
        for row in drift.snapshot_drift_report(spark, data_dir, tmp_path).collect()
    } == {50}


def test_scoring_does_not_load_unused_model_versions(
    spark, tiny_dir, tmp_path, monkeypatch
):
    centroids = read_arrow_table(tiny_dir, "geo_centroids").to_pylist()
    old_centroids = [
        centroid
        | {
            "model_version": f"old{n}",
            "live_from": NOON + timedelta(days=n + 2),
            "latitude": 41.6 + n / 3_000,
        }
        for n in range(1_000)
        for centroid in centroids
        if centroid["model_version"] == "v1"
    ]
    data_dir = write_tables(tiny_dir, tmp_path, geo_centroids=centroids + old_centroids)
    all_versions_job = zones.model_profile_sync
    assert_same_rows(
        all_versions_job(spark, data_dir).toArrow(),
        run_sql(get_job_sql(all_versions_job), data_dir),
    )
    monkeypatch.setattr(inputs, "MAX_CENTRES", len(centroids))
    for job in (zones.assign_geo_clusters, stream_score_with_reload):
        assert_same_rows(
            job(spark, data_dir).toArrow(), run_sql(get_job_sql(job), data_dir)
        )
