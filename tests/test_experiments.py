import json
from datetime import timedelta
from math import inf

import pytest

from blotter.errors import VerificationError
from blotter.plans import experiments
from tests.tables import NOON, write_tables


def run(
    run_id: str, run_name: str = "temporal_kmeans", days: int = 0, **metrics: float
) -> dict:
    return {
        "run_id": run_id,
        "experiment": "night_team",
        "run_name": run_name,
        "status": "FINISHED",
        "start_time": NOON + timedelta(days=days),
        "metrics": [
            {"name": f"metrics.{name}", "value": value}
            for name, value in metrics.items()
        ],
    }


def test_registry_adds_version_only_when_best_run_changes(spark, tiny_dir, tmp_path):
    first_dir = write_tables(tiny_dir, tmp_path / "first", experiment_runs=[run("a")])
    second_dir = write_tables(
        tiny_dir, tmp_path / "second", experiment_runs=[run("a"), run("b", days=1)]
    )
    for data_dir in (first_dir, first_dir, second_dir):
        experiments.best_runs(spark, data_dir, tmp_path)
    registry_df = spark.read.parquet(str(tmp_path / experiments.REGISTRY_TABLE))
    assert sorted(registry_df.collect()) == [
        ("night_team", "a", 1),
        ("night_team", "b", 2),
    ]


def test_exported_runs_are_sorted_and_store_metrics_as_json_objects(
    spark, awkward_dir, tmp_path
):
    runs_by_id = {
        row.run_id: row
        for row in experiments.export_runs(spark, awkward_dir, tmp_path).collect()
    }
    files = sorted((tmp_path / "exports/runs").glob("part-*"))
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    sort_keys = [(record["experiment"], record["run_name"]) for record in records]
    assert sort_keys == sorted(sort_keys) and len(records) == len(runs_by_id)
    for record in records:
        # JSON cannot represent infinity, so it is serialized as a string.
        metrics = {
            name: inf if value == "Infinity" else value
            for name, value in record["metrics"].items()
        }
        assert metrics == dict(runs_by_id[record["run_id"]].metrics)


def test_model_cards_format_best_runs(spark, tiny_dir, tmp_path):
    runs = [
        run("0123456789"),
        run("p", "pca", cumulative_variance=0.3592),
        run("g", "geo_dbscan", silhouette=0.41148),
    ]
    cards_df = experiments.best_model_cards(
        spark, write_tables(tiny_dir, tmp_path, experiment_runs=runs)
    )
    assert sorted(cards_df.collect()) == [
        ("0123456789", "Night Team", "Temporal Kmeans", "N/A", "N/A", "01234567..."),
        ("g", "Night Team", "Geo", "Silhouette: 0.4115", "N/A", "g..."),
        ("p", "Night Team", "Pca", "Cumulative Variance: 35.9%", "3", "p..."),
    ]


def test_strict_reproducibility_check_raises_with_failure_count(
    spark, tiny_dir, tmp_path
):
    data_dir = write_tables(
        tiny_dir, tmp_path, experiment_runs=[run("a", silhouette=0.3)]
    )
    with pytest.raises(VerificationError, match="1 of 2"):
        experiments.reproducibility_check(spark, data_dir, strict=True)


def make_boundary_runs() -> list[dict]:
    """Return six runs whose metrics all lie exactly on a boundary of their accepted range."""
    two_cluster_params = {"params": [{"name": "params.k", "value": "2"}]}
    return [
        run("k", "geo_kmeans", silhouette=0.35, davies_bouldin=1.2)
        | two_cluster_params,
        run("d", "geo_dbscan", noise_fraction=0.10, n_clusters=2),
        run("t", silhouette=0.45) | two_cluster_params | {"experiment": "night_other"},
        run("p", "pca", cumulative_variance=0.20),
        run("newer", "pca", days=1) | {"status": "FAILED"},
        run("tied", "pca"),
    ]


def test_release_gate_passes_when_all_stages_pass(spark, tiny_dir, tmp_path):
    data_dir = write_tables(tiny_dir, tmp_path, experiment_runs=make_boundary_runs())
    rows = (
        experiments.release_gate(spark, data_dir, team="night")
        .orderBy("stage")
        .collect()
    )
    assert [row[2:] for row in rows] == [
        (run_id, "passed", 0, 0, True) for run_id in (*"dkpt", None)
    ]
    with pytest.raises(VerificationError, match="no runs"):
        experiments.release_gate(spark, data_dir, team="day")


def test_release_gate_fails_and_reports_missing_stages_out_of_range_metrics_and_too_few_runs(
    spark, tiny_dir, tmp_path
):
    runs = [
        *make_boundary_runs()[1:4],
        run("q", "pca", days=1, cumulative_variance=0.81),
    ]
    data_dir = write_tables(tiny_dir, tmp_path, experiment_runs=runs)
    expected_message = (
        "geo_kmeans is absent; pca has cumulative_variance 0.81, not 0.2 to 0.8"
    )
    with pytest.raises(VerificationError, match=expected_message):
        experiments.release_gate(spark, data_dir, tmp_path, team="night")
    findings_df = spark.read.json(str(tmp_path / "release_gate")).select(
        "stage", "verdict", "value", "low"
    )
    expected = [
        ("geo_kmeans", "absent", None, None),
        ("pca", "failed", 0.81, 0.2),
        ("total_runs", "failed", 4, 6),
    ]
    assert sorted(findings_df.collect()) == expected
