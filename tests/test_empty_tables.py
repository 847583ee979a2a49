"""Jobs must handle empty input tables so that scheduled runs succeed on days with no data."""

import pytest

from blotter.jobs import JOBS
from tests.tables import write_tables

FACT_TABLES = (
    "incidents",
    "incident_feed",
    "export_lines",
    "api_requests",
    "serving_events",
    "drift_counters",
    "experiment_runs",
)

# Reports that return a fixed set of rows even on empty input; all other jobs return no rows.
EXPECTED_ROW_COUNTS = {
    "acquire_training_set": 1,
    "approx_coordinate_drift": 2,
    "approx_geo_silhouette": 3,
    "audit_export_files": 16,
    "category_drift": 2,
    "cleaning_report": 1,
    "cluster_hour_profile": 96,
    "cluster_risk_profile": 26,
    "dashboard_kpis": 1,
    "diagnose_raw_columns": 22,
    "drift_report": 4,
    "feature_checks": 10,
    "feature_correlations": 91,
    "geo_cluster_quality": 3,
    "geo_model_comparison": 3,
    "model_profile_sync": 27,
    "pca_loadings": 42,
    "pick_export_source": 6,
    "quality_expectations": 13,
    "refit_geo_centroids": 8,
    "retrain_on_drift": 8,
    "severity_band_report": 3,
    "snapshot_drift_report": 4,
    "temporal_cluster_quality": 1,
    "temporal_cluster_summary": 4,
    "type_share_top_ten": 1,
    "weekday_hour_heatmap": 7,
}


@pytest.fixture(scope="module")
def empty_dir(tiny_dir, tmp_path_factory):
    return write_tables(
        tiny_dir, tmp_path_factory.mktemp("empty"), **dict.fromkeys(FACT_TABLES, [])
    )


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_job_returns_expected_row_count_on_empty_input(job_results, name, tables):
    assert job_results[name, tables].result().num_rows == EXPECTED_ROW_COUNTS.get(
        name, 0
    )
