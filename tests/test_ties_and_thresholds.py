"""Tests for tie-breaking and boundary conditions, using small inputs with hand-computed results."""

from datetime import timedelta

import pytest
from pytest import approx

from blotter.jobs import JOBS
from tests.tables import NOON, make_incident, write_tables


@pytest.fixture
def run(spark, tiny_dir, tmp_path_factory):
    def collect_sorted_rows(
        job_name: str, columns: str, **tables: list[dict]
    ) -> list[tuple]:
        result_df = JOBS[job_name](
            spark, write_tables(tiny_dir, tmp_path_factory.mktemp("case"), **tables)
        )
        return list(
            map(
                tuple,
                result_df.select(*columns.split()).orderBy(*columns.split()).collect(),
            )
        )

    return collect_sorted_rows


def numbered(*records: dict) -> list[dict]:
    return [
        make_incident(incident_id, **fields)
        for incident_id, fields in enumerate(records)
    ]


def test_iso_date_separator_must_be_uppercase_t_or_space(run):
    records = numbered(
        *({"date": f"2024-01-05{separator}10:00:00"} for separator in "T t")
    )
    assert run("parse_mixed_dates", "id form", incidents=records) == [
        (0, "iso"),
        (1, "iso"),
        (2, "unparsed"),
    ]


@pytest.mark.parametrize("name", ["dedupe_cases", "clean_incidents"])
def test_dedup_keeps_latest_record_then_smallest_id_and_groups_null_case_numbers(
    run, name
):
    latest_date = "05/01/2024 12:00:00 PM"
    duplicates = [
        {"case_number": "A", "date": date}
        for date in ("junk", "05/01/2024 12:00:00 AM", latest_date, latest_date)
    ]
    records = numbered(
        *duplicates, {"case_number": "a"}, {"case_number": None}, {"case_number": None}
    )
    assert run(name, "id", incidents=records) == [(2,), (4,), (5,)]


def test_even_count_median_averages_middle_values_and_overall_median_includes_imputed_rows(
    run,
):
    beat_latitudes = [(1, 41.0), (1, 42.0), (1, None), (2, 45.0), (3, None)]
    records = numbered(
        *({"beat": beat, "latitude": latitude} for beat, latitude in beat_latitudes)
    )
    imputed = run("impute_coordinates", "id latitude lat_source", incidents=records)
    assert (imputed[2], imputed[4]) == ((2, 41.5, "beat"), (4, 41.75, "overall"))


def test_mode_ties_break_by_smallest_value(run):
    areas = [(7, 9), (7, 8), (5, 4), (5, 3), (None, None)]
    records = numbered(*({"beat": beat, "ward": ward} for beat, ward in areas))
    assert run("impute_admin_areas", "id beat ward n_filled", incidents=records)[4] == (
        4,
        5,
        3,
        2,
    )


def test_district_ranking_requires_100_incidents_and_breaks_ties_by_smallest_district(
    run,
):
    district_counts = {12: 100, 3: 100, 1: 99, None: 1}
    records = numbered(
        *(
            {"district": district, "arrest": str(n % 2)}
            for district, count in district_counts.items()
            for n in range(count)
        )
    )
    records[-1]["arrest"] = " TRUE "
    ranking = run(
        "district_arrest_ranking",
        "place district arrest_pct overall_pct above_average",
        incidents=records,
    )
    assert ranking == [(1, 3, 50, 50, True), (2, 12, 50, 50, True)]


def test_peak_ties_break_by_earliest_hour_and_alphabetical_season(run):
    records = numbered(
        {"date": "12/01/2024 12:30:00 AM"}, {"date": "03/01/2024 11:30:00 PM"}
    )
    assert run(
        "dashboard_kpis", "peak_hour peak_season weekend_pct", incidents=records
    ) == [(0, "Spring", 50)]


def test_risk_thresholds_are_inclusive_and_distance_ties_break_by_smallest_cluster_id(
    run,
):
    centroids = [
        {
            "model_version": "v1",
            "cluster_id": n,
            "live_from": NOON,
            "latitude": 41.625 + n / 8,
        }
        for n in range(3)
    ]
    scores = [
        {"primary_type": primary_type, "severity": score}
        for primary_type, score in (("B", 8), ("A", 6))
    ]
    latitudes_and_types = [
        (41.625, "B"),
        (41.6875, "A"),
        (41.75, "A"),
        (41.75, "unlisted"),
    ]
    profiles = run(
        "cluster_risk_profile",
        "cluster_id crime_count avg_severity_score risk_level dominant_crime",
        incidents=numbered(
            *(
                {"latitude": latitude, "primary_type": primary_type}
                for latitude, primary_type in latitudes_and_types
            )
        ),
        geo_centroids=[centroid | {"longitude": -87.7} for centroid in centroids],
        severity_scores=scores,
    )
    assert profiles == [
        (0, 2, 7, "HIGH", "A"),
        (1, 2, 4, "MEDIUM", "A"),
        (2, 0, 0, "LOW", "UNKNOWN"),
    ]


def test_shift_at_threshold_is_not_drift_and_minimum_sample_size_is_ten(run):
    current_window = [
        {
            "arrest": str(int(n == 0)),
            "latitude": 41.9 if n < 10 else None,
            "longitude": -87.6 if n < 9 else None,
        }
        for n in range(20)
    ]
    report = run(
        "drift_report",
        "feature n_cur statistic drift_detected",
        incidents=numbered(*[{}] * 80, *current_window),
    )
    assert [row[1:] for row in report] == [
        (20, 0.05, False),
        (20, 0, False),
        (10, 1, True),
        (9, 0, False),
    ]


def test_latency_bucket_upper_bound_is_inclusive_and_slow_threshold_is_exclusive(run):
    base_event = {"served_at": NOON, "endpoint": "temporal", "status": 200}
    events = [
        base_event | {"event_id": n, "latency_s": latency}
        for n, latency in enumerate([0.05, 0.1, 0.1, 3.0])
    ]
    minute_stats = run(
        "stream_latency_quantiles",
        "n_events n_slow p50 p95",
        serving_events=events + events[:1],
    )
    assert minute_stats == [(4, 1, approx(0.075), 2.5)]


def test_counter_increase_handles_resets_and_does_not_carry_across_windows(run):
    totals = {0: 5, 10: 7, 20: None, 290: 1, 300: 9}
    series_labels = {"instance": "a", "feature": "latitude"}
    samples = [
        series_labels | {"scraped_at": NOON + timedelta(seconds=offset), "total": total}
        for offset, total in totals.items()
    ]
    windows = run(
        "stream_drift_increase", "increase n_resets alert", drift_counters=samples
    )
    assert windows == [(0, 0, False), (3, 1, True)]


def test_category_ties_break_by_code_point_and_district_ties_numerically(run):
    records = numbered(
        {"primary_type": "a", "district": 10}, {"primary_type": "B", "district": 9}
    )
    records.append(
        make_incident(2, primary_type="", district=None, location_description=None)
    )
    ranked = run("top_categories", "dimension place value n", incidents=records)
    assert [row[2:] for row in ranked] == [
        ("9", 1),
        ("10", 1),
        ("STREET", 2),
        ("", 1),
        ("B", 1),
        ("a", 1),
    ]


def test_top_ten_breaks_ties_by_name_and_groups_remainder_as_others(run):
    records = numbered(
        *(
            {"primary_type": primary_type}
            for primary_type in [*"LKJIHGFEDCBA", *"LLLLLLLL", None]
        )
    )
    slices = run("type_share_top_ten", "slice label n share_pct", incidents=records)
    assert (slices[0], *slices[-2:]) == (
        (1, "L", 9, 45),
        (10, "I", 1, 5),
        (11, "Others", 2, 10),
    )


def test_monthly_average_uses_years_with_data_and_peak_ties_break_by_earliest_month(
    run,
):
    days = [
        "01/05/2023",
        "01/05/2024",
        "01/06/2024",
        "01/07/2024",
        "02/01/2024",
        "02/29/2024",
        "03/01/2022",
    ]
    records = numbered(*({"date": f"{day} 10:00:00 AM"} for day in days))
    months = run(
        "monthly_profile", "month n_years avg_count is_peak", incidents=records
    )
    assert months == [(1, 2, 2, True), (2, 1, 2, False), (3, 1, 1, False)]


def test_type_ranking_requires_50_incidents_but_overall_rate_includes_all_types(run):
    types_and_arrests = [*[("A", "true")] * 50, *[("B", "false")] * 49, (None, "false")]
    records = numbered(
        *(
            {"primary_type": primary_type, "arrest": arrest}
            for primary_type, arrest in types_and_arrests
        )
    )
    ranking = run(
        "type_rate_rankings",
        "measure primary_type rate_pct overall_pct above_average",
        incidents=records,
    )
    assert ranking == [("arrest", "A", 100, 50, True), ("domestic", "A", 0, 0, True)]


def test_severity_band_bounds_are_inclusive_and_empty_bands_are_reported(run):
    scores = [
        {"primary_type": str(score), "severity": score} for score in (3, 7, 10, 11)
    ]
    records = numbered(
        *(
            {"primary_type": primary_type, "arrest": str(primary_type == "7")}
            for primary_type in ("3", None, "7", "10", "11")
        )
    )
    bands = run(
        "severity_band_report",
        "band n share_pct arrest_pct",
        incidents=records,
        severity_scores=scores,
    )
    assert bands == [
        ("High (7-10)", 2, 40, 50),
        ("Low (1-3)", 2, 40, 0),
        ("Medium (4-6)", 0, 0, 0),
    ]


def test_parses_12_am_as_midnight_and_12_pm_as_noon(run):
    times = [
        "01/01/2024 12:00:00 AM",
        "01/01/2024 12:59:59 PM",
        "12/31/2023 11:59:59 PM",
    ]
    heatmap = run(
        "weekday_hour_heatmap",
        "day_of_week h00 h12 h23",
        incidents=numbered(*({"date": t} for t in times)),
    )
    assert [row[1:] for row in heatmap] == [(1, 1, 0), *[(0, 0, 0)] * 5, (0, 0, 1)]


def test_category_codes_follow_code_point_order_and_encode_null_as_unknown(run):
    records = numbered(
        *(
            {"primary_type": primary_type}
            for primary_type in ("\U0001f6a8", "～", "a", None, "UNKNOWN", "")
        )
    )
    codes = run("category_codes", "column_name code value n", incidents=records)
    expected = [
        (0, "STREET", 6),
        (0, "", 1),
        (1, "UNKNOWN", 2),
        (2, "a", 1),
        (3, "～", 1),
        (4, "\U0001f6a8", 1),
    ]
    assert [row[1:] for row in codes] == expected


def test_timestamp_ties_break_by_id_and_null_timestamps_sort_last_or_are_excluded(run):
    records = numbered({"date": "junk"}, *[{}] * 9)
    assert [
        row[1] for row in run("recent_incidents", "recency_rank id", incidents=records)
    ] == [*range(1, 10), 0]
    split_rows = run("drift_window_split", "row_idx id side", incidents=records)
    assert split_rows[-2:] == [(7, 8, "reference"), (8, 9, "current")]


def make_run(
    run_id: str, *silhouettes: float | None, minute: int = 0, experiment: str = "a"
) -> dict:
    run = {
        "run_id": run_id,
        "experiment": experiment,
        "run_name": "geo_kmeans",
        "status": "FAILED",
    }
    metrics = [{"name": "metrics.silhouette", "value": value} for value in silhouettes]
    return run | {"start_time": NOON + timedelta(minutes=minute), "metrics": metrics}


def test_runs_use_last_logged_metric_and_break_ties_by_latest_start_then_smallest_id(
    run,
):
    runs = [
        make_run("a", 0.5),
        make_run("c", 0.5, minute=1),
        make_run("b", 0.9, 0.5, minute=1),
    ]
    runs.append(make_run("d", 0.9, None, minute=2))
    assert run("best_runs", "model run_id score", experiment_runs=runs) == [
        ("geo", "b", 0.5)
    ]
    assert run("run_comparison", "run_id metric value", experiment_runs=runs) == [
        ("d", "silhouette", None)
    ]


def test_minimum_run_count_is_inclusive_and_silhouette_target_is_exclusive(run):
    runs = [make_run(f"a{n}", 0.5) for n in range(6)] + [
        make_run(f"b{n}", 0.51, experiment="b") for n in range(5)
    ]
    summary = run(
        "run_summary",
        "experiment enough_runs target_met total_runs",
        experiment_runs=runs,
    )
    assert summary == [("a", True, False, 11), ("b", False, True, 11)]


def test_request_validation_accepts_boundary_values_and_rejects_out_of_range_values(
    run,
):
    reason_by_body = {
        '{"lat": 41.6, "lon": "-87.5"}': None,
        '{"lat": 42.0000001, "lon": -87.9000001}': "lat,lon",
        '{"hour": 23.0, "day_of_week": 0, "month": 12}': None,
        '{"hour": 24, "day_of_week": 6, "month": 0, "is_weekend": 1}': "hour,month,is_weekend",
    }
    requests = [
        {
            "request_id": n,
            "received_at": NOON,
            "endpoint": "geographic" if "lat" in body else "temporal",
            "body": body,
        }
        for n, body in enumerate(reason_by_body)
    ]
    assert run("validate_requests", "request_id reason", api_requests=requests) == list(
        enumerate(reason_by_body.values())
    )
