"""Tests that sketches, kernel density estimates and samples stay within their stated error bounds."""

import numpy as np
import pytest
from pytest import approx

from blotter.plans import cleaning, drift, latency, profiling, reports
from blotter.plans.inputs_sql import DISTINCT_MESSAGES, CITY_INCIDENTS, VALID_INCIDENTS
from tests.brute_force import ks_statistic, query
from tests.tables import read_arrow_table, write_tables

SUCCESSFUL_EVENTS_SQL = (
    "SELECT DISTINCT * FROM serving_events WHERE status = 200 AND NOT isnan(latency_s)"
)


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_approx_quantile(estimate: float, values, q: float, rank_error: float) -> bool:
    return (values < estimate).mean() <= q + rank_error and (
        values <= estimate
    ).mean() >= q - rank_error


def test_distinct_counts(spark, data_dir):
    districts = query("FROM incidents", data_dir).groupby("district")
    rows = profiling.approx_distinct_profile(spark, data_dir).collect()
    assert {row.district: row.n_rows for row in rows} == districts.size().to_dict()
    for row in rows:
        exact = districts.get_group(row.district)[
            ["case_number", "block", "location"]
        ].nunique()
        assert list(row[2:]) == approx(exact.tolist(), rel=0.03)


def test_beat_medians(spark, data_dir):
    beats = (
        query("SELECT beat, latitude, longitude FROM incidents", data_dir)
        .dropna()
        .groupby("beat")
    )
    rows = cleaning.approx_beat_medians(spark, data_dir).collect()
    assert {row.beat: row.n for row in rows} == beats.size().to_dict()
    for row in rows:
        assert is_approx_quantile(
            row.median_lat, beats.get_group(row.beat).latitude, 0.5, 0.002
        )
        assert is_approx_quantile(
            row.median_lon, beats.get_group(row.beat).longitude, 0.5, 0.002
        )


def test_latency_percentiles(spark, data_dir):
    events = query(SUCCESSFUL_EVENTS_SQL, data_dir)
    hourly_latencies = events.groupby(
        ["endpoint", events.served_at.dt.floor("h").dt.tz_localize("UTC")]
    ).latency_s
    rows = latency.approx_latency_percentiles(spark, data_dir).toArrow().to_pylist()
    assert {
        (row["endpoint"], row["hour_start"]): row["n_events"] for row in rows
    } == hourly_latencies.size().to_dict()
    for row in rows:
        values = hourly_latencies.get_group((row["endpoint"], row["hour_start"]))
        assert all(
            is_approx_quantile(row[name], values, q, 0.001)
            for name, q in latency.PERCENTILES.items()
        )


def test_latency_density(spark, data_dir):
    endpoints = (
        query(f"{SUCCESSFUL_EVENTS_SQL} AND isfinite(latency_s)", data_dir)
        .groupby("endpoint")
        .latency_s
    )
    curves = (
        latency.latency_density(spark, data_dir)
        .toPandas()
        .sort_values("grid_index")
        .groupby("endpoint")
    )
    assert set(curves.groups) == {
        name for name, values in endpoints if len(values) >= 10
    }
    for name, curve in curves:
        values = endpoints.get_group(name).to_numpy()
        grid = np.linspace(0, np.quantile(values, 0.995), 500)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2).mean(
            axis=1
        ) / (bandwidth * np.sqrt(2 * np.pi))
        assert curve.x.tolist() == approx(grid)
        assert curve.density.tolist() == approx(exact, abs=0.0005 * exact.max())


def test_coordinate_drift_reuses_saved_summary_without_history(
    spark, data_dir, tmp_path
):
    history = query("FROM incidents", data_dir)
    feed = query(f"FROM {DISTINCT_MESSAGES}", data_dir)
    rows = drift.approx_coordinate_drift(spark, data_dir, tmp_path).collect()
    for column, *stats in rows:
        reference = history[column].dropna()
        current = feed[column].dropna()
        assert stats == [
            len(reference),
            len(current),
            approx(ks_statistic(reference, current), abs=0.002),
        ]
    no_history_dir = write_tables(data_dir, tmp_path / "tables", incidents=[])
    assert (
        drift.approx_coordinate_drift(
            spark, no_history_dir, tmp_path, reuse_summary=True
        ).collect()
        == rows
    )


@pytest.mark.parametrize(
    ("job", "eligible"),
    [(drift.reference_snapshot, VALID_INCIDENTS), (reports.map_sample, CITY_INCIDENTS)],
    ids=["snapshot", "map"],
)
def test_samples_have_exact_size_and_are_uniform_and_order_independent(
    spark, small_dir, tmp_path, job, eligible
):
    population = query(f"FROM {eligible}", small_dir)
    sample = job(spark, small_dir, size=3_000).toPandas()
    assert len(sample.merge(population)) == sample.id.nunique() == 3_000
    assert all(
        ks_statistic(sample[column], population[column]) < 0.03
        for column in sample.select_dtypes("number")
    )
    reversed_dir = write_tables(
        small_dir,
        tmp_path,
        incidents=read_arrow_table(small_dir, "incidents").to_pylist()[::-1],
    )
    assert set(job(spark, reversed_dir, size=3_000).toPandas().id) == set(sample.id)
    assert job(spark, small_dir).count() == len(population)
