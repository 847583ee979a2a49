"""Tests that streaming jobs produce the same tables regardless of batching, arrival order and failures."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from blotter.jobs import JOBS
from blotter.operators.bounded import create_local_dataframe
from blotter.sources import append_table
from blotter.sources.append_table import AppendTable
from blotter.sources.workspace import Workspace
from blotter.streaming import key_index, sinks
from blotter.streaming.runner import StreamOptions
from tests.compare import assert_same_rows, run_sql, get_job_sql
from tests.tables import (
    NOON,
    make_incident,
    read_arrow_table,
    write_part_file,
    write_tables,
)

SOURCE_TABLES = {
    "stream_feed_upsert": "incident_feed",
    "stream_clean_feed": "incident_feed",
    "stream_monthly_drift": "incident_feed",
    "stream_score_with_reload": "api_requests",
    "stream_request_counts": "serving_events",
    "stream_request_rate": "serving_events",
    "stream_latency_histogram": "serving_events",
    "stream_latency_quantiles": "serving_events",
    "stream_model_versions": "serving_events",
    "stream_drift_increase": "drift_counters",
}
ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_stream_handles_out_of_order_data_and_crash_before_commit(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job = JOBS[name]
    source = read_arrow_table(awkward_dir, SOURCE_TABLES[name])
    out_dir = tmp_path / "out"
    data_dir = write_tables(
        awkward_dir, tmp_path / "tables", **{SOURCE_TABLES[name]: []}
    )
    rows = random.Random(1).sample(source.to_pylist(), source.num_rows)
    write_part_file(data_dir, SOURCE_TABLES[name], rows[0::3], source.schema)
    write_part_file(data_dir, SOURCE_TABLES[name], rows[1::3], source.schema)
    monkeypatch.setattr(append_table, "PARTS_PER_LEVEL", 2)
    monkeypatch.setattr(key_index, "KEYS_PER_BUCKET", 500)
    monkeypatch.setattr(key_index, "MAX_PUSHED_HASHES", 100)

    original_append = AppendTable.append

    def append_then_crash(table, batch_df, batch_id):
        original_append(table, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("lost before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(AppendTable, "append", append_then_crash)
        job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)

    write_part_file(
        data_dir, SOURCE_TABLES[name], rows[2::3] + rows[:100], source.schema
    )
    assert_same_rows(
        job(spark, data_dir, out_dir, ONE_FILE_PER_BATCH).toArrow(),
        run_sql(get_job_sql(job), data_dir),
    )


def test_model_release_takes_effect_between_batches(
    spark, tiny_dir, tmp_path, monkeypatch
):
    request = {
        "received_at": NOON + timedelta(days=1),
        "endpoint": "geographic",
        "body": '{"lat": 42, "lon": -87.6}',
    }
    release = {
        "model_version": "next",
        "cluster_id": 0,
        "live_from": NOON,
        "latitude": 41.8,
        "longitude": -87.7,
    }
    data_dir = write_tables(
        tiny_dir, tmp_path, api_requests=[request | {"request_id": 1}]
    )
    write_part_file(
        data_dir,
        "api_requests",
        [request | {"request_id": 2}],
        read_arrow_table(tiny_dir, "api_requests").schema,
    )
    original_append = AppendTable.append

    def append_then_release(table, batch_df, batch_id):
        original_append(table, batch_df, batch_id)
        if (table.name, batch_id) == ("table", 0):
            write_part_file(
                data_dir,
                "geo_centroids",
                [release],
                read_arrow_table(tiny_dir, "geo_centroids").schema,
            )

    monkeypatch.setattr(AppendTable, "append", append_then_release)
    scores_df = JOBS["stream_score_with_reload"](
        spark, data_dir, options=ONE_FILE_PER_BATCH
    )
    assert sorted(row.model_version for row in scores_df.collect()) == ["next", "v3"]


def damage(directory: Path) -> None:
    """Corrupt the Parquet files under a directory so that any job that reads them fails."""
    files = list(directory.rglob("part-*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"made unreadable for the test")


def test_late_events_are_deduplicated_and_counted_without_reading_other_hours(
    spark, tiny_dir, tmp_path
):
    def make_event(event_id: int, days_late: int) -> dict:
        served_at = NOON - timedelta(days=days_late)
        return {
            "event_id": event_id,
            "served_at": served_at,
            "endpoint": "temporal",
            "status": 200,
            "cluster_id": 0,
        }

    def count_requests() -> int:
        return (
            JOBS["stream_request_counts"](spark, data_dir, tmp_path / "out")
            .first()
            .n_requests
        )

    data_dir = write_tables(
        tiny_dir,
        tmp_path / "tables",
        serving_events=[make_event(1, 9), make_event(2, 0)],
    )
    assert count_requests() == 2
    damage(tmp_path / f"out/request_counts/seen/hour={NOON:%Y-%m-%d_%H}")
    late_events = [make_event(1, 9), make_event(3, 9), *[make_event(4, 30)] * 500]
    write_part_file(
        data_dir,
        "serving_events",
        late_events,
        read_arrow_table(tiny_dir, "serving_events").schema,
    )
    assert count_requests() == 4
    assert not (tmp_path / "out/request_counts/checkpoint/state").exists()


@pytest.mark.parametrize("name", ["stream_clean_feed", "stream_monthly_drift"])
def test_later_batches_do_not_read_archive_or_unaffected_months(
    spark, tiny_dir, tmp_path, name
):
    feed = read_arrow_table(tiny_dir, "incident_feed")
    january_rows = [row for row in feed.to_pylist() if row["received_at"].month == 1]
    remaining_rows = [row for row in feed.to_pylist() if row["received_at"].month != 1]
    data_dir = write_tables(tiny_dir, tmp_path / "tables", incident_feed=january_rows)
    JOBS[name](spark, data_dir, tmp_path)
    for directory in (
        tmp_path / "tables/incidents.parquet",
        *tmp_path.glob("monthly_drift/counts/*-01"),
    ):
        damage(directory)
    write_part_file(data_dir, "incident_feed", remaining_rows, feed.schema)
    assert_same_rows(
        JOBS[name](spark, data_dir, tmp_path).toArrow(),
        run_sql(get_job_sql(JOBS[name]), tiny_dir),
    )


def test_append_table_compacts_batches_into_few_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(append_table, "PARTS_PER_LEVEL", 3)
    table = AppendTable(Workspace.open(spark, tmp_path), "table", spark.range(1).schema)
    for batch_id in (*range(10), 9):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(row.id for row in table.read().collect()) == list(range(10))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_backlog_writes_few_files_and_is_deduplicated_with_live_batches(
    spark, tiny_dir, tmp_path
):
    def make_message(message_id: int) -> dict:
        return make_incident(
            message_id,
            message_id=message_id,
            received_at=NOON + timedelta(hours=message_id % 400),
        )

    job = JOBS["stream_monthly_drift"]
    schema = read_arrow_table(tiny_dir, "incident_feed").schema
    data_dir = write_tables(tiny_dir, tmp_path / "tables", incident_feed=[])
    for message_ids in ([7], range(400), [7, 8, 399, 408]):
        write_part_file(
            data_dir, "incident_feed", list(map(make_message, message_ids)), schema
        )
        report_df = job(spark, data_dir, tmp_path)
    assert_same_rows(report_df.toArrow(), run_sql(get_job_sql(job), data_dir))
    assert len(list(tmp_path.glob("monthly_drift/seen*/*/part-*"))) < 10


@pytest.mark.parametrize("max_hour_folders", [0, 100], ids=["backlog", "live"])
def test_hourly_log_returns_only_requested_hours_and_keeps_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, max_hour_folders
):
    monkeypatch.setattr(sinks, "MAX_HOUR_FOLDERS", max_hour_folders)
    log = sinks.HourlyLog(Workspace.open(spark, tmp_path), "log", "time")
    entries = [
        (1, NOON),
        (1, NOON),
        (None, NOON),
        (2, None),
        (3, NOON + timedelta(hours=1)),
    ]
    df = create_local_dataframe(spark, entries, "id bigint, time timestamp")
    for batch_df in (df.limit(0), df):
        assert log.read_hours_of(df).isEmpty()
        log.append(batch_df, log.hours_of(batch_df))
    assert [
        row.id for row in log.read_hours_of(df.filter("id < 3")).orderBy("id").collect()
    ] == [None, 1, 1]


def test_polling_stream_processes_new_files_until_stopped(spark, tiny_dir, tmp_path):
    job = JOBS["stream_model_versions"]
    events = read_arrow_table(tiny_dir, "serving_events")
    data_dir = write_tables(tiny_dir, tmp_path / "tables", serving_events=[])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / f"model_versions/checkpoint/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            job,
            spark,
            data_dir,
            tmp_path,
            StreamOptions(poll_interval="200 milliseconds"),
        )
        try:
            wait_for_batch(0)
            write_part_file(
                data_dir, "serving_events", events.to_pylist(), events.schema
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(job_future.result().toArrow(), run_sql(get_job_sql(job), data_dir))
