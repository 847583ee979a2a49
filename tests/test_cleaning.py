"""Tests for the output, input validation and row selection of the cleaning and feature jobs."""

import json
from datetime import UTC

import pyarrow.parquet as pq
import pytest

from blotter.errors import InputError, MissingArtifactError
from blotter.operators import bounded, ordering
from blotter.plans import cleaning, cleaning_sql, features
from blotter.plans.profiling_sql import PARSE_MIXED_DATES
from blotter.sources.tables import INCIDENT_COLUMNS, read_table
from blotter.sources.workspace import Workspace
from tests.compare import assert_same_rows, run_sql
from tests.settings import default_settings
from tests.tables import make_incident, read_arrow_table, write_tables


def test_cleaning_saves_all_columns_and_overwrites_previous_output(
    spark, tiny_dir, awkward_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the job's")
    cleaning.clean_incidents(spark, awkward_dir, tmp_path)
    n_rows = cleaning.clean_incidents(spark, tiny_dir, tmp_path).count()
    saved = pq.read_table(tmp_path / cleaning.CLEANED_TABLE)
    metadata = json.loads((tmp_path / "cleaned/metadata.json").read_text())
    assert saved.column_names == [*INCIDENT_COLUMNS, *cleaning.ADDED_COLUMNS]
    assert (metadata["n_records"], metadata["n_columns"]) == saved.shape == (n_rows, 31)
    codes_df = spark.read.json(str(tmp_path / cleaning.CLEANED_CODES))
    assert {row.column_name for row in codes_df.collect()} == set(cleaning.CODE_COLUMNS)
    assert (tmp_path / "notes.txt").exists()


def test_unmanaged_directory_is_not_overwritten(spark, tiny_dir, tmp_path):
    existing_file = tmp_path / "category_codes" / "mine.json"
    existing_file.parent.mkdir()
    existing_file.write_text("{}")
    with pytest.raises(InputError, match="not made by these jobs"):
        cleaning.category_codes(spark, tiny_dir, tmp_path)
    assert existing_file.exists()


def test_cleaning_matches_sql_with_broadcast_disabled(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with default_settings(spark, no_broadcast_conf):
        cleaned = cleaning.clean_incidents(spark, awkward_dir).toArrow()
    assert_same_rows(cleaned, run_sql(cleaning_sql.CLEAN_INCIDENTS, awkward_dir))


def test_imputation_falls_back_to_global_statistics_when_all_beats_are_null(
    spark, tiny_dir, tmp_path
):
    rows = [
        make_incident(
            i,
            beat=None,
            ward=None,
            district=district,
            latitude=latitude,
            longitude=None,
        )
        for i, (district, latitude) in enumerate([(7, 41.0), (5, 42.0), (None, None)])
    ]
    data_dir = write_tables(tiny_dir, tmp_path, incidents=rows)
    assert max(cleaning.impute_admin_areas(spark, data_dir).collect()) == (
        2,
        None,
        5,
        None,
        1,
        1,
    )
    assert max(cleaning.impute_coordinates(spark, data_dir).collect()) == (
        2,
        41.5,
        None,
        "overall",
        "overall",
    )


def test_training_set_statistics_use_only_selected_rows(spark, awkward_dir, tmp_path):
    summary = cleaning.acquire_training_set(
        spark, awkward_dir, tmp_path, size=900
    ).toArrow()
    assert_same_rows(
        summary,
        run_sql(
            cleaning_sql.ACQUIRE_TRAINING_SET.replace("500000", "900"), awkward_dir
        ),
    )
    assert list((tmp_path / "training_set/incidents").glob("*.csv.gz"))


@pytest.mark.parametrize(
    "size", [0, 400, 1_990], ids=["none", "within a tie", "among the undated"]
)
def test_recent_incidents_matches_sql_at_any_cutoff(
    spark, awkward_dir, monkeypatch, size
):
    monkeypatch.setattr(ordering, "MAX_HEAP_ROWS", 200)
    expected = run_sql(
        cleaning_sql.RECENT_INCIDENTS.replace("50000", str(size)), awkward_dir
    )
    assert_same_rows(
        cleaning.recent_incidents(spark, awkward_dir, size).toArrow(), expected
    )


def test_recency_ranking_supports_mixed_date_formats(spark, awkward_dir):
    expected = run_sql(
        f"{PARSE_MIXED_DATES} ORDER BY ts DESC NULLS LAST, id LIMIT 1500", awkward_dir
    )
    ranked = (
        cleaning.recent_incidents_any_form(spark, awkward_dir, 1_500)
        .toArrow()
        .sort_by("recency_rank")
    )
    assert ranked["id"].to_pylist() == expected["id"].to_pylist()


def test_timestamps_do_not_depend_on_session_time_zone(spark, tiny_dir, tmp_path):
    data_dir = write_tables(
        tiny_dir, tmp_path, incidents=[make_incident(1, date="03/10/2024 02:30:00 AM")]
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    ts = cleaning.dedupe_cases(spark, data_dir).toArrow()["ts"][0].as_py()
    assert ts.astimezone(UTC).isoformat() == "2024-03-10T02:30:00+00:00"


@pytest.mark.parametrize(
    "job",
    [cleaning.clean_incidents, cleaning.acquire_training_set, features.build_features],
)
def test_missing_column_raises_input_error(spark, tiny_dir, tmp_path, job):
    pq.write_table(
        read_arrow_table(tiny_dir, "incidents").drop_columns("longitude"),
        tmp_path / "incidents.parquet",
    )
    with pytest.raises(InputError, match="longitude"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize(
    "job", [features.build_features, features.transform_feed_features]
)
def test_constant_coordinate_column_raises_input_error(spark, tiny_dir, tmp_path, job):
    with pytest.raises(InputError, match="without a range"):
        job(
            spark,
            write_tables(
                tiny_dir,
                tmp_path,
                incidents=[make_incident(1), make_incident(2, latitude=41.9)],
            ),
        )


def test_transform_before_fit_raises_missing_artifact_error(spark, tiny_dir, tmp_path):
    with pytest.raises(MissingArtifactError):
        features.with_fitted_features(
            read_table(spark, tiny_dir, "incident_feed"),
            Workspace.open(spark, tmp_path),
        )
