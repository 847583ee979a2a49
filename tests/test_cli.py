import pyarrow.parquet as pq
import pytest

from blotter.cli import main
from blotter.jobs import JOBS
from tests.tables import write_tables

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_parameters_are_exposed_as_cli_flags(tiny_dir, tmp_path):
    assert (
        main(
            [
                "recent_incidents",
                tiny_dir,
                "--size",
                "7",
                "--result-dir",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result").num_rows == 7


def test_stream_options_are_exposed_as_cli_flags(tiny_dir, tmp_path, capsys):
    assert (
        main(
            [
                "stream_model_versions",
                tiny_dir,
                "--out-dir",
                str(tmp_path),
                "--files-per-batch",
                "1",
            ]
        )
        == 0
    )
    assert "last_seen" in capsys.readouterr().out


def test_missing_model_logs_error_and_exits_nonzero(tiny_dir, tmp_path, caplog):
    assert (
        main(["score_geo_requests", write_tables(tiny_dir, tmp_path, geo_centroids=[])])
        == 1
    )
    assert "has no centres" in caplog.text


def test_missing_table_logs_error_and_exits_nonzero(tmp_path, caplog):
    assert main(["dashboard_kpis", str(tmp_path)]) == 1
    assert "incidents.parquet" in caplog.text
