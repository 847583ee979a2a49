import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from blotter.jobs import JOBS
from blotter.session import build_session
from tests.tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.exit(message, pytest.ExitCode.USAGE_ERROR)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    """Write the tiny tables with added edge-case rows and skewed keys, split across several files."""
    return write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def job_results(spark, request):
    """Yield result futures for the module's selected tests, keyed by job `name` and `tables` fixture name.

    Query planning dominates the runtime on small tables, so several jobs run concurrently.
    """

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        test.callspec.params for test in tests if "job_results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
