"""Tests that every job with a reference SQL query matches it exactly, on both typical and edge-case data."""

import pytest

from blotter.jobs import JOBS
from tests.compare import assert_same_rows, run_sql, get_job_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(job_results, request, name, tables):
    expected = run_sql(get_job_sql(JOBS[name]), request.getfixturevalue(tables))
    assert_same_rows(job_results[name, tables].result(), expected)
