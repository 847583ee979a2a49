"""Helpers for comparing a job's output with its reference SQL query."""

import importlib
import importlib.util
import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa

from blotter.sources.tables import SCHEMAS


def get_job_sql(job) -> str | None:
    """Return the constant named after the job from its sibling `_sql` module, or None if there is none."""
    module = f"{job.__module__}_sql"
    if not importlib.util.find_spec(module):
        return None
    return getattr(importlib.import_module(module), job.__name__.upper(), None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list:
    rows = [_normalize_value(row) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: (
            repr([cell for cell in row if not isinstance(cell, float)]),
            repr(row),
        ),
    )


def _normalize_value(value):
    if isinstance(value, dict | list):
        return [
            _normalize_value(item)
            for item in (value.values() if isinstance(value, dict) else value)
        ]
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
