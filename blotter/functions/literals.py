"""Helpers for embedding fitted parameters and small mappings in expressions as literals."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(value: float) -> str:
    """Format a double as a SQL literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def doubles_sql(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double_sql, values))})"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array of numbers, strings or None whose generated code size is independent of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up `key` in a small mapping; return null if it is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )
