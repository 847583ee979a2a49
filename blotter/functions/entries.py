"""Expressions for reading the metrics and parameters that training runs log as name-value arrays.

If a name is logged more than once, its last entry is used. A null or NaN in that entry means "not logged".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.numbers import nan_to_null


def _last_logged_value(column: str, name: Column | str) -> Column:
    full_name = F.concat(F.lit(f"{column}."), F.lit(name))
    return F.try_element_at(
        F.filter(column, lambda entry: entry["name"] == full_name), F.lit(-1)
    )["value"]


def logged_metric(name: Column | str) -> Column:
    """Look up a value in the `metrics` column by its unprefixed name."""
    return nan_to_null(_last_logged_value("metrics", name))


def logged_param(name: Column | str) -> Column:
    """Look up a string value in the `params` column by its unprefixed name."""
    return _last_logged_value("params", name)


def logged_entries(column: str) -> Column:
    """Return all logged `metrics` or `params` as a non-null array, sorted by name with the prefix removed."""
    prefix = f"{column}."
    is_logged = "e.value IS NOT NULL" + (
        " AND NOT isnan(e.value)" if column == "metrics" else ""
    )
    indexed_entries = f"transform({column}, (e, place) -> struct(e.name AS name, place, e.value AS value))"
    sorted_entries = (
        f"sort_array(filter({indexed_entries}, e -> startswith(e.name, '{prefix}')))"
    )
    latest_entries = f"filter(sorted, (e, i) -> NOT (e.name <=> get(sorted, i + 1).name) AND {is_logged})"
    return F.expr(
        f"""
        transform(coalesce(transform(array({sorted_entries}), sorted -> {latest_entries})[0], array()),
                  e -> struct(substr(e.name, {len(prefix) + 1}) AS name, e.value AS value))"""
    )
