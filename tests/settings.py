"""Temporary Spark configuration for tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them on exit."""
    applied = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied:
            spark.conf.unset(key)
