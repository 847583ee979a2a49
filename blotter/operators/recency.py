"""Predicates that select the most recent rows of a table.

Rows are first counted per day. Only the day containing the cutoff is sorted, and the cutoff is returned as a
plain predicate, so the full table is never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.ordering import Bands, row_at

MICROS_PER_DAY = 86_400_000_000

# Sentinel age in microseconds for null timestamps; larger than the age of any real timestamp.
UNDATED_AGE = 1 << 62


def _most_recent_predicate(
    df: DataFrame, ts_col: str, tie_break: Column, get_limit: Callable[[int], int]
) -> Column:
    """Match the first `get_limit(row count)` rows by descending timestamp, nulls last, then ascending `tie_break`."""
    age = F.coalesce(-F.unix_micros(ts_col), F.lit(UNDATED_AGE))
    day_buckets = Bands.count(df, age - F.pmod(age, F.lit(MICROS_PER_DAY)))
    limit = get_limit(day_buckets.n_rows)
    if limit <= 0 or limit >= day_buckets.n_rows:
        return F.lit(limit > 0)
    min_age, index = day_buckets.locate(limit - 1)
    # A plain range filter on the timestamp column can be pushed down, so the scan can skip other days.
    bounds = (
        F.timestamp_micros(F.lit(micros))
        for micros in (1 - min_age - MICROS_PER_DAY, -min_age)
    )
    on_cutoff_day = (
        F.isnull(ts_col)
        if min_age + MICROS_PER_DAY > UNDATED_AGE
        else F.col(ts_col).between(*bounds)
    )
    sort_keys = df.filter(on_cutoff_day).select(
        age.alias("age"), tie_break.alias("tie_break")
    )
    cutoff = row_at(sort_keys, sort_keys.columns, index)
    return (age < cutoff.age) | ((age == cutoff.age) & (tie_break <= cutoff.tie_break))


def in_latest_n(df: DataFrame, ts_col: str, key: str, n: int) -> Column:
    """Return a predicate for the `n` most recent rows. Null timestamps sort last; ties go to the smaller key."""
    return _most_recent_predicate(df, ts_col, F.col(key), lambda _: n)


def in_latest_fraction(
    df: DataFrame, ts_col: str, key: str, denominator: int
) -> Column:
    """Return a predicate for the last `floor(n / denominator)` of n rows, ordered by timestamp, then integer key."""
    return _most_recent_predicate(
        df, ts_col, F.bitwise_not(key), lambda n_rows: n_rows // denominator
    )
