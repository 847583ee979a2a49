"""Exact running totals and quantiles for groups of any size.

Values are assigned to narrow buckets (the `band` column). Bucket totals identify the few buckets that can contain
the result, and only those are sorted, each independently; oversized buckets are subdivided first. Equal values are
aggregated before the shuffle, so even a heavily skewed value costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.bounded import materialize_lookup_with_sums

# About 10 metres in degrees, or 0.1 milliseconds in seconds. Bucket width affects only performance, not results.
BAND_WIDTH = 0.0001

# Buckets over the row limit are subdivided. The factor is a power of two, so the narrower buckets nest exactly.
MAX_SORTED_ROWS, NARROWING = 200_000, 1024


def bucket_totals(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    width: float = BAND_WIDTH,
) -> DataFrame:
    """Return the minimum (`value`), maximum (`greatest`), `n_rows` and summed weights per group and bucket.

    The input may mix raw rows with previously aggregated bucket totals.
    """
    if "n_rows" not in df.columns:
        df = df.withColumns(dict.fromkeys(("greatest", "n_rows"), F.lit(None)))
    return (
        _bucketize(df, width)
        .groupBy(*keys, "band")
        .agg(
            F.min("value").alias("value"),
            F.max(F.coalesce("greatest", "value")).alias("greatest"),
            F.sum(F.coalesce("n_rows", F.lit(1))).alias("n_rows"),
            *[F.sum(w).alias(w) for w in weights],
        )
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    predicate: Column,
    coarse: DataFrame | None = None,
) -> DataFrame:
    """Return each weight `w`'s inclusive running sum `w_through` and group total `w_total` per group and `value`.

    Only buckets matching `predicate`, a condition on their `w_before`, `w_after` and `w_total`, are returned.
    Keys and values must not be null. `df` is read twice, unless its saved `bucket_totals` are passed as `coarse`.
    """
    buckets, width = _select_buckets(
        df, keys, weights, predicate, BAND_WIDTH, coarse or df
    )
    bucket_keys = [*keys, "band"]
    sum_cols = [f"{w}_{suffix}" for w in weights for suffix in ("before", "total")]
    rows = _bucketize(df, width).join(
        buckets.select(*bucket_keys, *sum_cols), bucket_keys
    )
    value_totals = rows.groupBy(*bucket_keys, "value", *sum_cols).agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = [
        (F.col(f"{w}_before") + F.sum(w).over(window)).alias(f"{w}_through")
        for w in weights
    ]
    return value_totals.select(
        *keys, "value", *running_sums, *[f"{w}_total" for w in weights]
    )


def exact_quantile(
    counts: DataFrame,
    keys: Sequence[str],
    q: float,
    name: str,
    bucket_width: float = BAND_WIDTH,
) -> DataFrame:
    """Compute each group's quantile from `value` and its count `n`, interpolated at position q * (total - 1)."""
    position = (F.col("n_total") - 1) * q
    contains_target_rank = (F.col("n_before") <= F.ceil(position)) & (
        F.col("n_after") > F.floor(position)
    )
    buckets, _ = _select_buckets(
        counts, keys, ["n"], contains_target_rank, bucket_width, counts
    )
    # Clamping to the bounds of the one or two selected buckets preserves ranks but leaves few distinct values to sort.
    clamped = F.least(F.greatest("value", "wanted_from"), "wanted_to")
    bounds = buckets.filter("value = wanted_from").select(
        *keys, "wanted_from", "wanted_to"
    )
    return (
        counts.join(bounds, list(keys))
        .groupBy(*keys)
        .agg(F.percentile(clamped, q, F.col("n")).alias(name))
    )


def _select_buckets(
    df: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str],
    predicate: Column,
    width: float,
    coarse: DataFrame,
) -> tuple[DataFrame, float]:
    """Return a lookup of totals for the buckets matching `predicate`, and the width at which none is oversized."""
    by_bucket = Window.partitionBy(*keys).orderBy("band")
    running_window = by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = by_bucket.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for w in weights:
        cumsum = F.sum(w).over(running_window)
        sums |= {
            f"{w}_before": cumsum - F.col(w),
            f"{w}_after": cumsum,
            f"{w}_total": F.sum(w).over(full_window),
        }
    totals = bucket_totals(coarse, keys, weights, width)
    selected = totals.withColumns(sums).withColumn("wanted", predicate).filter("wanted")
    bounds = {
        "wanted_from": F.min("value").over(full_window),
        "wanted_to": F.max("greatest").over(full_window),
    }

    value_range = F.col("greatest") - F.col("value")
    is_oversized = (
        (F.col("n_rows") > MAX_SORTED_ROWS) & (value_range > 0) & (value_range <= width)
    )
    buckets, (n_oversized,) = materialize_lookup_with_sums(
        selected.withColumns(bounds), is_oversized.cast("int")
    )
    if not n_oversized:
        return buckets, width
    selected_rows = _bucketize(df, width).join(buckets, [*keys, "band"], "semi")
    refined = totals.join(buckets, [*keys, "band"], "anti").unionByName(
        selected_rows, allowMissingColumns=True
    )
    return _select_buckets(df, keys, weights, predicate, width / NARROWING, refined)


def _bucketize(df: DataFrame, width: float) -> DataFrame:
    return df.withColumn("band", F.floor(F.col("value") / width))
