"""Gaussian kernel density estimation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.bounded import materialize_lookup

GRID_POINTS = 500
MIN_VALUES = 10

# Bin width as a fraction of the bandwidth. Replacing values with their bin mean changes the curve by less
# than 0.05 percent of its peak. Values at least one bandwidth apart, such as whole hours, stay exact.
BIN_WIDTH_RATIO = 1 / 16

# Beyond this many bandwidths the kernel underflows to zero in double precision.
KERNEL_CUTOFF = 39


def density_curves(
    counts_df: DataFrame, key: str, upper_bounds_df: DataFrame
) -> DataFrame:
    """Return `grid_index`, `x` and `density` per `key`, on a uniform grid from 0 to its `top` in `upper_bounds_df`.

    `counts_df` must be materialized and contain `key`, `value` and `n`. The bandwidth follows Scott's rule. Groups
    with too few values, or only one distinct value, are omitted. Values are binned first, and each bin is
    evaluated only at grid points within the kernel cutoff.
    """
    value = F.col("value")
    n = F.col("n")
    bandwidth = F.col("bandwidth")
    upper_bound = F.col("top")
    params_df = materialize_lookup(
        _bandwidths(counts_df, key).join(upper_bounds_df, key)
    )
    bins_df = (
        counts_df.join(params_df, key)
        .groupBy(*params_df.columns, F.floor(value / (bandwidth * BIN_WIDTH_RATIO)))
        .agg((F.sum(value * n) / F.sum(n)).alias("value"), F.sum(n).alias("n"))
    )
    # Add a zero-weight bin spanning the whole grid so that every grid point has an output row.
    padding_df = params_df.withColumns({"value": F.lit(0.0), "n": F.lit(0)})
    max_index = GRID_POINTS - 1
    center = F.try_divide(value * max_index, upper_bound)
    radius = F.abs(F.try_divide(bandwidth * (KERNEL_CUTOFF * max_index), upper_bound))
    first_index = F.greatest(F.when(n > 0, F.ceil(center - radius)), F.lit(0))
    last_index = F.least(F.when(n > 0, F.floor(center + radius)), F.lit(max_index))
    pairs_df = (
        bins_df.select(*padding_df.columns)
        .union(padding_df)
        .filter(first_index <= last_index)
        .withColumn(
            "grid_index",
            F.explode(F.sequence(first_index.cast("int"), last_index.cast("int"))),
        )
        .withColumn("x", upper_bound * F.col("grid_index") / max_index)
    )
    distance = (F.col("x") - value) / bandwidth
    bin_density = (
        n
        * F.exp(distance * distance / -2)
        / (F.col("size") * bandwidth * math.sqrt(math.tau))
    )
    return pairs_df.groupBy(key, "grid_index", "x").agg(
        F.sum(bin_density).alias("density")
    )


def _bandwidths(counts_df: DataFrame, key: str) -> DataFrame:
    value = F.col("value")
    n = F.col("n")
    size = F.col("size")
    means_df = (
        counts_df.groupBy(key)
        .agg(
            F.sum(n).alias("size"),
            (F.sum(value * n) / F.sum(n)).alias("mean"),
            F.count("*").alias("distinct"),
        )
        .filter((size >= MIN_VALUES) & (F.col("distinct") > 1))
    )
    stddev = F.sqrt(F.sum(n * F.pow(value - F.col("mean"), 2)) / (size - 1))
    bandwidth = (stddev * F.pow(size, -0.2)).alias("bandwidth")
    return (
        counts_df.join(materialize_lookup(means_df), key)
        .groupBy(key, size)
        .agg(bandwidth)
    )
