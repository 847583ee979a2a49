"""Two-sample tests for distribution drift between baseline and current data.

The tests take a frequency table: one row per group and `value`, with counts `ref` (baseline) and
`cur` (current). Rows are partially aggregated into these counts before the first shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import kolmogorov_tail
from blotter.operators.bounded import materialize_lookup
from blotter.operators.groups import total
from blotter.operators.quantiles import running_totals

# Minimum size of each sample for a meaningful comparison of distributions.
MIN_VALUES = 10


def union_samples(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union both samples using the baseline's columns and add an `is_current` flag."""
    return baseline_df.withColumn("is_current", F.lit(False)).union(
        current_df.select(*baseline_df.columns, F.lit(True))
    )


def unpivot_features(
    df: DataFrame, features: Mapping[str, Column], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `features` to long format, with one (`feature`, `value`) row per input row and feature."""
    wide_df = df.select(
        *id_columns, *[expr.alias(name) for name, expr in features.items()]
    )
    return wide_df.unpivot(list(id_columns), list(features), "feature", "value")


def count_values_by_sample(
    df: DataFrame, features: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Build the frequency table per `keys` and `feature`. `df` must have an `is_current` column.

    Nulls are excluded from both counts but keep a row, so that all-null groups are still reported.
    """
    long_df = unpivot_features(df, features, [*keys, "is_current"])
    is_current = F.col("is_current")
    has_value = F.col("value").isNotNull()
    return long_df.groupBy(*keys, "feature", "value").agg(
        F.count_if(has_value & ~is_current).alias("ref"),
        F.count_if(has_value & is_current).alias("cur"),
    )


def kolmogorov_smirnov(
    counts_df: DataFrame, keys: Sequence[str], coarse_df: DataFrame | None = None
) -> DataFrame:
    """Return `n_ref`, `n_cur`, the exact Kolmogorov-Smirnov statistic and its asymptotic p-value per group.

    If `coarse_df` is given (see `coarse` in `running_totals`), only its groups are tested.
    """

    def compute_cdf_gap(ref_suffix: str, cur_suffix: str) -> Column:
        return F.expr(
            f"abs(ref_{ref_suffix} / greatest(ref_total, 1) - cur_{cur_suffix} / greatest(cur_total, 1))"
        )

    # Prune buckets whose upper bound on the CDF gap is below the largest gap at any bucket's end.
    upper_bound = F.greatest(
        compute_cdf_gap("after", "before"), compute_cdf_gap("before", "after")
    )
    may_contain_max = upper_bound >= F.max(compute_cdf_gap("after", "after")).over(
        Window.partitionBy(*keys)
    )
    cdf_gap = compute_cdf_gap("through", "through")
    counts_df, coarse_df = (
        df.fillna(0, ["value"]) for df in (counts_df, coarse_df or counts_df)
    )
    max_gaps_df = (
        running_totals(
            counts_df, keys, ["ref", "cur"], may_contain_max, coarse=coarse_df
        )
        .groupBy(*keys)
        .agg(
            F.max("ref_total").alias("n_ref"),
            F.max("cur_total").alias("n_cur"),
            F.max(cdf_gap).alias("gap"),
        )
    )
    n_ref, n_cur = F.col("n_ref"), F.col("n_cur")
    statistic = F.when(F.least(n_ref, n_cur) >= MIN_VALUES, F.col("gap")).otherwise(0.0)
    scaled_statistic = F.col("statistic") * F.sqrt(
        n_ref / F.greatest(n_ref + n_cur, F.lit(1)) * n_cur
    )
    return max_gaps_df.select(
        *keys, n_ref, n_cur, statistic.alias("statistic")
    ).withColumn("p_value", kolmogorov_tail(scaled_statistic))


def rate_shift(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the absolute difference in positive rates for 0/1 values, with 1 minus that difference as `p_value`."""
    ref_rate, cur_rate = (
        F.try_divide(F.sum(F.col("value") * F.col(sample)), F.sum(sample))
        for sample in ("ref", "cur")
    )
    shift = F.coalesce(F.abs(ref_rate - cur_rate), F.lit(0.0))
    return counts_df.groupBy(*keys).agg(
        total("ref").alias("n_ref"),
        total("cur").alias("n_cur"),
        shift.alias("statistic"),
        (1 - shift).alias("p_value"),
    )


def chi_squared(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_ref`, `n_cur`, Pearson's `statistic` and `dof` for each group's sample-by-value contingency table."""
    sample_sizes_df = counts_df.groupBy(*keys).agg(
        F.sum("ref").alias("n_ref"), F.sum("cur").alias("n_cur")
    )
    n_ref, n_cur = F.col("n_ref"), F.col("n_cur")
    # With two samples, each value contributes n_ref * n_cur * (difference in proportions)^2 / its total count.
    proportion_diff = F.try_divide("ref", n_ref) - F.try_divide("cur", n_cur)
    term = F.try_divide(proportion_diff * proportion_diff, F.col("ref") + F.col("cur"))
    return (
        counts_df.join(materialize_lookup(sample_sizes_df), list(keys))
        .groupBy(*keys, n_ref, n_cur)
        .agg(
            (total(term) * n_ref * n_cur).alias("statistic"),
            F.greatest(F.count(term) - 1, F.lit(0)).cast("int").alias("dof"),
        )
    )
