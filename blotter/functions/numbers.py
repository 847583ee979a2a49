"""Numeric helper expressions and tail probabilities."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def min_max_scale(column: str, low: float, high: float) -> Column:
    """Scale a column from [`low`, `high`] to [0, 1] with clipping; return null for null and NaN."""
    value = nan_to_null(column)
    return (
        F.when(value <= low, 0.0)
        .when(value >= high, 1.0)
        .otherwise((value - low) / ((high - low) or 1.0))
    )


def kolmogorov_tail(x: Column) -> Column:
    """Compute the survival function of the Kolmogorov distribution, 2 * sum((-1)^(k-1) * exp(-2 * k^2 * x^2)).

    For x >= 0.15, 40 terms reach double precision; for smaller x the result is 1 to the same precision.
    """
    series = F.aggregate(
        F.sequence(F.lit(40), F.lit(1)),
        F.lit(0.0),
        lambda acc, k: F.exp(-2.0 * k * k * x * x) - acc,
    )
    return F.when(x < 0.15, 1.0).otherwise(F.least(2.0 * series, F.lit(1.0)))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function using the finite series for integer degrees of freedom."""
    if statistic <= 0 or dof <= 0:
        return 1.0
    half_stat = statistic / 2
    powers = (i + dof % 2 / 2 for i in range(dof // 2))
    series = math.fsum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half_stat)) if dof % 2 else 0.0))
