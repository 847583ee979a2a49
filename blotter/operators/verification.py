"""Fingerprint-based equality checks that compare two tables without shuffling their rows."""

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from blotter.errors import VerificationError
from blotter.session import run_concurrently


def compute_fingerprint(df: DataFrame, observation: Observation | None = None) -> Row:
    """Return an order-independent fingerprint: the row count and the sum of row hashes.

    If `observation` is given, its metrics are returned without scanning `df`.
    """
    return (
        Row(**observation.get)
        if observation
        else df.agg(*_fingerprint_aggregates(df)).first()
    )


def observe_fingerprint(df: DataFrame, observation: Observation) -> DataFrame:
    """Record the fingerprint in `observation` during the first action on the result, which must scan all rows."""
    return df.observe(observation, *_fingerprint_aggregates(df))


def require_same_rows(
    expected_df: DataFrame,
    actual_df: DataFrame,
    label: str,
    observations: tuple[Observation, Observation] | None = None,
) -> None:
    """Raise `VerificationError` unless `actual_df` has the columns and rows of `expected_df`, ignoring row order.

    If `observations` from `observe_fingerprint` are given and match, neither DataFrame is rescanned.
    """
    if expected_df.dtypes != actual_df.dtypes:
        raise VerificationError(
            f"The columns of {label} are {actual_df.dtypes}, not {expected_df.dtypes}."
        )
    expected_obs, actual_obs = observations or (None, None)
    expected, actual = run_concurrently(
        expected_df.sparkSession,
        lambda: compute_fingerprint(expected_df, expected_obs),
        lambda: compute_fingerprint(actual_df, actual_obs),
    )
    if expected != actual and observations:
        # Tasks retried after executor loss are double-counted in observed metrics, so rescan to confirm a mismatch.
        require_same_rows(expected_df, actual_df, label)
    elif expected != actual:
        raise VerificationError(
            f"The {actual.n_rows} rows of {label} differ from the {expected.n_rows} expected."
        )


def _fingerprint_aggregates(df: DataFrame) -> list[Column]:
    # xxhash64 skips nulls, so hash a null indicator alongside each value.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    return [
        F.count("*").alias("n_rows"),
        F.expr(f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28)))").alias("hash_sum"),
    ]
