"""Deterministic fixed-size sampling."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.settings import SEED


def sample_rows(
    df: DataFrame, key: str, size: int, n_rows: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample exactly `size` rows uniformly without replacement, or return all rows if there are fewer.

    Selects the rows with the smallest seeded hashes of the unique `key`, so the result is independent of row order
    and partitioning. Hashes more than ten standard deviations above the expected cutoff are filtered out before
    the sort, which bounds its input regardless of the task count. Omitting `n_rows` costs an extra pass to count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    uniform_hash = _hash_uniform([key], seed)
    threshold = (size + 10 * math.sqrt(size) + 100) / max(n_rows, 1)
    return df.filter(uniform_hash <= threshold).orderBy(uniform_hash, key).limit(size)


def priority_sample(
    points: DataFrame, keys: Sequence[str], size: int, seed: int = SEED
) -> pa.Table:
    """Return a priority sample of up to `size` distinct `points` with adjusted `weight` (Duffield et al., 2007).

    Weighted sums over the sample are unbiased. Points whose weight exceeds the priority threshold are always
    included, as are all points if there are at most `size`.
    """
    ranked_df = points.withColumn(
        "priority", F.col("weight") / _hash_uniform(keys, seed)
    ).orderBy(F.desc("priority"), *keys)
    sample = ranked_df.limit(size + 1).toArrow()
    weights = np.maximum(
        sample["weight"].to_numpy(), sample["priority"].to_numpy()[size:].sum()
    )
    return sample.drop_columns(["priority", "weight"]).append_column(
        "weight", pa.array(weights)
    )[:size]


def _hash_uniform(keys: Sequence[str], seed: int) -> Column:
    """Hash the keys and seed to a deterministic uniform value in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 1) + 1.0) / 2.0**63
