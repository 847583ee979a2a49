"""Means, covariances, z-scores and principal components of numeric columns, computed in a single pass."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import double_sql
from blotter.operators.arrays import to_matrix

# Columns whose range is within this tolerance are constant; e.g. sin(0) and sin(pi) differ only by rounding error.
CONSTANT_RANGE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of `columns`."""

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance))

    @property
    def scale(self) -> np.ndarray:
        """Factors that convert centred columns to z-scores; 0 for a constant column."""
        return np.divide(
            1.0,
            self.deviation,
            out=np.zeros(len(self.columns)),
            where=self.deviation > 0,
        )

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlation matrix (the covariances of the z-scores); 0 for a constant column."""
        return np.clip(self.covariance * np.outer(self.scale, self.scale), -1.0, 1.0)

    def z_scores(self) -> dict[str, Column]:
        return {
            name: self.combine(weights)
            for name, weights in zip(self.columns, np.diag(self.scale))
        }

    def combine(self, weights: np.ndarray) -> Column:
        """Return the weighted sum of the centred columns."""
        terms = [
            f"(CAST(`{name}` AS DOUBLE) - {double_sql(mean)}) * {double_sql(weight)}"
            for name, mean, weight in zip(self.columns, self.mean, weights)
            if weight
        ]
        return F.expr(" + ".join(terms) or "0D")


def fit_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of non-null columns by summing per-partition Gram matrices.

    The sums are not centred, so precision is lost if a column's mean far exceeds its spread. Scale coordinates first.
    """
    width = len(columns) + 1

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        mins = np.full(width, np.inf)
        maxs = np.full(width, -np.inf)
        for batch in batches:
            rows = np.column_stack([np.ones(batch.num_rows), to_matrix(batch, columns)])
            gram += np.einsum("ni,nj->ij", rows, rows)
            mins = np.minimum(mins, rows.min(axis=0))
            maxs = np.maximum(maxs, rows.max(axis=0))
        arrays = [
            np.arange(width * width),
            gram.ravel(),
            np.tile(mins, width),
            np.tile(maxs, width),
        ]
        yield pa.record_batch(arrays, names=["cell", "product", "low", "high"])

    sums = (
        df.selectExpr(*[f"CAST(`{name}` AS DOUBLE) AS `{name}`" for name in columns])
        .mapInArrow(
            partial_sums, "cell bigint, product double, low double, high double"
        )
        .groupBy("cell")
        .agg(
            F.sum("product").alias("product"),
            (F.max("high") - F.min("low")).alias("range"),
        )
        .toArrow()
        .sort_by("cell")
    )
    gram = np.resize(sums["product"].to_numpy(), (width, width))
    has_variance = np.resize(sums["range"].to_numpy(), width)[1:] > CONSTANT_RANGE
    n = int(gram[0, 0])
    mean = gram[0, 1:] / max(n, 1)
    covariance = gram[1:, 1:] / max(n, 1) - np.outer(mean, mean)
    has_variance &= np.diag(covariance) > 0
    return Moments(
        tuple(columns),
        n,
        mean,
        np.where(np.outer(has_variance, has_variance), covariance, 0.0),
    )


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return variances in descending order and their unit axes as rows, signed so the largest loading is positive."""
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1]
    largest_loadings = axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]
    return np.maximum(variances[::-1], 0.0), axes * np.sign(largest_loadings)[:, None]
