"""An adaptive grid that summarizes any number of weighted points as a few thousand cells.

The number of cells depends on the area covered, not on the number of points. Dense cells are subdivided
to preserve detail within hot spots.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.literals import double_sql

SPLIT_FACTOR = 4
SPLITS_PER_PASS = 64


@dataclass(frozen=True)
class Grid:
    """A grid of square cells of size `side`. Cells listed in `split` are subdivided, up to `depth` levels."""

    columns: tuple[str, ...]
    side: float
    split: tuple[int, ...] = ()
    depth: int = 0

    def cell(self) -> Column:
        """Return the key of the leaf cell that contains the row."""

        def key_sql(level: int) -> str:
            side = double_sql(self.side / SPLIT_FACTOR**level)
            return f"xxhash64({level}, {', '.join(f'floor(`{name}` / {side})' for name in self.columns)})"

        split_keys = ", ".join(f"{cell}L" for cell in self.split)
        coarser_keys = [
            f"if({key_sql(level)} IN ({split_keys}), NULL, {key_sql(level)})"
            for level in range(self.depth)
        ]
        return F.expr(f"coalesce({', '.join([*coarser_keys, key_sql(self.depth)])})")

    def summarize(self, points: DataFrame) -> DataFrame:
        """Aggregate points by `cell` into total `weight`, centroid and `extent` (squared bounding box diagonal)."""
        means, extents = [], []
        for name in self.columns:
            # Clamp each mean to the range of its values so that different cells keep distinct centroids.
            mean = f"sum(weight * `{name}`) / sum(weight)"
            means.append(
                f"least(greatest({mean}, min(`{name}`)), max(`{name}`)) AS `{name}`"
            )
            extents.append(f"pow(max(`{name}`) - min(`{name}`), 2)")
        aggregates = map(
            F.expr,
            ["sum(weight) AS weight", *means, f"{' + '.join(extents)} AS extent"],
        )
        return points.groupBy(self.cell().alias("cell")).agg(*aggregates)


def fit_grid(
    points: DataFrame, columns: Sequence[str], side: float, min_cells: int
) -> tuple[Grid, pa.Table]:
    """Return a grid for `points` and its cell summary, with at least `min_cells` cells or one per distinct position.

    Refinement also continues while a few cells account for most of the approximation error. `side` must be a power
    of two, so that division is exact and any two positions eventually fall in different cells. The cell count is
    at most the number of top-level cells covering the area, plus fewer than a thousand per pass.
    """
    grid = Grid(tuple(columns), side)
    while True:
        cells = grid.summarize(points).toArrow().sort_by("cell")
        errors = cells["weight"].to_numpy() * cells["extent"].to_numpy()
        to_split = np.argsort(-errors, kind="stable")[
            : min(SPLITS_PER_PASS, np.count_nonzero(errors))
        ]
        if not len(to_split) or (
            cells.num_rows >= min_cells and 2 * errors[to_split].sum() <= errors.sum()
        ):
            return grid, cells
        grid = Grid(
            grid.columns,
            side,
            (*grid.split, *cells["cell"].take(to_split).to_pylist()),
            grid.depth + 1,
        )
