"""Exact fixed-radius neighbour search in two dimensions, without materializing neighbour pairs.

The plane is partitioned into tiles. One task compares a tile's probes (query points) with the points in and
around it. Dense tiles are sharded on both sides, so task size is bounded at any density. Within a task, points
in range of a whole group of nearby probes are summed once; only those near the boundary are checked individually.

Probes and points are distinct positions with the columns `x` and `y`.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.arrays import to_matrix
from blotter.operators.bounded import materialize_lookup
from blotter.session import get_partition_count

TILE_RADII = 4
PROBES_PER_TASK = 200_000
POINTS_PER_TASK = 1_000_000
PAIRS_PER_BLOCK = 30_000

TILE = ["tile_x", "tile_y"]
SHARDS = ["probe_shard", "point_shard"]

# Pruning leaves this fraction of the radius to the exact distance check, so rounding cannot change a result.
SLACK = 1e-6

# Takes a task's probes, points and point values; returns probe positions and their results.
TileSearch = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class NeighbourSearch:
    radius: float
    may_be_crowded: bool = True

    @classmethod
    def among(cls, n_positions: int, radius: float) -> "NeighbourSearch":
        """Create a search over `n_positions` positions. Sharding is disabled if they all fit in one task."""
        return cls(radius, n_positions > PROBES_PER_TASK)

    def count(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Return the total `weight` of the points within the radius of each probe, as `n_neighbours`."""
        radius = self.radius

        def search(
            probe_xy: np.ndarray, point_xy: np.ndarray, weights: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            return probe_xy, _sum_weights_within_radius(
                probe_xy, point_xy, weights, radius
            )

        partial_counts = self._by_tile(probes, points, "weight", search)
        return partial_counts.groupBy("x", "y").agg(
            F.sum("weight").alias("n_neighbours")
        )

    def labels_in_reach(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Pair each probe with every `label` within its radius. A pair appears once per shard with a matching point."""
        radius = self.radius

        def search(
            probe_xy: np.ndarray, point_xy: np.ndarray, labels: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            unique_labels = np.unique(labels)
            in_range = np.zeros((len(unique_labels), len(probe_xy)), dtype=bool)
            for i, label in enumerate(unique_labels):
                members = point_xy[labels == label]
                in_range[i] = (
                    _sum_weights_within_radius(
                        probe_xy, members, np.ones(len(members), dtype=int), radius
                    )
                    > 0
                )
            label_indexes, probe_indexes = in_range.nonzero()
            return probe_xy[probe_indexes], unique_labels[label_indexes]

        return self._by_tile(probes, points, "label", search)

    def _by_tile(
        self, probes: DataFrame, points: DataFrame, value: str, search: TileSearch
    ) -> DataFrame:
        """Run `search` per tile, covering each probe-point pair within the radius exactly once."""
        rows = probes.selectExpr("x", "y", "0L AS value", "true AS is_probe").union(
            points.selectExpr("x", "y", f"CAST({value} AS BIGINT)", "false")
        )
        side = self.radius * TILE_RADII
        margin = F.when(F.col("is_probe"), 0.0).otherwise(self.radius * (1 + SLACK))
        for axis in ("x", "y"):
            tiles = F.sequence(
                F.floor((F.col(axis) - margin) / side),
                F.floor((F.col(axis) + margin) / side),
            )
            rows = rows.withColumn(f"tile_{axis}", F.explode(tiles))
        rows, partition_keys = (
            (_with_shards(rows), TILE + SHARDS) if self.may_be_crowded else (rows, TILE)
        )

        def search_tile(group: pa.Table) -> pa.Table:
            is_probe = group["is_probe"].to_numpy(zero_copy_only=False)
            positions = to_matrix(group, ["x", "y"])
            probe_xy, results = search(
                positions[is_probe],
                positions[~is_probe],
                group["value"].to_numpy()[~is_probe],
            )
            return pa.table({"x": probe_xy[:, 0], "y": probe_xy[:, 1], value: results})

        # Set the partition count explicitly: the search is CPU-heavy, so data size is a poor guide to parallelism.
        partitioned = rows.repartition(
            get_partition_count(points.sparkSession), *partition_keys
        )
        return partitioned.groupBy(*partition_keys).applyInArrow(
            search_tile, f"x double, y double, {value} bigint"
        )


def _with_shards(rows: DataFrame) -> DataFrame:
    """Hash each row to one shard of its own side and replicate it across the other's. Drop tiles without probes."""
    is_probe = F.col("is_probe")
    shard_counts = rows.groupBy(*TILE).agg(
        F.ceil(F.count_if(is_probe) / PROBES_PER_TASK).alias("probe_shards"),
        F.greatest(F.ceil(F.count_if(~is_probe) / POINTS_PER_TASK), F.lit(1)).alias(
            "point_shards"
        ),
    )
    rows = rows.join(materialize_lookup(shard_counts.filter("probe_shards > 0")), TILE)
    for shard_col, is_own_side in zip(SHARDS, (is_probe, ~is_probe)):
        n_shards = F.col(f"{shard_col}s")
        hashed_shard = F.array(F.pmod(F.xxhash64("x", "y"), n_shards))
        all_shards = F.sequence(F.lit(0), n_shards - 1)
        rows = rows.withColumn(
            shard_col,
            F.explode(F.when(is_own_side, hashed_shard).otherwise(all_shards)),
        )
    return rows.drop("probe_shards", "point_shards")


def _sum_weights_within_radius(
    probes: np.ndarray, points: np.ndarray, weights: np.ndarray, radius: float
) -> np.ndarray:
    """Sum neighbour weights by repeatedly bisecting the probes, pruning points in range of all or none of a group."""
    totals = np.zeros(len(probes), dtype=np.int64)
    stack = [(np.arange(len(probes)), *points.T.copy(), weights)]
    while stack:
        group, xs, ys, weights = stack.pop()
        group_x, group_y = probes[group].T
        if len(group) == 1 or len(group) * len(xs) <= PAIRS_PER_BLOCK:
            totals[group] += (
                np.sqrt((group_x[:, None] - xs) ** 2 + (group_y[:, None] - ys) ** 2)
                <= radius
            ) @ weights
            continue
        left = group_x.min()
        right = group_x.max()
        bottom = group_y.min()
        top = group_y.max()
        signed_distances = (
            np.sqrt((xs - (left + right) / 2) ** 2 + (ys - (bottom + top) / 2) ** 2)
            - radius
        )
        margin = np.hypot(right - left, top - bottom) / 2 + radius * SLACK
        totals[group] += weights @ (signed_distances < -margin)
        candidates = np.flatnonzero(np.abs(signed_distances) <= margin)
        remaining = (xs[candidates], ys[candidates], weights[candidates])
        middle = len(group) // 2
        group = group[
            np.argpartition(group_x if right - left > top - bottom else group_y, middle)
        ]
        stack += [(group[:middle], *remaining), (group[middle:], *remaining)]
    return totals
