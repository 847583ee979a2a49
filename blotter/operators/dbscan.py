"""Exact grid-based DBSCAN in two dimensions (Gunawan, 2013).

A cell's diagonal is just under the radius, so all points in a cell are neighbours. Every point in a dense cell
is therefore a core point and needs no search, and clusters are connected components of a graph of cells rather
than points. Denser data needs fewer neighbour searches, and the model size is bounded by the area covered:
one cluster label and fewer than `min_points` non-core positions per cell.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.arrays import to_matrix
from blotter.operators.bounded import materialize_lookup, materialize_lookup_with_sums
from blotter.operators.components import (
    connected_components,
    local_connected_components,
    with_component,
)
from blotter.operators.neighbours import SLACK, NeighbourSearch
from blotter.operators.staging import materialize

NOISE = -1

# A cell id is column * COLUMN_STEP + row, so a neighbouring cell's id is found by adding an offset.
COLUMN_STEP = 1 << 32

# Id offsets of the cells that can contain neighbours. Forward offsets only, so each pair is visited once.
CELL_STEPS = [
    dx * COLUMN_STEP + dy for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]

# Side length of the square block each task links, and width of the halo around it, both in cells.
BLOCK_SIDE, BLOCK_MARGIN = 128, 4

OUTERMOST = [
    f"{agg}_by({coord}, {axis})"
    for agg in ("min", "max")
    for axis in "xy"
    for coord in "xy"
]


@dataclass(frozen=True)
class DensityClusters:
    """Fitted DBSCAN model. `cells` labels the cells with core points; `fringe` labels the non-core positions."""

    columns: tuple[str, str]
    radius: float
    cells: DataFrame
    fringe: DataFrame
    n_clusters: int

    def label(self, df: DataFrame) -> DataFrame:
        """Add `role` (core, border or noise) and `cluster` to rows at the fitted positions."""
        x, y = (F.col(name).cast("double") for name in self.columns)
        points = df.withColumns({"x": x, "y": y}).withColumn(
            "cell", _cell_id(self.radius)
        )
        joined = points.join(self.fringe, ["x", "y"], "left").join(
            self.cells, "cell", "left"
        )
        fringe_cluster = F.col("fringe_cluster")
        role = (
            F.when(fringe_cluster.isNull(), "core")
            .when(fringe_cluster == NOISE, "noise")
            .otherwise("border")
        )
        return joined.select(
            *df.columns,
            role.alias("role"),
            F.coalesce(fringe_cluster, "cell_cluster").alias("cluster"),
        )


def fit_dbscan(
    positions: DataFrame,
    columns: Sequence[str],
    search: NeighbourSearch,
    min_points: int,
) -> DensityClusters:
    """Cluster `positions`, which must be materialized and distinct, with `weight` and `first_id` columns.

    Clusters are numbered from 0 in order of their smallest core point id. A border point is assigned the
    lowest cluster number among its core neighbours.
    """
    radius = search.radius
    points = positions.select(*columns, "weight", "first_id").toDF(
        "x", "y", "weight", "first_id"
    )
    points = points.withColumn("cell", _cell_id(radius))
    non_core = _find_non_core_points(points, search, min_points)
    core = points.join(non_core, ["x", "y"], "anti")
    # A cell's node id is its smallest core point id, so each component is also identified by its smallest one.
    extreme_coords = [F.expr(expr).alias(expr) for expr in OUTERMOST]
    cells = core.groupBy("cell").agg(F.min("first_id").alias("node"), *extreme_coords)

    # Most cells can be linked using only their extreme points. A neighbour search is needed only where nearby
    # cells still have different labels; the same search finds the core neighbours of non-core points.
    linked = materialize_lookup(_link_cells_within_blocks(cells, radius))
    provisional = linked.filter("is_in_block")
    labelled = core.join(provisional, "cell")
    probes = non_core.union(labelled.filter("is_undecided").select("x", "y"))
    matches = materialize(search.labels_in_reach(probes, labelled))

    core_matches = (
        matches.join(non_core, ["x", "y"], "anti")
        .select(_cell_id(radius), "label")
        .toDF("cell", "other")
    )
    edges = (
        core_matches.join(provisional, "cell")
        .select("node", "other")
        .union(linked.select("node", "label"))
    )
    components = with_component(
        provisional, "node", connected_components(edges), "component"
    )
    # The cell count is bounded by the area, not the row count, so an unpartitioned window is safe.
    numbered = components.withColumn(
        "cluster", F.dense_rank().over(Window.orderBy("component")) - 1
    )
    numbered = numbered.selectExpr(
        "cell", "node", "cluster", "int(node = component) AS is_first"
    )
    clusters, (n_clusters,) = materialize_lookup_with_sums(numbered, F.col("is_first"))

    cell_clusters = clusters.selectExpr("cell", "cluster AS cell_cluster")
    fringe = _assign_fringe_clusters(
        non_core, matches.join(clusters.selectExpr("node AS label", "cluster"), "label")
    )
    return DensityClusters(
        tuple(columns), radius, cell_clusters, materialize_lookup(fringe), n_clusters
    )


def _cell_side(radius: float) -> float:
    return radius / math.sqrt(2) * (1 - SLACK)


def _cell_id(radius: float) -> Column:
    side = _cell_side(radius)
    return F.floor(F.col("x") / side) * COLUMN_STEP + F.floor(F.col("y") / side)


def _find_non_core_points(
    points: DataFrame, search: NeighbourSearch, min_points: int
) -> DataFrame:
    sparse_cells = (
        points.groupBy("cell")
        .agg(F.sum("weight").alias("n"))
        .filter(F.col("n") < min_points)
    )
    counts = search.count(points.join(sparse_cells, "cell", "semi"), points)
    return materialize_lookup(
        counts.filter(F.col("n_neighbours") < min_points).select("x", "y")
    )


def _link_cells_within_blocks(cells: DataFrame, radius: float) -> DataFrame:
    """Find connected components within each block and its halo, linking cells by their extreme points.

    `label` is the component's smallest node. `is_undecided` flags cells with a potential neighbour labelled differently.
    """

    def link_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        cell_ids = block["cell"].to_numpy()
        extreme_points = to_matrix(block, OUTERMOST).reshape(len(block), -1, 2)
        indexes = (
            pc.index_in((cell_ids[:, None] + CELL_STEPS).ravel(), pa.array(cell_ids))
            .fill_null(-1)
            .to_numpy()
        )
        src = np.flatnonzero(indexes >= 0) // len(CELL_STEPS)
        dst = indexes[indexes >= 0]
        deltas = extreme_points[src, :, None] - extreme_points[dst, None]
        is_linked = (np.sqrt(np.square(deltas).sum(axis=3)) <= radius).any(axis=(1, 2))
        roots = local_connected_components(len(block), src[is_linked], dst[is_linked])
        is_disconnected = roots[src] != roots[dst]
        is_undecided = np.isin(
            np.arange(len(block)), [src[is_disconnected], dst[is_disconnected]]
        )
        labelled = block.select(["cell", "node", "is_in_block"]).append_column(
            "label", block["node"].take(roots)
        )
        return labelled.append_column("is_undecided", pa.array(is_undecided))

    is_in_block = F.lit(True)
    for axis in "xy":
        index = F.floor(F.col(f"min_by({axis}, {axis})") / _cell_side(radius))
        block_bounds = (
            F.floor((index + offset) / BLOCK_SIDE)
            for offset in (-BLOCK_MARGIN, BLOCK_MARGIN)
        )
        cells = cells.withColumn(f"block_{axis}", F.explode(F.sequence(*block_bounds)))
        is_in_block &= F.col(f"block_{axis}") == F.floor(index / BLOCK_SIDE)
    blocks = cells.withColumn("is_in_block", is_in_block).groupBy("block_x", "block_y")
    return blocks.applyInArrow(
        link_block,
        "cell long, node long, is_in_block boolean, label long, is_undecided boolean",
    )


def _assign_fringe_clusters(non_core: DataFrame, matches: DataFrame) -> DataFrame:
    """Assign each non-core position the lowest cluster number among its core neighbours, or NOISE if it has none."""
    candidates = matches.join(non_core, ["x", "y"], "semi").unionByName(
        non_core, allowMissingColumns=True
    )
    return candidates.groupBy("x", "y").agg(
        F.coalesce(F.min("cluster"), F.lit(NOISE)).alias("fringe_cluster")
    )
