"""Connected components of a graph given as an edge list of integer node ids."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.groups import prepare_for_skew_join
from blotter.operators.staging import stage

LINKS_SCHEMA = "node bigint, component bigint"

# Contract this many Arrow batches of edges at a time to bound task memory.
BATCHES_PER_CHUNK = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in the two-column `edges` to its `component`, the smallest node connected to it.

    Each iteration contracts edges into stars within each task, then applies pointer jumping, until every
    component is a star. Edges are partitioned by their larger endpoint to avoid skew: the edges of a huge
    star are never all shuffled to one task.
    """
    # Sort so that a retried task sees the same batches and produces the same output, regardless of input order.
    parents = (
        edges.toDF("node", "component")
        .sortWithinPartitions("node", "component")
        .mapInArrow(_contract_edges, LINKS_SCHEMA)
    )
    while True:
        parents = stage(
            parents.repartition("node").mapInArrow(_contract_edges, LINKS_SCHEMA)
        )
        if _is_star_forest(parents):
            return parents
        next_hops = prepare_for_skew_join(
            parents.groupBy("node").agg(F.min("component")), "node"
        ).toDF("component", "onward")
        parents = parents.join(next_hops, "component", "left").selectExpr(
            "node", "coalesce(onward, component) AS component"
        )


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of each row's node as `output_col`. Nodes missing from `components` use their own id."""
    joined = df.join(components.toDF(node_col, "smaller_node"), node_col, "left")
    return joined.withColumn(output_col, F.coalesce("smaller_node", node_col)).drop(
        "smaller_node"
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in itertools.batched(batches, BATCHES_PER_CHUNK):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_idx = np.unique(endpoints.astype(np.int64), return_inverse=True)
        roots = nodes[local_connected_components(len(nodes), *node_idx.reshape(2, -1))]
        yield pa.record_batch(
            {"node": nodes[roots < nodes], "component": roots[roots < nodes]}
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (id, points)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
