"""Iterative graph algorithms over symbols or ids. Each iteration is checkpointed to bound plan size and retry cost."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.joins import join_lookup
from barlake.operators.series import map_batches
from barlake.sources.scratch import materialize, materialize_with_count


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` to the end of its chain, counting the ``hops``.

    Both are null for a node that leads to a cycle. Pointer jumping doubles the distance covered in each
    iteration, and resolves at least one node as long as any resolvable nodes remain.
    """
    non_terminal_nodes = edges.selectExpr("node AS target", "true AS continues")
    initial_paths = edges.join(non_terminal_nodes, "target", "left").selectExpr(
        "node", "target", "1L AS hops", "continues IS NULL AS done"
    )
    paths, n_unresolved = materialize_with_count(initial_paths, "NOT done")
    while n_unresolved:
        next_hops = paths.selectExpr(
            "node AS via", "target", "hops AS more_hops", "done"
        )
        extended_paths = (
            paths.where("NOT done")
            .selectExpr("node", "target AS via", "hops")
            .join(next_hops, "via")
            .selectExpr("node", "target", "hops + more_hops AS hops", "done")
        )
        prev_n_unresolved = n_unresolved
        paths, n_unresolved = materialize_with_count(
            paths.where("done").unionByName(extended_paths), "NOT done"
        )
        if n_unresolved == prev_n_unresolved:
            break
    return paths.selectExpr(
        "node",
        "IF(done, target, NULL) AS target",
        "CAST(IF(done, hops, NULL) AS INT) AS hops",
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to ``root``, the smallest node in its connected component.

    Roots themselves get no row. Each task first computes components over its local edges. The large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), then merge
    them in a logarithmic number of iterations, using aggregations that tolerate nodes of any degree.
    """
    node_type = input_edges.schema["a"].dataType.simpleString()
    local_components = map_batches(
        input_edges.select("a", "b").hint("rebalance"),
        _contract_batches,
        f"node {node_type}, root {node_type}",
    )
    edges = materialize(local_components.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each non-root node of an in-memory edge list to the smallest node in its connected component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        endpoints = local_connected_components(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
        yield pa.record_batch(
            [pa.array(nodes, batch["a"].type) for nodes in endpoints], ["node", "root"]
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Edges always point from the larger ``node`` to the smaller ``root``."""
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return (
        join_lookup(edges, min_neighbours, ["root"], "left")
        .selectExpr("node", "coalesce(least, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = _min_neighbours(edges)
    siblings = (
        edges.join(min_neighbours, "node")
        .where("root <> least")
        .selectExpr("root AS node", "least")
    )
    return (
        min_neighbours.unionByName(siblings)
        .withColumnRenamed("least", "root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (name, outgoing)")
    return (
        endpoints.groupBy("name")
        .agg(F.expr("max(outgoing) = 1 AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
