"""Distributed connected components, computed without collecting the graph to the driver."""

import numpy as np
from pyspark.sql import DataFrame

from barmill.functions.formulas import aliased_columns
from barmill.llm.skew import salted_join
from barmill.runtime import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the smallest node in its component.

    `edges` has the columns `node` and `parent`, the smaller endpoint. Each iteration redirects a
    node's edge to its smallest neighbour to that neighbour's own smallest neighbour (pointer
    jumping), and rewires its other edges to the smallest neighbours of both endpoints. The edge
    count never grows, and path lengths halve.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while True:
        min_parents = edges.groupBy("node").agg(
            *aliased_columns(above_node="min(parent)")
        )
        edges_with_min = materialize(
            salted_join(edges, min_parents, ["node"], "parent")
        )
        grandparents = edges_with_min.where("parent = above_node").select(
            *aliased_columns(parent="node", above_parent="above_node")
        )
        src_expr = "if(parent = above_node, node, above_node)"
        dst_expr = "coalesce(above_parent, parent)"
        updated_edges = (
            salted_join(edges_with_min, grandparents, ["parent"], "node", "left")
            .select(
                *aliased_columns(
                    node=f"greatest({src_expr}, {dst_expr})",
                    parent=f"least({src_expr}, {dst_expr})",
                    moved="parent != above_node OR above_parent IS NOT NULL",
                )
            )
            .where("node != parent")
            .groupBy("node", "parent")
            .agg(*aliased_columns(moved="any(moved)"))
        )
        updated_edges, metrics = materialize_with_metrics(
            updated_edges, n_moved="count_if(moved)"
        )
        edges = updated_edges.drop("moved")
        if not metrics["n_moved"]:
            return edges.withColumnRenamed("parent", "root")


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to the smallest reachable node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        left, right = root[left], root[right]
    is_non_root = root != np.arange(len(nodes))
    return nodes[is_non_root], nodes[root[is_non_root]]
