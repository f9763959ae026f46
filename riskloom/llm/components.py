"""Connected components of an edge list, computed without collecting it to the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.checkpoints import checkpoint_without_stats


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node of a two-column edge list. A component's root is its smallest node.

    Each iteration links every node to its smallest neighbour, compresses paths by pointer jumping, and contracts the
    trees, so the iteration count is logarithmic in component size. A high-degree node is only ever the key of a partial
    aggregate or of a join against unique keys, where adaptive query execution splits skewed partitions.
    """
    edges, roots = _orient_edges(edge_list), None
    while True:
        parents = _compress_paths(
            checkpoint_without_stats(
                edges.groupBy("node").agg(F.min("root").alias("root"))
            )
        )
        roots = (
            parents
            if roots is None
            else checkpoint_without_stats(
                with_root(roots, "root", parents, "root").union(parents)
            )
        )
        edges = _orient_edges(
            with_root(
                with_root(edges, "node", parents, "node"), "root", parents, "root"
            )
        )
        if edges.isEmpty():
            return roots


def with_root(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of the node in ``node_col``. A node missing from ``roots`` is its own root."""
    root_lookup = roots.select(
        F.col("node").alias("_node"), F.col("root").alias("_root")
    ).hint("merge")
    joined = df.join(root_lookup, F.col(node_col) == F.col("_node"), "left")
    return joined.withColumn(output_col, F.coalesce("_root", node_col)).drop(
        "_node", "_root"
    )


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, computed in memory from the edges ``(left[i], right[i])``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    edges = edge_list.toDF("a", "b").where("a != b")
    return checkpoint_without_stats(
        edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node of a forest directly at the root of its tree."""
    while True:
        grandparents = checkpoint_without_stats(
            with_root(parents, "root", parents, "next")
        )
        parents = grandparents.select("node", F.col("next").alias("root"))
        if grandparents.where("next != root").isEmpty():
            return parents
