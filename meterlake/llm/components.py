"""Connected components for distributed graphs in DataFrames and small in-memory graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.session import materialize


def connected_components(
    edges: DataFrame, initial_roots: DataFrame | None = None
) -> DataFrame:
    """Return (node, root) for each non-root node in `edges` (a, b).

    A component's root is its smallest node. Each iteration links every node to its smallest
    neighbour if that is smaller than the node, flattens the trees by pointer jumping, and relabels
    edges with their roots. Every two iterations at least halve the number of nodes with an edge.

    Pass a previous result as `initial_roots` to extend it. `edges` must then reference its roots
    rather than its non-root nodes.
    """
    edges = materialize(edges.filter("a != b"))
    roots = (
        edges.limit(0).toDF("node", "root") if initial_roots is None else initial_roots
    )
    while not edges.isEmpty():
        parent = F.min(F.least("a", "b")).alias("root")
        parent_links = materialize(
            edges.groupBy(F.greatest("a", "b").alias("node")).agg(parent)
        )
        roots = _compress_paths(roots.union(parent_links))
        root_edges = with_component_root(
            with_component_root(edges, roots, "a", "root_a"), roots, "b", "root_b"
        )
        edges = materialize(
            root_edges.filter("root_a != root_b")
            .select("root_a", "root_b")
            .toDF("a", "b")
            .distinct()
        )
    return roots


def with_component_root(
    df: DataFrame, roots: DataFrame, node_col: str = "node", root_col: str = "root"
) -> DataFrame:
    """Add the root of `node_col` as `root_col`. A node missing from `roots` is its own root."""
    return df.join(roots.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        grandparents = materialize(
            with_component_root(parents, parents, "root", "above")
        )
        parents = grandparents.select("node", F.col("above").alias("root"))
        if grandparents.filter("above != root").isEmpty():
            return parents


def find_local_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] == node else []
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots > node))
            roots[frontier] = node
    return roots
