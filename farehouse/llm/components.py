"""Connected components of a graph whose nodes are 64-bit integers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.llm.frames import salted_join
from farehouse.runtime import stored


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``input_edges`` has columns ``node`` and ``other``. Roots get no output row of their own. Each
    iteration reconnects a node's smaller neighbours to the smallest of them, its parent, and points
    the node at its grandparent (pointer jumping). Edges always point to the smaller node and their
    count never grows. Iteration stops when every component is a star.
    """
    edges = stored(
        input_edges.filter(F.col("node") != F.col("other"))
        .select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        .distinct()
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("other").alias("parent"))
        non_parent_edges = edges.join(parents, "node").filter("other != parent")
        grandparents = parents.toDF("parent", "grandparent")
        ancestors = salted_join(
            parents, grandparents, ["parent"], spread_by="node", how="left"
        )
        updates = non_parent_edges.selectExpr(
            "other as node", "parent as other", "true as moved"
        ).union(
            ancestors.selectExpr(
                "node", "coalesce(grandparent, parent)", "grandparent is not null"
            )
        )
        next_edges = stored(
            updates.groupBy("node", "other").agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges.toDF("node", "root")


def reduce_to_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to at most one edge per node, preserving connectivity."""
    node_ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(indices, 2)
    root = np.arange(len(node_ids))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := root[root], root):
            root = grandparents
    has_parent = root != np.arange(len(node_ids))
    return node_ids[has_parent], node_ids[root[has_parent]]
