"""Task-local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import store


class UnionFind:
    """Union-find over the rows of a batch, so a task can emit one edge per row to its root instead of all pairs."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.root[left], self.root[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `node, root` for each non-isolated node in `input_edges(node, other)`.

    The root is the smallest node in the component. Large-star and small-star steps alternate until the
    edges form stars (Kiveris et al., 2014). The edge count never grows, long chains shrink geometrically,
    and no task has to collect a whole component.
    """
    node = F.col("node")
    neighbor = F.col("other")
    min_neighbor = F.col("least")
    edges = (
        input_edges.filter(node != neighbor)
        .select(F.greatest(node, neighbor), F.least(node, neighbor))
        .toDF("child", "parent")
    )
    while True:
        edges = store(edges.distinct())
        undirected = edges.toDF("node", "other").union(edges.select("parent", "child"))
        nodes = store(
            undirected.groupBy("node").agg(
                F.min(neighbor).alias("least"), F.max(neighbor).alias("greatest")
            )
        )
        roots = nodes.select("node", F.least(node, min_neighbor).alias("root"))
        if nodes.filter(
            (min_neighbor < node) & (min_neighbor != F.col("greatest"))
        ).isEmpty():
            return roots

        large_star = (
            edges.join(roots, F.col("parent") == node)
            .select("child", F.col("root").alias("parent"))
            .distinct()
        )
        min_parents = large_star.groupBy("child").agg(F.min("parent").alias("lowest"))
        new_child = F.when(
            F.col("parent") == F.col("lowest"), F.col("child")
        ).otherwise(F.col("parent"))
        edges = (
            large_star.join(min_parents, "child")
            .select(new_child, "lowest")
            .toDF("child", "parent")
        )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `node`, `root` and `component_id` (the component's minimum id) for each row of `nodes(node, least_id)`."""
    joined = nodes.join(connected_components(edges), "node", "left")
    with_roots = store(
        joined.select("node", "least_id", F.coalesce("root", "node").alias("root"))
    )
    labels = store(
        with_roots.groupBy("root").agg(F.min("least_id").alias("component_id"))
    )
    return with_roots.join(labels, "root").select("node", "root", "component_id")
