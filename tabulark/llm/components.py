"""Connected components of a graph stored as an edge list."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulark.llm.storage import RollingCheckpoint
from tabulark.operators.joins import skewed_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node in the edges (`a`, `b`). A root is its component's smallest node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so a chain converges in O(log n) iterations. Each
    step uses only min aggregations and joins, and never collects a node's adjacency list.
    """
    directed = edge_list.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    checkpoint = RollingCheckpoint()
    edges = checkpoint.advance(directed.distinct, "links")
    while not _is_star_forest(edges):
        edges = checkpoint.advance(partial(_small_star, _large_star(edges)), "links")
    return edges


def merge_locally(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find on the (`src`, `dst`) pairs within a task, updating the node-to-root array `roots` in place."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour, if it has a smaller one."""
    joined_df = skewed_join(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "root"),
        "root",
        how="left",
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = skewed_join(edges, _min_neighbours(edges), "node")
    return joined_df.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node that points to a root has exactly one edge."""
    nodes = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        nodes.groupBy("node")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )
