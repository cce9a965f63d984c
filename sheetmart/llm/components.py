"""Distributed connected components for graphs of any size.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014) turn every component into a star around its smallest node. Before each iteration,
every task contracts bounded batches of edges with union-find, which eliminates most iterations.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.batches import Batches, rebatch
from sheetmart.operators.joins import skew_aware_join
from sheetmart.sources.scratch import materialize

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots get no row of their own.

    `edges` has the same two columns; edges are undirected and may contain duplicates. Every
    iteration is materialized, so losing an executor costs at most one iteration.
    """
    edges = edges.select("node", "root").filter("node != root").distinct()
    while True:
        edges = materialize(edges)
        num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
        contract = partial(_contract_edges, limit=edges_per_task)
        edges = materialize(edges.coalesce(num_tasks).mapInArrow(contract, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges in place to a union-find where `roots[i]` is the smallest index in `i`'s set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _contract_edges(batches: Batches, limit: int) -> Batches:
    for batch in rebatch(batches, limit):
        nodes, endpoints = np.unique(
            np.concatenate([batch["node"], batch["root"]]), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_edges(roots, *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(F.min("root").alias("least"), F.count("*").alias("links"))
    return node_stats.filter("least < node AND links > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to the smallest node in its neighbourhood."""
    min_nodes = (
        _symmetrize_edges(edges)
        .groupBy("root")
        .agg(F.min(F.least("node", "root")).alias("least"))
    )
    joined = skew_aware_join(edges, min_nodes, "root", "inner", left_id="node")
    return joined.select("node", F.col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = skew_aware_join(edges, min_nodes, "node", "inner", left_id="root")
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()
