"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.cluster import ScratchSpace
from newsgauge.llm.frames import with_group_aggregates


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` to ``component``, the smallest node id in its connected component.

    ``input_edges`` has two columns of node ids. The smallest node of a component gets no row. Every
    step is checkpointed to shared storage, so losing an executor recomputes only one step. No
    node's adjacency list is ever collected in one place.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("component")
    )
    while True:
        edges = scratch.store(edges.filter("node != component").distinct(), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star_step(scratch.store(_large_star_step(edges), "links"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("component", "node")).toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*"))
    )
    return (
        nodes.toDF("node", "least", "degree")
        .filter("least < node AND degree > 1")
        .isEmpty()
    )


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", F.min("other").alias("least")
    )
    return neighbours.filter("other > node").select(
        F.col("other").alias("node"), F.least("node", "least").alias("component")
    )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, "node", "component", F.min("component").alias("least")
    )
    source_node = F.when(F.col("component") == F.col("least"), F.col("node"))
    return neighbours.select(
        source_node.otherwise(F.col("component")).alias("node"),
        F.col("least").alias("component"),
    )
