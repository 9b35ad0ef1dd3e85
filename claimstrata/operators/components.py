"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, greatest, least

from claimstrata.operators.joins import (
    HotKeys,
    fits_broadcast,
    find_hot_keys,
    salted_join,
)
from claimstrata.sources.scratch import ScratchDir


def connected_components(pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest id in its component. Roots themselves are omitted.

    `pairs` has two columns of node ids; direction and duplicates are ignored. The number of iterations grows with
    the logarithm of the longest path, and no step collects all of a node's neighbours in one place.
    """
    canonical_edges = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("other")
    )
    edges = scratch.keep(canonical_edges.filter("node != other").distinct())
    while not _has_converged(edges):
        hot_keys = (
            []
            if fits_broadcast(edges)
            else find_hot_keys(_symmetrize_edges(edges), "node")
        )
        previous_edges = edges
        edges = scratch.keep(_small_star(_large_star(edges, hot_keys), hot_keys))
        scratch.release(previous_edges)
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("other"), "node").alias("least")
    )
    return salted_join(edges, min_neighbours, "node", "inner", hot_keys)


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id among the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), hot_keys).filter(
        "other > node"
    )
    return larger_neighbours.selectExpr("other AS node", "least AS other").distinct()


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    edges_with_min = _with_min_neighbour(edges, hot_keys)
    return edges_with_min.selectExpr(
        "IF(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("edges"), expr("any(other < node) AS leaf"))
    )
    return degrees.filter("leaf AND edges > 1").isEmpty()
