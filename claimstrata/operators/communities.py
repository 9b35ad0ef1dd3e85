"""Louvain community detection on a weighted graph (Blondel et al., 2008), with nodes moved in parallel.

Modularity counts only the edge weight in excess of what two nodes with those degrees would share by chance, so a
hub connected to every node does not merge the whole graph into one community.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, pmod, when, xxhash64

from claimstrata.operators.graphs import Graph
from claimstrata.sources.scratch import ScratchDir

# When parallel moves reduce modularity, the next iteration moves a smaller sample of nodes, down to one in this many.
_MIN_MOVING_NODES = 8

# Much smaller than any edge weight. Breaks ties deterministically, in favour of the current community.
_EPSILON = 1e-6


class _Assignment(NamedTuple):
    """A community assignment, its modularity, and the maximum gain (`prospect`) from the proposed moves."""

    nodes: DataFrame
    modularity: float
    prospect: float


def find_communities(
    graph: Graph, scratch: ScratchDir, min_gain: float = 1e-3
) -> DataFrame:
    """Return the `name` and `community` id of each node, treating edges as undirected.

    Nodes are moved until the modularity gain falls below `min_gain`. Communities are then aggregated into the nodes
    of a smaller graph, and the process repeats until no communities merge.
    """
    symmetric_edges = graph.edges.union(
        graph.edges.select("target", "source", "weight")
    )
    edges, metrics = scratch.keep_measured(
        _sum_edge_weights(symmetric_edges), total=F.sum("weight")
    )
    total_weight = metrics["total"]
    membership = graph.nodes.selectExpr("node", "node AS community")
    while (
        total_weight
        and (communities := _move_nodes(graph, edges, total_weight, scratch, min_gain))
        is not None
    ):
        membership = _map_to_communities(graph, membership, "community", communities)
        edges = _map_to_communities(graph, edges, "source", communities)
        edges = scratch.keep(
            _sum_edge_weights(_map_to_communities(graph, edges, "target", communities))
        )
    return scratch.keep(graph.named(membership))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source", "target").agg(
        F.sum("weight").cast("double").alias("weight")
    )


def _map_to_communities(
    graph: Graph, df: DataFrame, node_col: str, communities: DataFrame
) -> DataFrame:
    """Replace each node id in `node_col` with its community id."""
    labels = communities.select(
        col("node").alias(node_col), col("community").alias("label")
    )
    labelled_df = graph.attach(df, labels, node_col, keys_from=df)
    return labelled_df.withColumn(node_col, col("label")).select(*df.columns)


def _move_nodes(
    graph: Graph,
    edges: DataFrame,
    total_weight: float,
    scratch: ScratchDir,
    min_gain: float,
) -> DataFrame | None:
    """Return the best assignment found starting from singleton communities, or None if no move improves on them."""
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    singletons = scratch.keep(degrees.withColumn("community", col("node")))
    # Add zero-weight self-loops so that each node's current community is always a candidate.
    neighbours = edges.filter("source != target").union(
        singletons.selectExpr("node", "node", "0d")
    )
    with graph.held_by("source", neighbours, scratch) as materialized_edges:

        def evaluate(nodes: DataFrame) -> _Assignment:
            proposals = _propose_moves(graph, materialized_edges, nodes, total_weight)
            scored_nodes, metrics = scratch.keep_measured(
                proposals, modularity=F.sum("modularity"), prospect=F.sum("gain")
            )
            # Round so that the result does not depend on the floating-point summation order across tasks.
            return _Assignment(
                scored_nodes,
                round(metrics["modularity"], 9),
                round(metrics["prospect"], 9),
            )

        initial = evaluate(singletons)
        best = _optimize_modularity(initial, evaluate, min_gain, scratch)
    return None if best is initial else best.nodes.select("node", "community")


def _optimize_modularity(
    best: _Assignment,
    evaluate: Callable[[DataFrame], _Assignment],
    min_gain: float,
    scratch: ScratchDir,
) -> _Assignment:
    """Apply proposed moves while they improve modularity enough, never accepting a worse assignment."""
    sample_modulus, attempt = 1, 0
    while best.prospect > min_gain and sample_modulus <= _MIN_MOVING_NODES:
        attempt += 1
        is_sampled = pmod(xxhash64("node", lit(attempt)), lit(sample_modulus)) == 0
        new_community = when(is_sampled, col("proposal")).otherwise(col("community"))
        candidate = evaluate(
            best.nodes.select("node", "degree", new_community.alias("community"))
        )
        if candidate.modularity < best.modularity + min_gain / sample_modulus:
            sample_modulus *= 2
        if candidate.modularity > best.modularity:
            best, candidate = candidate, best
        scratch.release(candidate.nodes)
    return best


def _propose_moves(
    graph: Graph, edges: DataFrame, nodes: DataFrame, total_weight: float
) -> DataFrame:
    """Compute each node's modularity contribution, its best candidate community, and the gain from moving there.

    Two singletons would just swap communities, so only the smaller of such a pair may join the other.
    """
    labels = nodes.selectExpr("node AS target", "community AS candidate")
    candidate_weights = (
        graph.attach(edges, labels, "target")
        .groupBy(col("source").alias("node"), "candidate")
        .agg(F.sum("weight").alias("pull"))
    )
    volumes = nodes.groupBy(col("community").alias("candidate")).agg(
        F.sum("degree").alias("volume"), count("*").alias("size")
    )
    candidates = graph.attach(candidate_weights, nodes, "node")
    candidates = graph.attach(candidates, volumes, "candidate", keys_from=labels)
    is_current = col("candidate") == col("community")
    volume_without_node = col("volume") - when(is_current, col("degree")).otherwise(0)
    score = col("pull") - col("degree") * volume_without_node / total_weight
    tie_breaker = when(is_current, 1.0).otherwise(col("candidate") / 2.0**64) * _EPSILON
    is_swap = expr(
        "community = node AND size = 1 AND (volume, candidate) < (degree, node)"
    )
    current_score = F.max(when(is_current, score))
    return (
        candidates.filter(is_current | ~is_swap)
        .groupBy("node", "degree", "community")
        .agg(
            (current_score / total_weight).alias("modularity"),
            max_by("candidate", score + tie_breaker).alias("proposal"),
            (2 * (F.max(score) - current_score) / total_weight).alias("gain"),
        )
    )
