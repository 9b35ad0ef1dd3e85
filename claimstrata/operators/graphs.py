"""A weighted, directed graph for iterative algorithms that repeatedly join edges with per-node values."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from claimstrata.operators.joins import HotKeys, find_hot_keys, salted_join
from claimstrata.session import get_shuffle_partitions
from claimstrata.sources.scratch import ScratchDir

# Each node has at most ten numeric values, so a broadcast of this many nodes stays below 50 MB.
MAX_BROADCAST_NODES = 500_000

# Minimum number of edges that justifies a separate task.
_EDGES_PER_TASK = 50_000

# Larger tasks do more map-side aggregation before a shuffle. Partial sums for this many edges fit in task memory.
_MAX_EDGES_PER_TASK = 2_000_000

# Approximate number of iterations in a walk, each of which joins the edges with new values.
_STEPS_PER_WALK = 50


@dataclass(frozen=True)
class Graph:
    """A graph with 64-bit integer node ids, which join and group several times faster than strings.

    Attributes:
        nodes: Each node's `name` and its id, `node`.
        edges: `source`, `target` and `weight`.
        size: The number of nodes.
        hubs: Hot keys for nodes with too many edges for one task. Used only when values are not broadcast.
    """

    nodes: DataFrame
    edges: DataFrame
    size: int
    hubs: HotKeys

    @classmethod
    def of(cls, edges: DataFrame, scratch: ScratchDir) -> Graph:
        """Build a graph from materialized edges, hashing node names to ids with the first collision-free seed."""
        names = scratch.keep(
            edges.selectExpr("explode(array(source, target)) AS name").distinct()
        )
        seed = 0
        while True:
            nodes = names.withColumn("node", _hash_node_name("name", seed))
            num_nodes, num_distinct_ids = nodes.agg(
                count("*"), count_distinct("node")
            ).first()
            if num_distinct_ids == num_nodes:
                break
            seed += 1
        edges = edges.select(
            *[
                _hash_node_name(column, seed).alias(column)
                for column in ("source", "target")
            ],
            "weight",
        )
        endpoints = edges.selectExpr("explode(array(source, target)) AS node")
        return cls(
            nodes,
            edges,
            num_nodes,
            (
                []
                if num_nodes <= MAX_BROADCAST_NODES
                else find_hot_keys(endpoints, "node")
            ),
        )

    @contextmanager
    def held_by(
        self, endpoint_col: str, edges: DataFrame, scratch: ScratchDir
    ) -> Iterator[DataFrame]:
        """Materialize edges for repeated aggregation by `endpoint_col`.

        In a small graph, edges are partitioned by that column and cached, so aggregations need no shuffle. Skew is
        bounded because even a hub has no more edges than there are nodes. In a large graph, edges are only written
        to scratch storage.
        """
        materialized_edges, metrics = scratch.keep_measured(edges, edges=count("*"))
        if self.size > MAX_BROADCAST_NODES:
            yield materialized_edges
            return
        num_partitions = min(
            metrics["edges"] // _EDGES_PER_TASK + 1,
            get_shuffle_partitions(edges.sparkSession),
        )
        cached_edges = (
            materialized_edges.repartition(num_partitions, endpoint_col)
            .sortWithinPartitions(endpoint_col)
            .persist()
        )
        try:
            yield cached_edges
        finally:
            cached_edges.unpersist()

    @contextmanager
    def walking(
        self, edges: DataFrame, scratch: ScratchDir
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that joins the edges with each iteration's values on `source`, for aggregation by target.

        Every broadcast passes through the driver, so values are broadcast only if their total size across all
        iterations is small. Otherwise the edges are partitioned by source and cached, with hubs salted across all
        partitions, and only the values are shuffled.
        """
        if self.size * _STEPS_PER_WALK <= MAX_BROADCAST_NODES:
            with self.held_by("target", edges, scratch) as cached_edges:
                yield lambda node_values: self.attach(
                    cached_edges, node_values, "source"
                )
            return
        materialized_edges, metrics = scratch.keep_measured(edges, edges=count("*"))
        num_partitions = max(
            metrics["edges"] // _MAX_EDGES_PER_TASK + 1,
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        num_salts = (
            when(xxhash64("source").isin(list(self.hubs)), num_partitions)
            .otherwise(1)
            .cast("long")
        )
        join_keys = ["source", "lane"]
        cached_edges = (
            materialized_edges.withColumn("lane", pmod("target", num_salts))
            .repartition(num_partitions, *join_keys)
            .persist()
        )

        def join_values(node_values: DataFrame) -> DataFrame:
            salted_values = node_values.withColumn(
                "lane", explode(sequence(lit(0).cast("long"), num_salts - 1))
            )
            return cached_edges.join(
                salted_values.repartition(num_partitions, *join_keys).hint(
                    "shuffle_hash"
                ),
                join_keys,
            ).drop("lane")

        try:
            # Spark's planner uses a cached DataFrame's partitioning only after the cache is materialized.
            cached_edges.count()
            yield join_values
        finally:
            cached_edges.unpersist()

    def attach(
        self,
        rows: DataFrame,
        node_values: DataFrame,
        join_key: str,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join rows with a few numeric values per node: a broadcast join in a small graph, otherwise a salted join.

        The hubs are salted by default. If other keys may be skewed, pass `keys_from` to detect hot keys in it instead.
        """
        if self.size <= MAX_BROADCAST_NODES:
            return rows.join(broadcast(node_values), join_key)
        hot_keys = (
            self.hubs if keys_from is None else find_hot_keys(keys_from, join_key)
        )
        return salted_join(rows, node_values, join_key, "inner", hot_keys)

    def named(self, node_values: DataFrame) -> DataFrame:
        """Replace each node id in `node_values` with the node's `name`."""
        return self.attach(self.nodes, node_values, "node").drop("node")


def _hash_node_name(name: str, seed: int) -> Column:
    return xxhash64(lit(seed), name)
