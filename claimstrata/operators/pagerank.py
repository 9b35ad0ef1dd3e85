"""PageRank for weighted, directed graphs, with a guaranteed relative error bound.

Teleportation and dangling nodes both distribute rank uniformly, so the ranks solve `x = 1 + damping * P'x`,
normalized to sum to 1. Fixed-point iteration sums the terms `(damping * P')^k * 1`. This module computes several
terms per Spark job and combines them with the least-squares weights of restarted GMRES (Saad and Schultz, 1986),
which takes less than half as many shuffles. Only the terms' small Gram matrix is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from claimstrata.operators.frames import union_by_name
from claimstrata.operators.graphs import Graph
from claimstrata.sources.scratch import ScratchDir

_STEPS_PER_JOB = 6
_TERMS = [f"term_{step}" for step in range(_STEPS_PER_JOB + 1)]


def pagerank(
    graph: Graph, scratch: ScratchDir, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return the `name` and `rank` of each node in a graph with positive edge weights.

    Iteration stops when no node's residual exceeds `tolerance`, which bounds each rank's relative error by twice that.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping factor must be at least 0 and below 1.")
    state = graph.nodes.selectExpr("node AS source", "0d AS score", "1d AS term_0")
    max_residual, terms = 1.0, None
    with graph.walking(_build_transitions(graph, damping), scratch) as join_transitions:
        while graph.size and max_residual > tolerance:
            previous_terms, terms = terms, scratch.keep(
                _propagate(state, join_transitions)
            )
            if previous_terms is not None:
                scratch.release(previous_terms)
            weights, max_residual = _fit_term_weights(terms)
            score = col("score") + _weighted_sum(weights)
            state = terms.select(
                "source", score.alias("score"), _residual(weights).alias("term_0")
            )
    total_score = state.agg(F.sum("score")).scalar()
    return graph.named(
        state.select(
            col("source").alias("node"), (col("score") / total_score).alias("rank")
        )
    )


def _build_transitions(graph: Graph, damping: float) -> DataFrame:
    """Build damped transition probabilities, plus a self-loop with a null `share` to carry each node's earlier terms."""
    out_weights = graph.edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transitions = graph.attach(graph.edges, out_weights, "source").select(
        "source", "target", (col("weight") * damping / col("outgoing")).alias("share")
    )
    return union_by_name(
        [transitions, graph.nodes.selectExpr("node AS source", "node AS target")]
    )


def _propagate(
    state: DataFrame, join_transitions: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add the next terms as columns, using one join and one aggregation by target for each."""
    for step in range(1, len(_TERMS)):
        passthrough_exprs = [
            f"max(IF(share IS NULL, {name}, NULL)) AS {name}"
            for name in ("score", *_TERMS[:step])
        ]
        next_term_expr = (
            f"coalesce(sum(share * {_TERMS[step - 1]}), 0) AS {_TERMS[step]}"
        )
        state = (
            join_transitions(state)
            .groupBy(col("target").alias("source"))
            .agg(*map(expr, [*passthrough_exprs, next_term_expr]))
        )
    return state


def _weighted_sum(weights: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"{weight:.17e}d * {term}"
            for weight, term in zip(weights, _TERMS, strict=False)
        )
    )


def _residual(weights: Sequence[float]) -> Column:
    """Return the residual after the weighted terms are added to the score."""
    return _weighted_sum(-np.diff([1.0, *weights, 0.0]))


def _fit_term_weights(terms: DataFrame) -> tuple[Sequence[float], float]:
    """Fit the term weights and return them with the resulting maximum absolute residual.

    Falls back to fixed-point iteration (all weights 1), which always reduces the L1 residual, if least squares is worse.
    """
    term_diffs = [
        f"({term} - {next_term})"
        for term, next_term in zip(_TERMS, _TERMS[1:], strict=False)
    ]
    dot_products = [
        f"sum({left} * {right})"
        for left in term_diffs
        for right in (*term_diffs, _TERMS[0])
    ]
    normal_equations = np.reshape(
        terms.selectExpr(*dot_products).first(), (len(term_diffs), len(term_diffs) + 1)
    )
    candidates = [
        np.linalg.lstsq(normal_equations[:, :-1], normal_equations[:, -1], rcond=None)[
            0
        ],
        np.ones(len(term_diffs)),
    ]
    abs_residuals = [F.abs(_residual(weights)) for weights in candidates]
    l1_residuals, max_residuals = terms.select(
        array(*map(F.sum, abs_residuals)), array(*map(F.max, abs_residuals))
    ).first()
    best_index = int(np.argmin(l1_residuals))
    return candidates[best_index], max_residuals[best_index]
