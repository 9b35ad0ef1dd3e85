"""Multiplicative effects of plan, member state and specialty on payment per claim, each controlling for the others.

Bailey's minimum-bias method needs only the claim count and payments per rating cell (combination of levels), so
the claims are scanned once. The cells are materialized once, and each iteration writes only the factors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, try_divide

from claimstrata.functions.money import exact_sum, to_money
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.joins import (
    HotKeys,
    fits_broadcast,
    find_hot_keys,
    salted_join,
)
from claimstrata.sources.scratch import ScratchDir

DIMENSIONS = ("plan_id", "member_state", "provider_specialty")

# Stop once every factor's relative change is below this; further iterations would only add rounding noise.
_CONVERGENCE_TOLERANCE = 1e-13


def relativities(silver: DataFrame, max_iterations: int = 20) -> DataFrame:
    """Fit one factor per dimension and level, starting from 1 and stopping at convergence or `max_iterations`."""
    scratch = ScratchDir(silver.sparkSession)
    cells, cell_metrics = scratch.keep_measured(
        silver.dropna(subset=list(DIMENSIONS))
        .groupBy(*DIMENSIONS)
        .agg(count("*").alias("claims"), exact_sum("paid_amount").alias("paid")),
        mean=F.sum("paid").cast("double") / F.sum("claims"),
    )
    stack_args = ", ".join(f"'{name}', {name}" for name in DIMENSIONS)
    factors = scratch.keep(
        cells.selectExpr(
            f"stack({len(DIMENSIONS)}, {stack_args}) AS (dimension, level)",
            "claims",
            "paid",
        )
        .groupBy("dimension", "level")
        .agg(
            F.sum("claims").alias("claims"),
            F.sum("paid").alias("paid"),
            lit(1.0).alias("relativity"),
        )
    )
    hot_keys = (
        None
        if fits_broadcast(factors)
        else {name: find_hot_keys(cells, name) for name in DIMENSIONS}
    )
    for _ in range(max_iterations):
        updated_factors, change_metrics = scratch.keep_measured(
            _sweep(cells, factors, cell_metrics["mean"], hot_keys), most=F.max("change")
        )
        scratch.release(factors)
        factors = updated_factors
        if (change_metrics["most"] or 0) < _CONVERGENCE_TOLERANCE:
            break
    return factors.select(
        "dimension",
        "level",
        col("claims").alias("claim_count"),
        to_money("paid").alias("total_paid_amount"),
        "relativity",
    )


def _sweep(
    cells: DataFrame,
    factors: DataFrame,
    mean_paid: float | None,
    hot_keys: dict[str, HotKeys] | None,
) -> DataFrame:
    """Update each dimension's factors in turn, using salted joins if `hot_keys` is given and broadcast joins if not."""
    factors_by_dimension = {
        name: factors.filter(col("dimension") == name) for name in DIMENSIONS
    }
    expected_paid = F.sum(
        expr(" * ".join(["claims", *(f"{name}_factor" for name in DIMENSIONS)]))
    ) * lit(mean_paid)
    correction = coalesce(
        try_divide(F.sum("paid").cast("double"), expected_paid), lit(1.0)
    )
    for dimension in DIMENSIONS:
        rated_cells = cells
        for name, level_factors in factors_by_dimension.items():
            level_factors = level_factors.select(
                col("level").alias(name), col("relativity").alias(f"{name}_factor")
            )
            rated_cells = (
                salted_join(rated_cells, level_factors, name, "inner", hot_keys[name])
                if hot_keys
                else rated_cells.join(broadcast(level_factors), name)
            )
        factors_by_dimension[dimension] = rated_cells.groupBy(
            lit(dimension).alias("dimension"), col(dimension).alias("level")
        ).agg(
            F.sum("claims").alias("claims"),
            F.sum("paid").alias("paid"),
            (F.max(f"{dimension}_factor") * correction).alias("relativity"),
            F.abs(correction - 1).alias("change"),
        )
    return union_by_name(factors_by_dimension.values())
