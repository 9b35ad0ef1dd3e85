"""Claims reserving: reporting lag triangles and chain-ladder estimates of ultimate payments."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, least, lit, transform

from claimstrata.functions.dates import month_number
from claimstrata.functions.money import exact_sum, to_money
from claimstrata.plans.cleaning import get_dated_claims
from claimstrata.sources.scratch import ScratchDir


def _lag_cells(claims: DataFrame) -> DataFrame:
    lag = month_number(col("ingested_at").cast("date")) - month_number("claim_month")
    return (
        get_dated_claims(claims)
        .withColumn("lag_months", lag)
        .filter("lag_months >= 0")
        .groupBy("claim_month", "lag_months")
        .agg(count("*").alias("claim_count"), exact_sum("paid_amount").alias("paid"))
    )


def lag_triangle(claims: DataFrame) -> DataFrame:
    """Return claim counts and payments by service month and ingestion lag in calendar months."""
    cumulative_window = Window.partitionBy("claim_month").orderBy("lag_months")
    return _lag_cells(claims).select(
        "claim_month",
        "lag_months",
        "claim_count",
        to_money("paid").alias("paid_amount"),
        to_money(F.sum("paid").over(cumulative_window)).alias("cumulative_paid_amount"),
    )


def chain_ladder(claims: DataFrame, horizon: int = 12) -> DataFrame:
    """Estimate each month's ultimate payments, assuming it develops like older months up to a lag of `horizon` months.

    The triangle is small and read twice, so it is materialized first to scan the claims only once.
    """
    triangle, metrics = ScratchDir(claims.sparkSession).keep_measured(
        _lag_cells(claims).filter(col("lag_months") <= horizon),
        valuation=F.max(month_number("claim_month") + col("lag_months")),
    )
    age = lit(metrics["valuation"]).cast("int") - month_number("claim_month")
    cumulative_paid_exprs = [
        f"sum(IF(lag_months <= {lag}, paid, 0))" for lag in range(horizon + 1)
    ]
    monthly = triangle.groupBy("claim_month", age.alias("age_months")).agg(
        transform(array(*map(expr, cumulative_paid_exprs)), to_money).alias("paid_by")
    )
    link_ratios = monthly.selectExpr(
        *[
            f"coalesce(try_divide(sum(paid_by[{lag + 1}]) FILTER (WHERE age_months > {lag}), "
            f"sum(paid_by[{lag}]) FILTER (WHERE age_months > {lag})), 1)"
            for lag in range(horizon)
        ]
    ).first()
    factors_to_ultimate = lit(
        [float(math.prod(link_ratios[age:])) for age in range(horizon + 1)]
    )
    return monthly.select(
        "claim_month",
        "age_months",
        col("paid_by")[horizon].alias("reported_paid_amount"),
        factors_to_ultimate[least("age_months", lit(horizon))].alias(
            "development_factor"
        ),
    ).withColumn(
        "estimated_final_paid_amount", expr("reported_paid_amount * development_factor")
    )
