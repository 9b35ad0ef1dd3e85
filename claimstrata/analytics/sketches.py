"""Summaries whose size is independent of claim volume: distinct counts, percentiles and frequent code pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    xxhash64,
    year,
)

from claimstrata.plans.cleaning import clean_claims

PERIODS = ("month", "quarter", "year")
PERCENTILES = (50, 90, 99)

# 2 ** 14 registers: at most 16 kB per sketch and a standard error of 0.8 percent.
HLL_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def monthly_sketches(silver_df: DataFrame) -> DataFrame:
    """Compute the claim count and HyperLogLog sketches of members and providers per plan and month.

    IDs are hashed first because the sketch ignores empty strings.
    """
    return (
        silver_df.filter(isnotnull("claim_month"))
        .groupBy("plan_id", "claim_month")
        .agg(
            count("*").alias("claims"),
            hll_sketch_agg(xxhash64("member_id"), HLL_BITS).alias("members"),
            hll_sketch_agg(xxhash64("provider_id"), HLL_BITS).alias("providers"),
        )
    )


def distinct_by_period(sketches_df: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct members and providers per plan by month, quarter and year."""
    stack_args = ", ".join(
        f"'{period}', trunc(claim_month, '{period}')" for period in PERIODS
    )
    return (
        sketches_df.selectExpr(
            "*", f"stack({len(PERIODS)}, {stack_args}) AS (period_type, period_start)"
        )
        .groupBy("plan_id", "period_type", "period_start")
        .agg(
            F.sum("claims").alias("total_claims"),
            hll_sketch_estimate(hll_union_agg("members")).alias("approx_members"),
            hll_sketch_estimate(hll_union_agg("providers")).alias("approx_providers"),
        )
    )


def paid_percentiles(silver_df: DataFrame) -> DataFrame:
    """Estimate payment percentiles of paid claims per specialty and year. Values are observed, not interpolated."""
    estimates = percentile_approx(
        "paid_amount", [percent / 100 for percent in PERCENTILES], PERCENTILE_ACCURACY
    )
    return (
        silver_df.filter("claim_status = 'PAID' AND service_date IS NOT NULL")
        .groupBy("provider_specialty", year("service_date").alias("service_year"))
        .agg(
            count("*").alias("claim_count"),
            count_if("is_high_cost_claim").alias("high_cost_claim_count"),
            *[
                estimates[i].alias(f"paid_p{percent}")
                for i, percent in enumerate(PERCENTILES)
            ],
        )
    )


def frequent_code_pairs(
    claims_df: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find diagnosis-procedure pairs that occur in at least `1 / support_denominator` of valid claims with both codes.

    Counts are exact. Each task emits one partial count per pair and the final aggregation is distributed across
    executors, whereas frequency sketches would all have to be merged in a single task.
    """
    code_cols = ["diagnosis_code", "procedure_code"]
    coded_df = clean_claims(claims_df).filter(
        "diagnosis_code IS NOT NULL AND procedure_code IS NOT NULL"
    )
    pairs_df = coded_df.groupBy(*code_cols).agg(count("*").alias("approx_claim_count"))
    pairs_df = pairs_df.withColumn(
        "total_rows", pairs_df.agg(F.sum("approx_claim_count")).scalar()
    )
    return pairs_df.filter(
        col("approx_claim_count") * support_denominator >= col("total_rows")
    )
