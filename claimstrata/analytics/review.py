"""Payment review: denial rates, duplicate billing and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from claimstrata.functions.dates import month_start
from claimstrata.functions.money import exact, to_money, total
from claimstrata.operators.ordered import stratified_sample
from claimstrata.operators.staging import find_duplicate_candidates
from claimstrata.plans.cleaning import (
    clean_claims,
    get_dated_claims,
    is_decided,
    is_denied,
    is_high_cost,
)
from claimstrata.sources.scratch import ScratchDir

_SERVICE_KEY = ("member_id", "provider_id", "service_date", "procedure_code")


def denial_rates(silver_df: DataFrame) -> DataFrame:
    """Compute the denial rate per plan and procedure, along with the procedure's rate across all plans."""
    procedure_window = Window.partitionBy("procedure_code")
    denied_billed = total(when(is_denied(), col("billed_amount")))
    counts_df = (
        silver_df.filter(is_decided())
        .groupBy("plan_id", "procedure_code")
        .agg(
            count("*").alias("decided_claims"),
            count_if(is_denied()).alias("denied_claims"),
            coalesce(denied_billed, lit(0.0)).alias("denied_billed_amount"),
        )
    )
    denied = col("denied_claims")
    decided = col("decided_claims")
    overall_rate = F.sum(denied).over(procedure_window) / F.sum(decided).over(
        procedure_window
    )
    return counts_df.withColumns(
        {"denial_rate": denied / decided, "all_plans_denial_rate": overall_rate}
    )


def duplicate_billing(claims_df: DataFrame) -> DataFrame:
    """Find services billed under multiple claim IDs, and the amount paid in excess of the largest single payment."""
    coded_df = get_dated_claims(claims_df).filter(isnotnull("procedure_code"))
    candidates_df = find_duplicate_candidates(
        ScratchDir(claims_df.sparkSession), coded_df, _SERVICE_KEY
    )
    per_claim_df = candidates_df.groupBy(*_SERVICE_KEY, "claim_id").agg(
        exact(F.max("paid_amount")).alias("paid")
    )
    services_df = per_claim_df.groupBy(*_SERVICE_KEY).agg(
        count("*").alias("claim_count"),
        F.min("claim_id").alias("first_claim_id"),
        to_money(F.sum("paid")).alias("total_paid_amount"),
        to_money(F.sum("paid") - F.max("paid")).alias("excess_paid_amount"),
    )
    return services_df.filter("claim_count > 1")


def audit_sample(
    claims_df: DataFrame,
    high_cost_percent: int = 5,
    other_percent: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible sample of paid claims, stratified by month and oversampling high-cost claims."""
    paid_df = clean_claims(claims_df).filter("claim_status = 'PAID'")
    strata = {
        "claim_month": month_start("service_date"),
        "is_high_cost_claim": is_high_cost(),
    }
    sample_percent = when(col("is_high_cost_claim"), high_cost_percent).otherwise(
        other_percent
    )
    return stratified_sample(
        paid_df.withColumns(strata), list(strata), "claim_id", sample_percent, seed
    )
