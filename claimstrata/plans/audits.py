"""Audits across layers and runs: row and payment reconciliation, restatements, drift and freshness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from claimstrata.functions.dates import month_start, parse_date
from claimstrata.functions.fingerprints import row_digest
from claimstrata.functions.money import difference, exact_sum, to_money, total
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.joins import find_hot_keys, tasks_for
from claimstrata.operators.keysets import KeySet
from claimstrata.plans.cleaning import is_valid_claim
from claimstrata.sources.scratch import ScratchDir


def _sum_or_zero(column: str) -> Column:
    return coalesce(F.sum(column), lit(0)).alias(column)


def reconcile_layers(
    claims: DataFrame, silver: DataFrame, monthly_cost: DataFrame
) -> DataFrame:
    """Return monthly row counts and paid totals, computed independently for each layer.

    `multiplied_rows` counts silver rows in excess of the valid claims, from join fan-out on duplicate member or provider IDs.
    """
    is_valid = is_valid_claim()
    bronze_totals = claims.groupBy(
        month_start(parse_date("service_date")).alias("claim_month")
    ).agg(
        count("*").alias("bronze_rows"),
        count_if(~is_valid).alias("rejected_rows"),
        total(when(is_valid, col("paid_amount"))).alias("valid_paid_amount"),
    )
    silver_totals = silver.groupBy("claim_month").agg(
        count("*").alias("silver_rows"),
        total("paid_amount").alias("silver_paid_amount"),
    )
    gold_totals = monthly_cost.groupBy("claim_month").agg(
        F.sum("total_claims").alias("gold_claims"),
        total("total_paid_amount").alias("gold_paid_amount"),
    )
    layer_totals = union_by_name([bronze_totals, silver_totals, gold_totals])
    return (
        layer_totals.groupBy("claim_month")
        .agg(*map(_sum_or_zero, layer_totals.columns[1:]))
        .selectExpr(
            "claim_month",
            "bronze_rows",
            "rejected_rows",
            "silver_rows - (bronze_rows - rejected_rows) AS multiplied_rows",
            *(
                "silver_rows",
                "gold_claims",
                "valid_paid_amount",
                "silver_paid_amount",
                "gold_paid_amount",
            ),
        )
    )


def find_restatements(
    stored: DataFrame, replaced_keys: KeySet, rebuilt: DataFrame
) -> DataFrame:
    """Find the months and plans whose claim count or paid total changes when rebuilt rows replace stored rows.

    Stored rows are scanned once: each counts toward the before totals, and toward the after totals unless replaced.
    """
    flagged = replaced_keys.flag(stored, "is_replaced")
    combined = union_by_name(
        [
            flagged.withColumns({"before": lit(True), "after": ~col("is_replaced")}),
            rebuilt.withColumns({"before": lit(False), "after": lit(True)}),
        ]
    )
    sides = ("before", "after")
    return (
        combined.groupBy("claim_month", "plan_id")
        .agg(
            *[count_if(side).alias(f"claims_{side}") for side in sides],
            *[
                total(expr(f"IF({side}, paid_amount, 0)")).alias(f"paid_{side}")
                for side in sides
            ],
        )
        .filter("claims_before != claims_after OR paid_before != paid_after")
        .withColumn("paid_change", difference("paid_after", "paid_before"))
    )


def detect_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find the claims whose stored silver rows differ from a rebuild, in column values or duplicate counts.

    Rows on each side are counted by SHA-256 hash, so only an ID, a digest and a few numbers are shuffled instead
    of wide rows. Both aggregations share one shuffle on claim ID, unless the stored data has a hot claim ID.
    """
    combined = union_by_name(
        df.select(
            "claim_id",
            row_digest(stored.columns).alias("digest"),
            "paid_amount",
            lit(sign).alias("sign"),
        )
        for sign, df in ((1, stored), (-1, rebuilt))
    )
    if not find_hot_keys(stored, "claim_id"):
        tasks = tasks_for(stored, rebuilt)
        combined = (
            combined.repartition(tasks, "claim_id")
            if tasks
            else combined.repartition("claim_id")
        )
    sign = col("sign")
    stored_rows = col("stored_rows")
    rebuilt_rows = col("rebuilt_rows")
    drift_type = (
        when(rebuilt_rows == 0, "stale")
        .when(stored_rows == 0, "missing")
        .otherwise("different")
    )
    digest_counts = combined.groupBy("claim_id", "digest").agg(
        count_if(sign > 0).alias("stored"),
        count_if(sign < 0).alias("rebuilt"),
        exact_sum(sign * col("paid_amount")).alias("paid"),
    )
    return (
        digest_counts.groupBy("claim_id")
        .agg(
            bool_or(col("stored") != col("rebuilt")).alias("differs"),
            F.sum("stored").alias("stored_rows"),
            F.sum("rebuilt").alias("rebuilt_rows"),
            to_money(F.sum("paid")).alias("paid_difference"),
        )
        .filter("differs")
        .select(
            "claim_id",
            drift_type.alias("drift"),
            "stored_rows",
            "rebuilt_rows",
            "paid_difference",
        )
    )


def check_freshness(silver: DataFrame, monthly_cost: DataFrame) -> DataFrame:
    """Report per month whether gold is stale, meaning silver rows changed since it was built or the counts differ.

    Gold has one high-water mark per calendar month, so these are broadcast to avoid shuffling silver.
    """
    gold = monthly_cost.groupBy("claim_month").agg(
        F.sum("total_claims").alias("gold_claims"),
        F.max("source_max_last_touched_at").alias("gold_touched_at"),
    )
    gold = ScratchDir(silver.sparkSession).keep(gold)
    watermarks = broadcast(
        gold.selectExpr("claim_month AS gold_month", "gold_touched_at AS mark")
    )
    silver_stats = (
        silver.join(watermarks, expr("claim_month <=> gold_month"), "left")
        .groupBy("claim_month")
        .agg(
            count("*").alias("silver_rows"),
            F.max("last_touched_at").alias("silver_touched_at"),
            expr(
                "count_if(mark IS NULL OR last_touched_at > mark) AS unpublished_rows"
            ),
        )
    )
    return (
        union_by_name([silver_stats, gold])
        .groupBy("claim_month")
        .agg(
            _sum_or_zero("silver_rows"),
            _sum_or_zero("gold_claims"),
            F.max("silver_touched_at").alias("silver_touched_at"),
            F.max("gold_touched_at").alias("gold_touched_at"),
            _sum_or_zero("unpublished_rows"),
        )
        .withColumn(
            "is_stale", expr("unpublished_rows > 0 OR silver_rows != gold_claims")
        )
    )


def summarize_silver_months(silver: DataFrame) -> DataFrame:
    """Summarize silver by month: row count, distinct claims, paid total and last update time.

    Distinct claims are counted separately to avoid shuffling partial sums with every claim ID.
    """
    by_month = silver.groupBy("claim_month")
    claim_counts = by_month.agg(count_distinct("claim_id").alias("distinct_claims"))
    totals = by_month.agg(
        count("*").alias("row_count"),
        total("paid_amount").alias("total_paid_amount"),
        F.max("last_touched_at").alias("last_touched_at"),
    )
    measures = ("row_count", "distinct_claims", "total_paid_amount", "last_touched_at")
    return (
        union_by_name([totals, claim_counts])
        .groupBy("claim_month")
        .agg(*[F.max(name).alias(name) for name in measures])
    )
