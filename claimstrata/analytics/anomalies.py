"""Anomaly scores for a claim's amounts and codes, relative to its provider and member.

All signals share one scale, roughly standard deviations, so the highest can be reported as the reason for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    percentile_approx,
    sqrt,
    when,
)

from claimstrata.functions.text import normalize_code
from claimstrata.operators.joins import lookup_join, tasks_for, with_source_partition
from claimstrata.operators.merge import get_latest_per_key
from claimstrata.operators.staging import stage_rows
from claimstrata.session import map_concurrently
from claimstrata.sources.scratch import ScratchDir

SIGNALS = ("price", "payment", "procedure", "diagnosis")

# Smoothing weight: the claim count at which a provider's or member's history weighs as much as the population prior.
PRIOR_CLAIMS = 10

# Floor on the spread of log prices and paid shares, so tiny deviations from uniform prices don't score as outliers.
MIN_SPREAD = 0.05

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def anomaly_scores(silver: DataFrame) -> DataFrame:
    """Return per-signal and overall anomaly scores, keeping the highest-scoring silver row for each claim id.

    - `price`: deviation of the billed amount from the procedure's median, adjusted for the provider's price level.
    - `payment`: how far the paid-to-billed ratio exceeds the procedure's median.
    - `procedure`: rarity of the procedure for this provider, smoothed toward its specialty.
    - `diagnosis`: rarity of the diagnosis for this member, smoothed toward the whole population.

    `anomaly_score` is the Euclidean norm of the signals, and `main_reason` names the highest one.
    """
    scratch = ScratchDir(silver.sparkSession)
    rows = scratch.keep(
        silver.select(
            *("claim_id", "member_id", "provider_id", "billed_amount", "paid_amount"),
            *[
                coalesce(normalize_code(column), lit("")).alias(column)
                for column in ("procedure_code", "diagnosis_code", "provider_specialty")
            ],
        )
    ).transform(_with_ratios)
    billing, diagnoses = map_concurrently(
        silver.sparkSession,
        lambda build_profile: scratch.keep(build_profile(rows, scratch)),
        (_billing_profiles, _rare_diagnoses),
    )
    # Only rows with a duplicate or null claim id need to be shuffled for deduplication after scoring.
    duplicate_keys = stage_rows(
        scratch,
        rows.groupBy("claim_id").count().filter("count > 1").select("claim_id"),
        ["claim_id"],
    ).keys
    unique_rows = duplicate_keys.without(rows.filter(isnotnull("claim_id")))
    scored_duplicates = _with_scores(
        duplicate_keys.matching(rows).union(rows.filter(isnull("claim_id"))),
        billing,
        diagnoses,
        rows,
    )
    deduplicated = get_latest_per_key(
        scored_duplicates,
        ["claim_id"],
        ["anomaly_score", *scored_duplicates.columns[1:6]],
    )
    return _with_scores(unique_rows, billing, diagnoses, rows).union(deduplicated)


def _with_scores(
    rows: DataFrame, billing: DataFrame, diagnoses: DataFrame, keys_from: DataFrame
) -> DataFrame:
    """Score each row. The billing profiles are wide, so they are joined last to avoid shuffling them again."""
    num_tasks = tasks_for(keys_from)
    scored = lookup_join(
        with_source_partition(rows),
        diagnoses,
        ["member_id", "diagnosis_code"],
        keys_from=keys_from,
        tasks=num_tasks,
    )
    scored = lookup_join(
        scored,
        billing,
        ["provider_id", "procedure_code"],
        keys_from=keys_from,
        tasks=num_tasks,
    )
    signals = {
        "price": F.abs(col("log_price") - col("expected_price")) / col("price_spread"),
        "payment": (col("paid_share") - col("usual_share")) / col("share_spread"),
        "procedure": col("procedure_rarity"),
        "diagnosis": col("diagnosis_rarity"),
    }
    scored = _with_ratios(scored).select(
        *(
            "claim_id",
            "member_id",
            "provider_id",
            "procedure_code",
            "billed_amount",
            "paid_amount",
        ),
        *[
            F.round(greatest(signals[name], lit(0.0)), 6).alias(f"{name}_score")
            for name in SIGNALS
        ],
    )
    top_signal = greatest(
        *[expr(f"struct({name}_score AS score, '{name}' AS name)") for name in SIGNALS]
    )
    return scored.withColumns(
        {
            "anomaly_score": sqrt(sum(col(f"{name}_score") ** 2 for name in SIGNALS)),
            "main_reason": top_signal["name"],
        }
    )


def _with_ratios(rows: DataFrame) -> DataFrame:
    """Add `log_price` and `paid_share`, which are cheaper to recompute than to store or shuffle."""
    billed = col("billed_amount")
    paid = col("paid_amount")
    paid_share = when((billed > 0) & (paid > 0), paid / billed)
    return rows.withColumns({"log_price": log(billed), "paid_share": paid_share})


def _median_and_spread(
    value_col: str, median_alias: str, spread_alias: str
) -> list[Column]:
    """Return aggregate expressions for the median and an IQR-based spread, both robust to outliers."""
    quartiles = percentile_approx(value_col, [0.25, 0.5, 0.75], 1000)
    spread = greatest((quartiles[2] - quartiles[0]) / _NORMAL_IQR, lit(MIN_SPREAD))
    return [quartiles[1].alias(median_alias), spread.alias(spread_alias)]


def _rarity(
    count_col: str, total_col: str, prior_share_col: str, typical_share_col: str
) -> Column:
    """Score how much less likely a code is than a typical one, as the z-score with the same drop in normal density.

    Counts are leave-one-out, so a claim cannot inflate the probability of its own code.
    """
    probability = (col(count_col) - 1 + PRIOR_CLAIMS * col(prior_share_col)) / (
        col(total_col) - 1 + PRIOR_CLAIMS
    )
    return sqrt(2 * greatest(log(col(typical_share_col) / probability), lit(0.0)))


def _billing_profiles(rows: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute expected log price, median paid share, their spreads and rarity for each provider and procedure."""
    baselines = rows.groupBy("procedure_code").agg(
        *_median_and_spread("log_price", "usual_price", "price_spread"),
        *_median_and_spread("paid_share", "usual_share", "share_spread"),
    )
    billing_stats = rows.groupBy(
        "provider_id", "provider_specialty", "procedure_code"
    ).agg(
        count("*").alias("claims"),
        count("log_price").alias("priced"),
        F.sum("log_price").alias("prices"),
    )
    billing_stats = scratch.keep(
        lookup_join(
            billing_stats, scratch.keep(baselines), "procedure_code", keys_from=rows
        )
    )
    provider_stats = billing_stats.groupBy("provider_id").agg(
        F.sum("claims").alias("provider_claims"),
        (
            F.sum(expr("prices - priced * usual_price"))
            / (F.sum("priced") + PRIOR_CLAIMS)
        ).alias("price_level"),
    )
    procedure_mix = billing_stats.groupBy("provider_specialty", "procedure_code").agg(
        F.sum("claims").cast("double").alias("uses")
    )
    specialty_stats = procedure_mix.groupBy("provider_specialty").agg(
        F.sum("uses").alias("all_uses"),
        expr("sum(uses * uses) / pow(sum(uses), 2) AS typical_share"),
    )
    procedure_mix = procedure_mix.join(
        specialty_stats, "provider_specialty"
    ).withColumn("general_share", expr("uses / all_uses"))
    enriched = lookup_join(billing_stats, provider_stats, "provider_id", "inner")
    return (
        lookup_join(
            enriched,
            scratch.keep(procedure_mix),
            ["provider_specialty", "procedure_code"],
            "inner",
            keys_from=billing_stats,
        )
        .groupBy("provider_id", "procedure_code")
        .agg(
            F.max(col("usual_price") + col("price_level")).alias("expected_price"),
            *[
                F.max(name).alias(name)
                for name in ("price_spread", "usual_share", "share_spread")
            ],
            F.min(
                _rarity("claims", "provider_claims", "general_share", "typical_share")
            ).alias("procedure_rarity"),
        )
    )


def _rare_diagnoses(rows: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Compute the rarity of each diagnosis for each member, keeping only positive scores."""
    diagnosis_counts = scratch.keep(
        rows.groupBy("member_id", "diagnosis_code").agg(count("*").alias("claims"))
    )
    member_totals = diagnosis_counts.groupBy("member_id").agg(
        F.sum("claims").alias("member_claims")
    )
    frequency = col("uses")
    diagnosis_mix, metrics = scratch.keep_measured(
        diagnosis_counts.groupBy("diagnosis_code").agg(
            F.sum("claims").cast("double").alias("uses")
        ),
        uses=F.sum(frequency),
        typical_share=F.sum(frequency * frequency) / F.sum(frequency) ** 2,
    )
    diagnosis_mix = diagnosis_mix.withColumns(
        {
            "general_share": frequency / metrics["uses"],
            "typical_share": lit(metrics["typical_share"]),
        }
    )
    enriched = lookup_join(
        lookup_join(diagnosis_counts, diagnosis_mix, "diagnosis_code"),
        member_totals,
        "member_id",
        "inner",
        keys_from=diagnosis_counts,
    )
    rarity = _rarity("claims", "member_claims", "general_share", "typical_share")
    return enriched.select(
        "member_id", "diagnosis_code", rarity.alias("diagnosis_rarity")
    ).filter("diagnosis_rarity > 0")
