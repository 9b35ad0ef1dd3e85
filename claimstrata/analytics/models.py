"""Predictive models trained only on data from before a cut-off date."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    log,
    when,
    xxhash64,
    year,
)

from claimstrata.functions.money import total
from claimstrata.operators.joins import lookup_join
from claimstrata.plans.cleaning import (
    clean_claims,
    clean_members,
    is_decided,
    is_denied,
)
from claimstrata.sources.scratch import ScratchDir

# Features available when a claim is submitted, in the order they are fitted.
RISK_FACTORS = ("procedure_code", "plan_id", "provider_id")

# Precision of the normal prior on each level's log-odds effect; it shrinks rare levels toward 0.
PRIOR_PRECISION = 2.0

FORECAST_MONTHS = 6
OLDEST_PLAUSIBLE_AGE = 110


@dataclass(frozen=True)
class DenialModel:
    """Additive model of denial log-odds: an intercept plus one effect per factor.

    Effects are stored as DataFrames, since there can be too many providers for a single coefficient vector.
    """

    base: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, adjudicated: DataFrame) -> DenialModel:
        """Fit the factors sequentially, each to the residual left by the previous ones."""
        scratch = ScratchDir(adjudicated.sparkSession)
        count_aggs = [count("*").alias("claims"), count_if(is_denied()).alias("denied")]
        group_counts = adjudicated.groupBy(*RISK_FACTORS).agg(*count_aggs)
        group_counts, totals = scratch.keep_measured(
            group_counts, claims=F.sum("claims"), denied=F.sum("denied")
        )
        claim_count = totals["claims"] or 0
        denied_count = totals["denied"] or 0
        model = cls(
            math.log((denied_count + 0.5) / (claim_count - denied_count + 0.5)), {}
        )
        for factor in RISK_FACTORS:
            expected_rate = F.sum(col("claims") * col("denial_probability")) / F.sum(
                "claims"
            )
            prior_claims = PRIOR_PRECISION / (expected_rate * (1 - expected_rate))
            smoothed_rate = (F.sum("denied") + prior_claims * expected_rate) / (
                F.sum("claims") + prior_claims
            )
            effect = (_log_odds(smoothed_rate) - _log_odds(expected_rate)).alias(
                "effect"
            )
            effects = (
                model.score(group_counts)
                .groupBy(_null_safe_join_key(factor).alias("level"))
                .agg(effect)
            )
            model = cls(model.base, {**model.effects, factor: scratch.keep(effects)})
        return model

    def score(self, rows: DataFrame) -> DataFrame:
        """Add `denial_probability` to each row. Levels not seen in training have no effect."""
        scored = rows.withColumn("log_odds", lit(self.base))
        for factor, effects in self.effects.items():
            scored = lookup_join(
                scored.withColumn("level", _null_safe_join_key(factor)),
                effects,
                "level",
            )
            scored = scored.withColumn(
                "log_odds", expr("log_odds + coalesce(effect, 0)")
            ).drop("level", "effect")
        return scored.withColumn(
            "denial_probability", expr("1 / (1 + exp(-log_odds))")
        ).drop("log_odds")


def _null_safe_join_key(factor: str) -> Column:
    """Hash a factor's value into a join key that treats null as its own level."""
    return xxhash64(factor)


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def denial_risk(silver: DataFrame, cut_off: date) -> DataFrame:
    """Train on adjudicated claims with a service date before the cut-off, and score all claims on or after it."""
    is_before_cut_off = col("service_date") < cut_off
    model = DenialModel.fit(silver.filter(is_before_cut_off & is_decided()))
    holdout = silver.filter(~is_before_cut_off).select(
        "claim_id", "claim_status", *RISK_FACTORS
    )
    return (
        model.score(holdout)
        .groupBy("claim_id")
        .agg(
            F.max("denial_probability").alias("denial_probability"),
            bool_or(when(is_decided(), is_denied())).alias("was_denied"),
        )
    )


def cost_forecast(claims: DataFrame, members: DataFrame, cut_off: date) -> DataFrame:
    """Return each member's predicted and actual payments for the six months starting at the cut-off.

    Training regresses the last six months' payments on age and the preceding six months' payments and claim count.
    Prediction uses the average of both periods, which is more stable and removes seasonality.
    """
    history = ScratchDir(claims.sparkSession).keep(
        _member_history(claims, members, cut_off)
    )
    mean_age, baseline_claim_count, label_stddev = history.selectExpr(
        "avg(age)", "sum(claims_0)", "stddev(paid_1)"
    ).first()
    age = coalesce("age", lit(mean_age or 0.0))

    def with_features(paid_expr: str, claim_count_expr: str) -> DataFrame:
        return history.withColumn(
            "features",
            array_to_vector(array(expr(paid_expr), expr(claim_count_expr), age)),
        )

    if baseline_claim_count and label_stddev:
        regression = LinearRegression(labelCol="paid_1", solver="normal", regParam=1e-3)
        model = regression.fit(with_features("paid_0", "claims_0"))
        predictions = model.transform(
            with_features("(paid_0 + paid_1) / 2", "(claims_0 + claims_1) / 2")
        )
    else:
        predictions = history.withColumn("prediction", col("paid_1"))
    return predictions.selectExpr(
        "member_id",
        "round(greatest(prediction, 0), 2) AS predicted_paid_amount",
        "paid_2 AS actual_paid_amount",
    )


def _member_history(claims: DataFrame, members: DataFrame, cut_off: date) -> DataFrame:
    """Return each member's age, claim counts and payments by six-month period: 0 and 1 before the cut-off, 2 after."""
    boundaries = [
        add_months(lit(cut_off), FORECAST_MONTHS * offset) for offset in (-2, -1, 0, 1)
    ]
    service_date, measures = col("service_date"), []
    for period in range(3):
        in_period = (service_date >= boundaries[period]) & (
            service_date < boundaries[period + 1]
        )
        measures.append(count_if(in_period).alias(f"claims_{period}"))
        measures.append(
            total(when(in_period, col("paid_amount"))).alias(f"paid_{period}")
        )
    member_totals = clean_claims(claims).groupBy("member_id").agg(*measures)
    age = cut_off.year - year("date_of_birth")
    enrolled = (
        clean_members(members).filter(isnotnull("member_id")).groupBy("member_id")
    )
    enrolled = enrolled.agg(
        F.max(when(age.between(0, OLDEST_PLAUSIBLE_AGE), age)).alias("age")
    )
    return enrolled.join(member_totals, "member_id", "left").fillna(
        0, member_totals.columns[1:]
    )
