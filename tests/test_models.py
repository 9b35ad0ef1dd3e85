"""Tests for model accuracy on held-out claims and for data leakage past the cutoff date."""

from __future__ import annotations

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from claimstrata.analytics.anomalies import anomaly_scores
from claimstrata.analytics.models import cost_forecast, denial_risk
from claimstrata.operators.frames import create_literal_df
from claimstrata.queries.book import InputDataset
from claimstrata.queries.expected import build_expected_sql
from claimstrata.queries.members import member_cost_forecast
from claimstrata.queries.providers import provider_practice_segments
from claimstrata.queries.review import claim_anomaly_scores, denial_risk_model
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    expected_records,
    to_records,
    rows_of,
)


def test_denial_risk_meets_auc_threshold_and_is_calibrated(spark, medium_book):
    scored = (
        denial_risk_model(spark, medium_book).where("was_denied IS NOT NULL").toPandas()
    )
    denied = scored.was_denied.astype(bool)
    mean_rank = scored.denial_probability.rank()[denied].mean()
    assert (mean_rank - (denied.sum() + 1) / 2) / (~denied).sum() >= 0.70
    assert scored.denial_probability.mean() == pytest.approx(denied.mean(), abs=0.03)


def test_denial_risk_scores_all_holdout_claims_without_label_leakage(spark, odd_book):
    silver = InputDataset(spark, odd_book).silver
    cutoff = date(2025, 7, 1)
    is_holdout = col("service_date") >= cutoff
    outcomes = {
        "claim_status": "DENIED",
        "paid_amount": 0.0,
        "patient_responsibility": 0.0,
    }
    altered_df = silver.withColumns(
        {c: when(is_holdout, v).otherwise(col(c)) for c, v in outcomes.items()}
    )
    scored_df = denial_risk(silver, cutoff)
    predictions = rows_of(scored_df.drop("was_denied"))
    assert all(0 < probability < 1 for _, probability in predictions)
    assert_same_rows(
        denial_risk(altered_df, cutoff).drop("was_denied"), predictions, 1e-9
    )
    labels_sql = f"""
        SELECT claim_id, max(CASE claim_status WHEN 'DENIED' THEN true WHEN 'PAID' THEN false END) AS was_denied
        FROM ({build_expected_sql("clean_claims")}) WHERE service_date >= '{cutoff}' GROUP BY claim_id"""
    assert_matches_sql(scored_df.drop("denial_probability"), labels_sql, odd_book)


def test_cost_forecast_beats_mean_baseline_and_approximates_actual_total(
    spark, medium_book
):
    forecast = member_cost_forecast(spark, medium_book).toPandas()
    predicted = forecast.predicted_paid_amount
    actual = forecast.actual_paid_amount
    assert ((predicted - actual) ** 2).mean() <= 0.85 * actual.var(ddof=0)
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_cost_forecast_covers_all_members_without_data_leakage(spark, odd_book):
    (claims, members, _), cutoff = InputDataset(spark, odd_book).landed, date(
        2025, 1, 1
    )
    forecast_df = cost_forecast(claims, members, cutoff)
    predictions = rows_of(forecast_df.drop("actual_paid_amount"))
    assert all(0 <= amount < math.inf for _, amount in predictions)
    history_df = claims.where(col("service_date").try_cast("date") < cutoff)
    assert_same_rows(
        cost_forecast(history_df, members, cutoff).drop("actual_paid_amount"),
        predictions,
    )
    actuals_sql = f"""
        SELECT member_id, coalesce(round(sum(paid), 2), 0)::DOUBLE AS actual_paid_amount
        FROM (SELECT DISTINCT member_id FROM members WHERE member_id IS NOT NULL)
        LEFT JOIN (FROM ({build_expected_sql("exact_claims")}) WHERE service_date BETWEEN '2025-01-01' AND '2025-06-30')
        USING (member_id) GROUP BY member_id"""
    assert_matches_sql(forecast_df.drop("predicted_paid_amount"), actuals_sql, odd_book)


def test_segments_are_compact_and_assign_providers_to_nearest_centroid(
    spark, medium_book
):
    result = provider_practice_segments(spark, medium_book).toPandas()
    features = [
        np.log(result.claim_count),
        np.log1p(result.mean_paid_amount),
        result.denied_share,
        result.high_cost_share,
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        <= 0.45 * (points**2).sum()
    )


def test_segments_profile_providers_with_minimum_claim_count(spark, odd_book):
    profiles_sql = f"""
        SELECT
            provider_id, count(*) AS claim_count, avg(paid_amount) AS mean_paid_amount,
            count(*) FILTER (claim_status = 'DENIED') / count(*) AS denied_share,
            count(*) FILTER (paid_amount >= 200) / count(*) AS high_cost_share
        FROM ({build_expected_sql("clean_claims")}) GROUP BY provider_id HAVING claim_count >= 20"""
    assert_matches_sql(
        provider_practice_segments(spark, odd_book).drop("segment"),
        profiles_sql,
        odd_book,
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(3)

    def make_claim(
        claim_id: str,
        provider: int,
        price_factor: float = 1,
        paid_ratio: float = 0.8,
        **codes: str,
    ) -> tuple:
        billed = 100 * price_factor * rng.uniform(0.9, 1.1)
        procedure = codes.get("procedure", f"proc{provider % 2}")
        diagnosis = codes.get("diagnosis", "common")
        dimensions = (
            f"M{rng.randrange(20)}",
            f"P{provider}",
            f"specialty{provider % 2}",
        )
        return claim_id, *dimensions, procedure, diagnosis, billed, billed * paid_ratio

    records = [make_claim(f"usual{i}", i % 6) for i in range(900)]
    records += [
        make_claim("price", 0, price_factor=30),
        make_claim("payment", 1, paid_ratio=3),
    ]
    records += [
        make_claim("procedure", 2, procedure="proc1"),
        make_claim("diagnosis", 3, diagnosis="rare"),
    ]
    schema = (
        "claim_id string, member_id string, provider_id string, provider_specialty string, "
        "procedure_code string, diagnosis_code string, billed_amount double, paid_amount double"
    )
    scored = to_records(anomaly_scores(create_literal_df(spark, records, schema)))
    top_anomalies = sorted(scored, key=lambda row: row.anomaly_score)[-4:]
    assert [row.main_reason for row in top_anomalies] == [
        row.claim_id for row in top_anomalies
    ]


def test_every_valid_claim_gets_one_finite_anomaly_score(spark, odd_book):
    scored = to_records(claim_anomaly_scores(spark, odd_book))
    valid_ids = {row.claim_id for row in expected_records("clean_claims", odd_book)}
    assert sorted(row.claim_id for row in scored) == sorted(valid_ids)
    assert all(0 <= row.anomaly_score < math.inf for row in scored)


@pytest.mark.parametrize(
    "query",
    [
        denial_risk_model,
        member_cost_forecast,
        provider_practice_segments,
        claim_anomaly_scores,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_book, query):
    assert rows_of(query(spark, empty_book)) == []
