"""Tests for drift detection between the stored silver table and a rebuild."""

from __future__ import annotations

from claimstrata.plans.audits import detect_drift
from tests.support import plan_of, rows_of


def test_detect_drift_uses_single_shuffle(spark):
    stored = spark.range(1000).selectExpr("string(id) AS claim_id", "1d AS paid_amount")
    drift_df = detect_drift(stored, stored.filter("claim_id != '7'"))
    assert plan_of(drift_df).count(") Exchange\n") == 1
    assert rows_of(drift_df) == [("7", "stale", 1, 0, 1.0)]
