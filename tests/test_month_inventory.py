"""Tests for the monthly summary of the silver table."""

from __future__ import annotations

import re

from claimstrata.operators.frames import create_literal_df
from claimstrata.plans.audits import summarize_silver_months
from tests.support import assert_same_rows, plan_of


def test_claim_id_shuffle_excludes_partial_aggregates(spark):
    rows = [
        ("a", 1, 1.25, 5),
        ("a", 1, 2.0, 7),
        ("b", 1, None, 6),
        ("a", None, 0.5, 1),
        (None, 2, None, None),
    ]
    schema = "claim_id string, claim_month int, paid_amount double, last_touched_at int"
    summary_df = summarize_silver_months(create_literal_df(spark, rows, schema))
    assert re.findall(
        r"\) Exchange\nInput \[(\d+)\].*claim_id", plan_of(summary_df)
    ) == ["2"]
    assert_same_rows(
        summary_df, [(1, 3, 2, 3.25, 7), (None, 1, 1, 0.5, 1), (2, 1, 0, None, None)]
    )
