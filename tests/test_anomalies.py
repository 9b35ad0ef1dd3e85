"""Tests for the shuffle behavior of anomaly scoring."""

from __future__ import annotations

import re

from claimstrata.analytics.anomalies import anomaly_scores
from claimstrata.queries.book import InputDataset
from tests.support import plan_of, rows_of


def test_billing_statistics_are_not_shuffled_with_claims(spark, nothing_fits, odd_book):
    silver = InputDataset(spark, odd_book).silver
    scores = anomaly_scores(silver)
    assert not re.search(r"\) Exchange\nInput.*claim_id.*price_spread", plan_of(scores))
    assert rows_of(scores.select("claim_id")) == rows_of(
        silver.select("claim_id").distinct()
    )
