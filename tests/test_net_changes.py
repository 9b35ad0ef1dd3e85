"""Tests for which columns are shuffled when merging incoming rows."""

from __future__ import annotations

import re

import pytest

from claimstrata.plans.landing import (
    apply_net_changes,
    compute_net_changes,
    with_ingestion_metadata,
)
from claimstrata.queries.book import InputDataset
from claimstrata.schemas import FEEDS, business_key
from claimstrata.sources import scratch
from tests.support import assert_same_rows, plan_of, rows_of


@pytest.mark.parametrize("feed", FEEDS)
def test_record_hash_of_incoming_rows_is_not_shuffled(
    spark, odd_book, monkeypatch, feed
):
    plans, original_store = [], scratch.store

    def spy_store(df, path, **metrics):
        plans.append(plan_of(df))
        return original_store(df, path, **metrics)

    monkeypatch.setattr(scratch, "store", spy_store)
    dataset = InputDataset(spark, odd_book, delivering=[feed])
    merge_keys = [business_key(feed)]
    merged_df = getattr(dataset.merged, feed)
    assert plans and not re.search(r"\) Exchange\nInput.*record_hash", "".join(plans))
    changes_df = compute_net_changes(
        with_ingestion_metadata(dataset.deliveries(feed), feed), merge_keys
    )
    assert_same_rows(
        merged_df,
        rows_of(apply_net_changes(dataset.table(feed), changes_df, merge_keys)),
    )
