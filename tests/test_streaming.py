"""Tests that streaming jobs are idempotent when a micro-batch is replayed after a crash."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from claimstrata import Storage
from claimstrata.jobs import silver
from claimstrata.plans.cleaning import is_valid_claim
from claimstrata.queries.book import InputDataset
from claimstrata.queries.expected import build_expected_sql
from claimstrata.schemas import feed_schema
from claimstrata.sources.table import Table
from claimstrata.streaming.landing import DistinctClaims, LatestClaims
from claimstrata.streaming.layers import LiveMonthlyCost
from claimstrata.streaming.monitors import SpendMonitor
from claimstrata.streaming.runtime import await_queries, replay_as_stream
from tests.support import assert_matches_sql, list_data_files, rows_of


@pytest.fixture
def book(spark, odd_book):
    return InputDataset(spark, odd_book)


def replay_with_crashes(df, job) -> None:
    """Stream ``df`` in two micro-batches, failing each once after its writes but before Spark commits it."""
    original_apply_batch = job.apply_batch
    applied_batch_ids = []

    def apply_then_crash_once(batch_df, batch_id: int) -> None:
        original_apply_batch(batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids.count(batch_id) == 1:
            raise ConnectionError("crash made up for the test")

    def start_with_retry(stream_df, run):
        with pytest.raises(StreamingQueryException, match="made up for the test"):
            await_queries(job.follow(stream_df, run))
        return job.follow(stream_df, run)

    job.apply_batch = apply_then_crash_once
    replay_as_stream(df, start_with_retry, waves=2)
    assert applied_batch_ids == [0, 0, 1, 1]


def test_latest_claims_upsert_is_idempotent_on_batch_replay(
    spark, book, odd_book, tmp_path
):
    job = LatestClaims(spark, str(tmp_path))
    replay_with_crashes(book.deliveries("claims"), job)
    assert_matches_sql(job.read(), build_expected_sql("stream_claims_upsert"), odd_book)


def test_deduplication_preserves_records_on_batch_replay(
    spark, book, odd_book, tmp_path
):
    job = DistinctClaims(spark, str(tmp_path))
    replay_with_crashes(book.deliveries("claims"), job)
    assert_matches_sql(
        job.read(), build_expected_sql("stream_drop_resent_claims"), odd_book
    )


def test_deduplication_keeps_distinct_records_on_hash_collision(spark, tmp_path):
    job = DistinctClaims(spark, str(tmp_path))
    null_fields = (None,) * 7
    for batch_id, ids in enumerate([("a||b", "c"), ("a", "b||c"), ("a||b", "c")]):
        job.apply_batch(
            spark.createDataFrame([(*ids, *null_fields)], feed_schema("claims")),
            batch_id,
        )
    assert rows_of(
        job.read().selectExpr("count(*)", "count(DISTINCT record_hash)")
    ) == [(2, 1)]


def test_live_monthly_cost_is_idempotent_on_batch_replay(book, odd_book):
    claims, members, providers = book.landed
    job = LiveMonthlyCost(book.new_lake(), members, providers)
    job.start_from(claims)
    replay_with_crashes(book.deliveries("claims"), job)
    assert_matches_sql(
        job.report.read(), build_expected_sql("stream_gold_refresh"), odd_book
    )


def test_spend_alerts_are_idempotent_on_batch_replay(spark, book, odd_book, tmp_path):
    monitor = SpendMonitor(spark, str(tmp_path))
    replay_with_crashes(book.table("claims"), monitor)
    assert_matches_sql(
        monitor.alerts.read(),
        build_expected_sql("stream_member_spend_alerts"),
        odd_book,
    )


@pytest.mark.parametrize("state", ["latest_claims", "spend", "current_claims"])
def test_single_row_batch_reads_and_rewrites_only_its_bucket(
    spark, book, tmp_path, monkeypatch, state
):
    state_dir = tmp_path / state
    claims_df = (
        book.deliveries("claims")
        .filter(is_valid_claim())
        .filter("service_date LIKE '2025-03-0_'")
    )
    if state == "current_claims":
        lake = book.new_lake(
            tables={state: Storage(buckets=4)}, paths={"silver": str(tmp_path)}
        )
        job = LiveMonthlyCost(lake, *book.landed[1:])
        job.start_from(book.landed.claims.limit(0))
    else:
        job = (LatestClaims if state == "latest_claims" else SpendMonitor)(
            spark, str(state_dir), buckets=4
        )
    job.apply_batch(claims_df, 0)
    files_before = list_data_files(state_dir)
    original_scan = Table._scan
    scans = []

    def get_buckets(files) -> set[str]:
        return {Path(name).parent.name for name in files}

    def spy_scan(table, *args, **kwargs):
        scans.append(original_scan(table, *args, **kwargs).inputFiles())
        return original_scan(table, *args, **kwargs)

    monkeypatch.setattr(Table, "_scan", spy_scan)
    job.apply_batch(
        claims_df.orderBy(
            "delivered_at", "source_file", "line_no", ascending=False
        ).limit(1),
        1,
    )
    rewritten = get_buckets(files_before ^ list_data_files(state_dir))
    assert len(rewritten) == 1 < len(get_buckets(files_before))
    # Exclude the live report's last scan, which fully recomputes the affected months.
    assert all(
        get_buckets(files) <= rewritten
        for files in (scans[:-1] if state == "current_claims" else scans)
    )
