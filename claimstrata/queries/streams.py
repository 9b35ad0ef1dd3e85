"""Streaming queries. Each replays an input table in several micro-batches, with a restart in between."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimstrata.queries.book import InputDataset
from claimstrata.streaming import landing
from claimstrata.streaming.layers import LiveMonthlyCost, SilverAppender
from claimstrata.streaming.monitors import DailyQualityMonitor, SpendMonitor
from claimstrata.streaming.runtime import replay_as_stream


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines from all feeds exactly once as they arrive and return a per-file summary."""
    dataset = InputDataset(spark, data_dir)
    replay_as_stream(
        dataset.table("feed_lines"),
        partial(landing.land_lines, folder=dataset.scratch.path),
    )
    return landing.summarize_landed_files(spark, dataset.scratch.path)


def stream_claims_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order deliveries, keeping the latest version of each claim."""
    dataset = InputDataset(spark, data_dir)
    latest_claims = landing.LatestClaims(spark, f"{dataset.scratch.path}/latest_claims")
    replay_as_stream(dataset.deliveries("claims"), latest_claims.follow)
    return latest_claims.read()


def stream_drop_resent_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the claims stream so that each distinct record is emitted once."""
    dataset = InputDataset(spark, data_dir)
    distinct_claims = landing.DistinctClaims(
        spark, f"{dataset.scratch.path}/distinct_claims"
    )
    replay_as_stream(dataset.deliveries("claims"), distinct_claims.follow)
    return distinct_claims.read()


def stream_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich incoming claims and append them to silver."""
    dataset = InputDataset(spark, data_dir)
    lake = dataset.new_lake()
    claims_df, members_df, providers_df = dataset.landed
    replay_as_stream(claims_df, SilverAppender(lake, members_df, providers_df).follow)
    return lake.member_claims.read()


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the monthly cost report from a stream of new and corrected claims."""
    dataset = InputDataset(spark, data_dir)
    claims_df, members_df, providers_df = dataset.landed
    monthly_cost = LiveMonthlyCost(dataset.new_lake(), members_df, providers_df)
    monthly_cost.start_from(claims_df)
    replay_as_stream(dataset.deliveries("claims"), monthly_cost.follow)
    return monthly_cost.report.read()


def stream_daily_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily quality and late-arrival metrics for incoming claims and flag days with poor data quality."""
    dataset = InputDataset(spark, data_dir)
    monitor = DailyQualityMonitor(spark, f"{dataset.scratch.path}/daily_quality")
    replay_as_stream(dataset.table("claims"), monitor.follow)
    return monitor.table.read()


def stream_member_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert when a member's annual payments reach 5,000 and update it as late claims arrive."""
    dataset = InputDataset(spark, data_dir)
    monitor = SpendMonitor(spark, dataset.scratch.path)
    replay_as_stream(dataset.table("claims"), monitor.follow)
    return monitor.alerts.read()
