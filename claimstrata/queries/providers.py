"""Provider reports for network management."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstrata.analytics import providers
from claimstrata.queries.book import InputDataset


def provider_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each provider's payments and denials against all providers for the same procedures."""
    return providers.peer_benchmark(InputDataset(spark, data_dir).table("claims"))


def provider_panel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute members to their most-visited provider and sum each panel's annual cost across all billing providers."""
    return providers.panel_cost(InputDataset(spark, data_dir).table("claims"))


def provider_practice_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment providers into five peer groups by volume, price level, denials and high-cost share."""
    return providers.practice_segments(InputDataset(spark, data_dir).table("claims"))


def provider_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each provider's centrality in the graph of member transitions between providers."""
    return providers.referral_rank(InputDataset(spark, data_dir).table("claims"))


def provider_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect provider communities: groups whose members mostly move between providers in the same group."""
    return providers.care_networks(InputDataset(spark, data_dir).table("claims"))
