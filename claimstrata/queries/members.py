"""Member reports and models for care management."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimstrata.analytics import members, models
from claimstrata.operators.frames import union_by_name
from claimstrata.queries.book import InputDataset


def utilization_by_age_gender(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compute claims and cost per enrolled member for the given year, by plan, age band and gender."""
    dataset = InputDataset(spark, data_dir)
    return members.utilization(dataset.table("claims"), dataset.table("members"), year)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each member's claims into episodes of care and compute their duration and cost."""
    return members.episodes(InputDataset(spark, data_dir).table("claims"))


def member_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a feature table of recent utilization and cost per member and month."""
    dataset = InputDataset(spark, data_dir)
    table = dataset.new_lake().table("gold", "member_month_features")
    table.overwrite(members.monthly_features(dataset.table("claims")))
    return table.read()


def diagnosis_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three diagnoses that co-occur in the same member."""
    return members.diagnosis_sets(InputDataset(spark, data_dir).table("claims"))


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster member IDs that resolve to the same person across re-enrollments and name changes."""
    dataset = InputDataset(spark, data_dir)
    return members.identity_clusters(
        union_by_name([dataset.table("members"), dataset.deliveries("members")])
    )


def member_cost_forecast(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 1, 1)
) -> DataFrame:
    """Return predicted and actual payments per member for the six months from `cut_off`, training on earlier data."""
    dataset = InputDataset(spark, data_dir)
    return models.cost_forecast(
        dataset.table("claims"), dataset.table("members"), cut_off
    )
