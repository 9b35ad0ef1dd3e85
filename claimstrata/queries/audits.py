"""Reconcile row counts and amounts across layers and across an incremental run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstrata.plans import audits
from claimstrata.plans.member_claims import member_claims
from claimstrata.plans.summaries import MONTHLY_COST, summarize
from claimstrata.queries.book import InputDataset


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly claim row counts and paid amounts across bronze, silver and gold."""
    dataset = InputDataset(spark, data_dir)
    return audits.reconcile_layers(
        dataset.landed.claims, dataset.silver, summarize(dataset.silver, MONTHLY_COST)
    )


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the deliveries change the published claim counts and paid amounts per month and plan."""
    dataset = InputDataset(spark, data_dir)
    return audits.find_restatements(
        dataset.silver, dataset.rebuilt_ids, dataset.rebuilt
    )


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claims that differ between a watermark-based incremental update of silver and a full rebuild."""
    dataset = InputDataset(spark, data_dir)
    return audits.detect_drift(dataset.updated_silver, member_claims(dataset.merged))
