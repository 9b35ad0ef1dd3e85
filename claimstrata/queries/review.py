"""Reports and models for payment review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimstrata.analytics import anomalies, models, review
from claimstrata.queries.book import InputDataset


def denial_rates_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute denial rates by plan and procedure and compare them with the rate across all plans."""
    return review.denial_rates(InputDataset(spark, data_dir).silver)


def duplicate_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services billed under multiple claim IDs and compute the potential overpayment."""
    return review.duplicate_billing(InputDataset(spark, data_dir).table("claims"))


def claims_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of each month's paid claims: 5% of high-cost claims and 1% of the rest."""
    return review.audit_sample(InputDataset(spark, data_dir).table("claims"))


def denial_risk_model(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict denial probability for claims with a service date on or after `cut_off`, training on earlier claims."""
    return models.denial_risk(InputDataset(spark, data_dir).silver, cut_off)


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores and reasons for each claim's amounts and codes, relative to its provider and member."""
    return anomalies.anomaly_scores(InputDataset(spark, data_dir).silver)
