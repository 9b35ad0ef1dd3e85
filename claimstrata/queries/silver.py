"""Silver layer queries: cleaning, the denormalized claims table, its metrics and incremental updates."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from claimstrata.jobs import silver
from claimstrata.jobs.publish import publish_summary
from claimstrata.operators.frames import create_literal_df
from claimstrata.operators.partitions import flag_partitions
from claimstrata.plans import audits, cleaning, impact
from claimstrata.plans.member_claims import BronzeTables, mask_claims
from claimstrata.plans.summaries import METRICS
from claimstrata.queries.book import InputDataset

# Sources for the masking secret. Spark redacts the values of config keys containing "secret" from its logs.
SECRET_CONF_KEY = "spark.claimstrata.masking.secret"
SECRET_ENV_VAR = "CLAIMSTRATA_MASKING_SECRET"


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid claims with parsed service dates and normalized statuses."""
    return cleaning.clean_claims(InputDataset(spark, data_dir).table("claims"))


def clean_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all members with parsed birth dates and normalized cities and states."""
    return cleaning.clean_members(InputDataset(spark, data_dir).table("members"))


def clean_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all providers with normalized specialties, cities and states."""
    return cleaning.clean_providers(InputDataset(spark, data_dir).table("providers"))


def silver_member_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the denormalized table of valid claims joined to members and providers."""
    dataset = InputDataset(spark, data_dir)
    lake = dataset.new_lake()
    silver.rebuild_claims(lake, dataset.landed)
    return lake.member_claims.read()


def silver_claim_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish claim counts and amounts by month, plan and status."""
    dataset = InputDataset(spark, data_dir)
    lake = dataset.new_lake()
    publish_summary(lake, METRICS, dataset.silver)
    return lake.summary(METRICS).read()


def impacted_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims to rebuild after the deliveries, indicating whether the claim, member or provider changed."""
    return InputDataset(spark, data_dir).impacted


def impacted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months to refresh after the deliveries, covering the old and new partitions of impacted claims."""
    dataset = InputDataset(spark, data_dir)
    return impact.count_impacted_rows_by_month(
        dataset.silver, dataset.impacted_ids, dataset.rebuilt
    )


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries into silver, rebuilding only the claims affected since its high-water mark."""
    dataset = InputDataset(spark, data_dir)
    lake = dataset.lake_with_silver()
    silver.merge_since_high_water_mark(lake, dataset.merged)
    return lake.member_claims.read()


def silver_incremental_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes for the keys changed by the deliveries so that silver matches a full rebuild.

    The backlog is processed in one batch. Daily processing, as with `Settings.exact_silver`, produces the same rows.
    """
    dataset = InputDataset(spark, data_dir)
    lake = dataset.lake_with_silver()
    silver.merge_changed_keys(
        lake,
        dataset.merged,
        BronzeTables(*(df.filter("written") for df in dataset.merged)),
    )
    return lake.member_claims.read()


def silver_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the claim deliveries and recompute only the affected months of the metrics table."""
    dataset = InputDataset(spark, data_dir, delivering=["claims"])
    lake = dataset.lake_with_silver()
    silver.refresh_metrics(lake)
    silver.merge_since_high_water_mark(lake, dataset.merged)
    refreshed_months = silver.refresh_metrics(lake)
    return flag_partitions(
        lake.summary(METRICS).read().filter(isnotnull("claim_month")),
        refreshed_months,
        "refreshed",
    )


def month_manifest_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest after a silver run adds its affected months to those still pending a gold refresh."""
    dataset = InputDataset(spark, data_dir, delivering=["claims"])
    lake = dataset.lake_with_silver()
    pending_months = dataset.pending_months()
    lake.manifest.clear()
    lake.manifest.add(pending_months)
    added_months = silver.merge_since_high_water_mark(lake, dataset.merged)
    rows = [
        (month, month in pending_months, month in added_months)
        for month in lake.manifest.months()
    ]
    manifest_df = create_literal_df(
        spark, rows, "claim_month string, was_pending boolean, added_by_run boolean"
    )
    return manifest_df.withColumn("claim_month", col("claim_month").cast("date"))


def silver_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill only the pending silver months from merged bronze and return a summary of every month."""
    dataset = InputDataset(spark, data_dir)
    lake = dataset.lake_with_silver()
    if months := dataset.pending_months():
        silver.backfill(lake, dataset.merged, months)
    return flag_partitions(
        audits.summarize_silver_months(lake.member_claims.read()), months, "replaced"
    )


def masked_member_claims(
    spark: SparkSession, data_dir: str, secret: str | None = None
) -> DataFrame:
    """Publish the silver claims with tokenized member identities. The masking secret has no default."""
    secret = (
        secret
        or spark.conf.get(SECRET_CONF_KEY, None)
        or os.environ.get(SECRET_ENV_VAR)
    )
    if not secret:
        raise ValueError(
            f"Give the masking secret in the setting {SECRET_CONF_KEY} or in {SECRET_ENV_VAR}."
        )
    dataset = InputDataset(spark, data_dir)
    table = dataset.new_lake().table("silver", "masked_member_claims")
    table.overwrite(mask_claims(dataset.silver, secret))
    return table.read()
