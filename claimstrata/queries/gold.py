"""Gold layer queries: full builds and incremental refreshes of the monthly finance and provider reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from claimstrata import warehouse
from claimstrata.jobs import gold, silver
from claimstrata.jobs.publish import publish_summary
from claimstrata.operators.partitions import Partition, flag_partitions, in_partitions
from claimstrata.plans import audits
from claimstrata.plans.impact import find_months_after_watermark
from claimstrata.plans.summaries import MONTHLY_COST, PROVIDER_SUMMARY, summarize
from claimstrata.queries.book import InputDataset
from claimstrata.session import map_concurrently


def _publish_report(dataset: InputDataset, report_name: str) -> DataFrame:
    lake = dataset.new_lake()
    publish_summary(lake, report_name, dataset.silver)
    return lake.summary(report_name).read()


def gold_monthly_cost_by_plan_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the finance report: monthly cost and distinct member and provider counts by plan and member state."""
    return _publish_report(InputDataset(spark, data_dir), MONTHLY_COST)


def gold_provider_specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the provider report: monthly volume, cost and high-cost claims by specialty and state."""
    return _publish_report(InputDataset(spark, data_dir), PROVIDER_SUMMARY)


def _refresh_report(
    dataset: InputDataset, manifest_months: Sequence[Partition], report_name: str
) -> DataFrame:
    """Build gold, merge the deliveries into silver, refresh gold from the given manifest and return the named report."""
    lake = dataset.lake_with_silver()
    gold.refresh(lake)
    silver.merge_since_high_water_mark(lake, dataset.merged)
    lake.manifest.clear()
    lake.manifest.add(manifest_months)
    refreshed_months = gold.refresh(lake)
    return flag_partitions(
        lake.summary(report_name).read(), refreshed_months, "refreshed"
    )


def gold_refresh_from_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the deliveries, refresh only the pending months in both reports and return the finance report."""
    dataset = InputDataset(spark, data_dir)
    return _refresh_report(dataset, dataset.pending_months(), MONTHLY_COST)


def gold_refresh_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the claim deliveries, refresh months changed since the gold watermark and return the provider report."""
    report_df = _refresh_report(
        InputDataset(spark, data_dir, delivering=["claims"]), [], PROVIDER_SUMMARY
    )
    return report_df.filter(isnotnull("claim_month"))


def gold_freshness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which finance report months would remain stale relative to silver after refreshing the pending months."""
    dataset = InputDataset(spark, data_dir)
    lake = dataset.lake_with_silver()
    compare_columns = ["claim_month", "total_claims", "source_max_last_touched_at"]
    report_df = dataset.scratch.keep(
        summarize(lake.member_claims.read(), MONTHLY_COST).select(compare_columns)
    )
    silver.merge_since_high_water_mark(lake, dataset.merged)
    silver_df = lake.member_claims.read()
    if months := dataset.pending_months() or find_months_after_watermark(
        silver_df, report_df
    ):
        is_refreshed = in_partitions("claim_month", months)
        report_df = report_df.filter(~is_refreshed).union(
            summarize(silver_df.filter(is_refreshed), MONTHLY_COST).select(
                compare_columns
            )
        )
    return audits.check_freshness(silver_df, report_df)


def warehouse_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost summary in pure SQL from views over the bronze tables."""
    warehouse.register_views(InputDataset(spark, data_dir).landed)
    return warehouse.report(spark, "monthly_cost_summary")


def warehouse_sql_on_stored_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three SQL summaries on the silver table after applying the deliveries and return the provider summary."""
    dataset = InputDataset(spark, data_dir)
    warehouse.register_silver(dataset.updated_silver)
    report_dfs = [warehouse.report(spark, name) for name in warehouse.SUMMARIES]
    return map_concurrently(spark, dataset.scratch.keep, report_dfs)[
        warehouse.SUMMARIES.index(PROVIDER_SUMMARY)
    ]
