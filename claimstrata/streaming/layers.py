"""Incremental silver and gold updates driven by a stream instead of a daily batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from claimstrata.jobs.lake import Lake
from claimstrata.operators.merge import get_latest_per_key
from claimstrata.operators.partitions import collect_partitions
from claimstrata.operators.staging import stage_rows
from claimstrata.plans.cleaning import (
    clean_claims,
    is_valid_claim,
    standardize_claims,
    with_claim_month,
)
from claimstrata.plans.member_claims import BronzeTables, enrich_claims, member_claims
from claimstrata.plans.summaries import MONTHLY_COST, aggregate_measures
from claimstrata.schemas import TABLE_COLUMNS
from claimstrata.sources.manifest import MonthManifest
from claimstrata.sources.scratch import ScratchDir
from claimstrata.streaming.landing import DELIVERY_ORDER
from claimstrata.streaming.runtime import StreamRunConfig

_REPORT_COLUMNS = [
    name for name in TABLE_COLUMNS[MONTHLY_COST] if name != "source_max_last_touched_at"
]
_NO_DELIVERY = (
    "struct<delivered_at: timestamp_ntz, source_file: string, line_no: bigint>"
)


class SilverAppender:
    """Cleans and enriches incoming claims, appends them to silver, and marks their months for a gold refresh.

    It can append to a table built by the batch job, but rejects a table written by another stream.
    """

    def __init__(self, lake: Lake, members: DataFrame, providers: DataFrame) -> None:
        self._lake = lake
        self._parties = (members, providers)

    def follow(self, claims: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        """Enrich a stream of bronze claim rows and append them to silver."""
        return run.start(
            claims.writeStream.foreachBatch(self.apply_batch), "silver_appender"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lake = self._lake
        enriched_df = member_claims(
            BronzeTables(batch_df, *self._parties), lake.settings.high_cost_threshold
        )
        lake.claims_joined_with(*self._parties).append_batch(enriched_df, batch_id)
        months = collect_partitions(with_claim_month(clean_claims(batch_df)))
        lake.metrics_manifest.add(months)
        lake.manifest.add(months)


class LiveMonthlyCost:
    """Maintains an exact monthly cost report as new and corrected claims arrive out of order.

    A narrow state table holds each claim's current rows and delivery metadata. A claim that becomes invalid is
    retained as a tombstone, so a late-arriving older version cannot restore it. Each batch looks up its claims only
    in their key buckets and rewrites only the affected folders. Distinct counts cannot be updated incrementally,
    so the affected months of the report are then fully recomputed.
    """

    def __init__(self, lake: Lake, members: DataFrame, providers: DataFrame) -> None:
        self._parties = (members, providers)
        self._current = lake.table("silver", "current_claims", bucket_by=["claim_id"])
        self._stale = MonthManifest(
            lake.spark, f"{lake.settings.folder('system')}/months_for_live_cost.json"
        )
        self.report = lake.table("gold", "live_monthly_cost", summary=True)

    def start_from(self, claims: DataFrame) -> None:
        """Bootstrap the state table and the report from claims ingested before the stream starts."""
        initial_df = clean_claims(claims).withColumn(
            "delivery", lit(None).cast(_NO_DELIVERY)
        )
        self._current.size_for(claims)
        self._current.overwrite(self._current_rows(initial_df))
        self.report.overwrite(aggregate_measures(self._current.read(), _REPORT_COLUMNS))

    def follow(self, deliveries: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        """Update the report from a stream of delivered claim rows."""
        return run.start(
            deliveries.writeStream.foreachBatch(self.apply_batch), "live_monthly_cost"
        )

    def apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert the batch's claims and refresh the affected months.

        Idempotent: an older version never replaces a newer one, and months stay marked as stale until refreshed.
        """
        latest_df = get_latest_per_key(
            batch_df.filter(isnotnull("claim_id")), ["claim_id"], DELIVERY_ORDER
        )
        latest_df = latest_df.withColumns(
            {"delivery": struct(*DELIVERY_ORDER), "ingested_at": col("delivered_at")}
        )
        table = self._current
        with ScratchDir(table.spark) as scratch:
            latest_df, claim_ids, _ = stage_rows(scratch, latest_df, ["claim_id"])
            existing_df = claim_ids.matching(
                table.read_folders(table.folders_in_buckets_of(latest_df))
            )
            existing_df = existing_df.select(
                "claim_id", "claim_month", "delivery"
            ).distinct()
            old = stage_rows(scratch, existing_df, ["claim_id"], table.folder())
            stored_df = old.rows.selectExpr(
                "claim_id AS stored_id", "delivery AS stored_delivery"
            )
            updates_df = latest_df.join(
                stored_df,
                expr("claim_id = stored_id AND stored_delivery > delivery"),
                "left_anti",
            )
            new = stage_rows(
                scratch,
                self._current_rows(standardize_claims(updates_df)),
                ["claim_id"],
                table.folder(),
            )
            self._stale.add(table.partitions(old.partitions + new.partitions))
            table.merge(new.rows, new.keys, old.partitions, new.partitions)
        if months := self._stale.read():
            valid_df = self._current.read(months).filter("is_valid")
            self.report.replace_partitions(
                aggregate_measures(valid_df, _REPORT_COLUMNS), months
            )
            self._stale.clear(months)

    def _current_rows(self, standardized_df: DataFrame) -> DataFrame:
        return enrich_claims(standardized_df, *self._parties).select(
            *(
                "claim_id",
                "member_id",
                "provider_id",
                "plan_id",
                "member_state",
                "claim_month",
            ),
            *(
                "billed_amount",
                "paid_amount",
                "delivery",
                is_valid_claim().alias("is_valid"),
            ),
        )
