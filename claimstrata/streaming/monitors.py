"""Streaming monitors for incoming claims: daily data quality metrics and member spend threshold alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from claimstrata.functions.money import EXACT_TYPE, exact_sum, to_money
from claimstrata.operators.staging import stage_rows
from claimstrata.plans.cleaning import (
    get_dated_claims,
    is_valid_claim,
    standardize_claims,
)
from claimstrata.schemas import CLAIM_STATUSES
from claimstrata.session import session_options, get_shuffle_partitions
from claimstrata.sources.scratch import ScratchDir
from claimstrata.sources.table import Table
from claimstrata.streaming.runtime import StreamRunConfig

LATE_AFTER_DAYS = 90
ALERT_ABOVE_REJECTED_PERCENT = 5
SPEND_THRESHOLD = 5000.00

# The daily state is one row per calendar day, so it needs few partitions regardless of stream volume.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


def aggregate_daily_quality(claims: DataFrame) -> DataFrame:
    """Count rejected, undated, unknown-status and late claim rows per ingestion date."""
    ingest_date = col("ingested_at").cast("date")
    counts_df = (
        standardize_claims(claims)
        .groupBy(ingest_date.alias("ingest_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(~is_valid_claim()).alias("rejected_rows"),
            count_if(isnull("service_date")).alias("undated_rows"),
            count_if(~col("claim_status").isin(*CLAIM_STATUSES)).alias(
                "unknown_status_rows"
            ),
            count_if(datediff(ingest_date, "service_date") > LATE_AFTER_DAYS).alias(
                "late_rows"
            ),
        )
    )
    exceeds_threshold = (
        col("rejected_rows") * 100 > col("row_count") * ALERT_ABOVE_REJECTED_PERCENT
    )
    return counts_df.withColumn("alert", exceeds_threshold)


class DailyQualityMonitor:
    """Writes `aggregate_daily_quality` results to a table. There is no watermark, so late rows are always counted."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(
            spark, path, "ingest_year", derive=lambda: year("ingest_date"), summary=True
        )

    def follow(self, claims: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        """Aggregate a stream of bronze claim rows. Each batch overwrites the totals, so replays never double-count."""
        writer = aggregate_daily_quality(claims).writeStream.outputMode("complete")
        with session_options(claims.sparkSession, _SMALL_STATE_CONF):
            return run.start(
                writer.foreachBatch(lambda batch_df, _: self.table.overwrite(batch_df)),
                "daily_quality",
            )


def aggregate_daily_spend(claims: DataFrame) -> DataFrame:
    """Return the count and exact paid total of valid claims per member and service date."""
    return (
        get_dated_claims(claims)
        .groupBy(
            "member_id", year("service_date").alias("service_year"), "service_date"
        )
        .agg(count("*").alias("claims"), exact_sum("paid_amount").alias("paid"))
    )


def compute_spend_alerts(
    spend_df: DataFrame, threshold: float = SPEND_THRESHOLD
) -> DataFrame:
    """Return each member and year whose cumulative spend reaches the threshold, with the date it first did.

    Expects the output of `aggregate_daily_spend`.
    """
    ytd_window = Window.partitionBy("member_id", "service_year").orderBy("service_date")
    return (
        spend_df.withColumn(
            "reached", to_money(F.sum("paid").over(ytd_window)) >= threshold
        )
        .groupBy("member_id", "service_year")
        .agg(
            F.min(when(col("reached"), col("service_date"))).alias("crossed_on"),
            F.sum("claims").alias("claim_count"),
            to_money(F.sum("paid")).alias("total_paid_amount"),
        )
        .filter(isnotnull("crossed_on"))
    )


class SpendMonitor:
    """Maintains one alert per member and year whose payments have reached a threshold.

    A late claim can change the date the threshold was crossed, so a ledger stores one subtotal per member and day.
    Both tables are bucketed by member (`buckets` defaults to the number of shuffle partitions), and each batch reads
    and rewrites only the affected buckets. Each subtotal stores the ID of the last batch it includes, which makes
    batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: float = SPEND_THRESHOLD,
        buckets: int | None = None,
    ) -> None:
        self._threshold = threshold
        self._ledger, self.alerts = (
            Table(
                spark,
                f"{folder}/{name}",
                (),
                bucket_by=["member_id"],
                buckets=buckets or get_shuffle_partitions(spark),
            )
            for name in ("ledger", "alerts")
        )

    def follow(self, claims: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        """Update the spend alerts from a stream of bronze claim rows."""
        return run.start(
            claims.writeStream.foreachBatch(self.apply_batch), "spend_alerts"
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ledger = self._ledger
        ledger.claim_for_stream()
        with ScratchDir(ledger.spark) as scratch:
            spend_df, member_ids, folders = stage_rows(
                scratch, aggregate_daily_spend(batch_df), ["member_id"], ledger.folder()
            )
            subtotals_df = spend_df.withColumn("last_batch", lit(None).cast("long"))
            if ledger.exists():
                subtotals_df = subtotals_df.unionByName(
                    member_ids.matching(ledger.read_folders(folders))
                )
            subtotals_df = scratch.keep(_merge_daily_subtotals(subtotals_df, batch_id))
            ledger.merge(subtotals_df, member_ids, folders, folders)
            self.alerts.merge(
                compute_spend_alerts(subtotals_df, self._threshold),
                member_ids,
                folders,
                folders,
            )


def _merge_daily_subtotals(subtotals_df: DataFrame, batch_id: int) -> DataFrame:
    """Add incoming subtotals to the existing ones. Subtotals that already include this batch are unchanged."""

    def sum_idempotently(column: str) -> Column:
        return coalesce(
            F.max(when(col("last_batch") == batch_id, col(column))), F.sum(column)
        )

    return subtotals_df.groupBy("member_id", "service_year", "service_date").agg(
        sum_idempotently("claims").alias("claims"),
        sum_idempotently("paid").cast(EXACT_TYPE).alias("paid"),
        lit(batch_id).cast("long").alias("last_batch"),
    )
