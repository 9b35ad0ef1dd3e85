"""Resolve tables and control documents from the settings. These are the only state shared between jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from claimstrata.operators.frames import union_by_name
from claimstrata.plans.landing import ingest_month
from claimstrata.plans.member_claims import BronzeTables, requires_claims_shuffle
from claimstrata.plans.summaries import GOLD_TABLES
from claimstrata.schemas import FEEDS, business_key
from claimstrata.session import Item, Result, map_concurrently
from claimstrata.settings import Settings, Storage
from claimstrata.sources.filesystem import Document
from claimstrata.sources.manifest import MonthManifest
from claimstrata.sources.table import Table

log = logging.getLogger(__name__)


class RunStopped(RuntimeError):
    """Raised when a stop is requested after a step. The next run resumes from the persisted state."""


class Lake:
    """The persisted state of all layers. Only one run may write to a layer at a time.

    Args:
        should_stop: Callback invoked with the name of each completed table, such as `bronze.claims`. Returning
            True stops the run at that point, for example when a maintenance window closes.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: Settings,
        should_stop: Callable[[str], bool] | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._should_stop = should_stop
        self._system = settings.folder("system")
        self.member_claims = self.table(
            "silver", "member_claims", bucket_by=["claim_id"]
        )
        self.manifest = MonthManifest(spark, f"{self._system}/months_for_gold.json")
        self.metrics_manifest = MonthManifest(
            spark, f"{self._system}/months_for_metrics.json"
        )

    def table(self, layer: str, name: str, **layout: object) -> Table:
        """Return a layer's table, partitioned by claim month unless overridden by `layout` or the table's settings."""
        storage = self.settings.tables.get(name, Storage())
        if storage.partition_by is not None and list(storage.partition_by) != [
            "claim_month"
        ]:
            layout = {"partition_by": storage.partition_by}
        return Table(
            self.spark,
            f"{self.settings.folder(layer)}/{name}",
            file_format=storage.format or self.settings.table_format(layer),
            options=storage.options,
            buckets=storage.buckets,
            **layout,
        )

    def bronze(self, feed: str) -> Table:
        """Return a feed's bronze table, partitioned by ingestion month and bucketed by merge keys and record hash."""
        keys_by_feed = {
            feed_config.name: feed_config.merge_keys
            for feed_config in self.settings.feeds
        }
        bucket_by = [
            *(keys_by_feed[feed] if feed in keys_by_feed else [business_key(feed)]),
            "record_hash",
        ]
        return self.table(
            "bronze",
            feed,
            partition_by="ingest_month",
            derive=ingest_month,
            bucket_by=bucket_by,
        )

    def claims_joined_with(
        self, members_df: DataFrame, providers_df: DataFrame
    ) -> Table:
        """Return the silver claims table for writing, accounting for whether these dimension joins shuffle claims."""
        return self.member_claims.for_rows(
            shuffled=requires_claims_shuffle(members_df, providers_df)
        )

    def receipt(self, feed: str, receipt_number: int) -> str:
        """Return the Parquet path for the raw rows of the new files ingested by one merge."""
        return f"{self._system}/receipts/{feed}/receipt={receipt_number}"

    def change_log(self, feed: str, version: int) -> str:
        """Return the Parquet path for the rows inserted and deleted by one version of a feed's table."""
        return f"{self._system}/change_log/{feed}/version={version}"

    def summary(self, name: str) -> Table:
        """Return the silver metrics table or a gold report table."""
        return self.table(
            "gold" if name in GOLD_TABLES else "silver", name, summary=True
        )

    def progress(self, step: str) -> Document:
        """Return a step's checkpoint document, used to resume an interrupted run."""
        return Document(self.spark, f"{self._system}/progress/{step}.json")

    def read_bronze(self) -> BronzeTables:
        return BronzeTables(*(self.bronze(feed).read() for feed in FEEDS))

    def count_bronze(self) -> int:
        """Return the total row count of the three bronze tables."""
        return union_by_name(df.select() for df in self.read_bronze()).count()

    def each(
        self, action: Callable[[Item], Result], items: Iterable[Item]
    ) -> list[Result]:
        """Apply `action` to independent tables concurrently, limited by the `parallel_writes` setting."""
        return map_concurrently(
            self.spark, action, items, self.settings.parallel_writes
        )

    def finished(self, step: str) -> None:
        """Log that a table is up to date, and raise `RunStopped` if a stop is requested."""
        log.info("%s is up to date", step)
        if self._should_stop is not None and self._should_stop(step):
            raise RunStopped(f"Stopped after {step}.")
