"""Access to the input tables in a data directory and the bronze and silver states derived from them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimstrata.functions.dates import high_water_mark
from claimstrata.jobs.lake import Lake
from claimstrata.jobs.silver import rebuild_claims, merge_since_high_water_mark
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.keysets import KeySet
from claimstrata.operators.partitions import Partition, collect_partitions
from claimstrata.operators.staging import stage_rows
from claimstrata.plans.impact import get_claims_to_rebuild, find_impacted_since
from claimstrata.plans.landing import (
    apply_net_changes,
    compute_net_changes,
    with_ingestion_metadata,
)
from claimstrata.plans.member_claims import (
    BronzeTables,
    member_claims,
    build_silver_rows,
)
from claimstrata.schemas import FEEDS, business_key
from claimstrata.session import map_concurrently, run_concurrently
from claimstrata.settings import Feed, Gates, Settings
from claimstrata.sources.inputs import DELIVERY_TABLES, input_path, read_input
from claimstrata.sources.scratch import ScratchDir


class InputDataset:
    """Read-only access to the landed tables and subsequent deliveries in a data directory.

    Derived results are computed on first access and cached.

    Args:
        delivering: The feeds whose deliveries are applied in `merged` and everything downstream of it.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, delivering: Sequence[str] = FEEDS
    ) -> None:
        self.spark = spark
        self._data_dir = data_dir
        self._delivering = delivering

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self._data_dir, name)

    def deliveries(self, feed: str) -> DataFrame:
        return self.table(DELIVERY_TABLES[feed])

    def pending_months(self) -> list[Partition]:
        return collect_partitions(self.table("pending_months"))

    def line_feeds(self, names: Sequence[str] = FEEDS) -> list[Feed]:
        """Return feeds that read the raw CSV lines."""
        return [
            Feed(name, input_path(self._data_dir, "feed_lines"), "lines")
            for name in names
        ]

    def delivery_feeds(self, names: Sequence[str] = FEEDS) -> list[Feed]:
        """Return feeds that read the typed deliveries."""
        return [
            Feed(name, input_path(self._data_dir, DELIVERY_TABLES[name]), "deliveries")
            for name in names
        ]

    def delivery_times(self) -> list[str]:
        """Return the sorted delivery timestamps across all feeds."""
        return collect_partitions(
            union_by_name(
                self.deliveries(feed).select("delivered_at") for feed in FEEDS
            ),
            "delivered_at",
        )

    def new_lake(
        self,
        gates: Gates = Gates(fail_on_error=False, offending_values=0),
        **settings: object,
    ) -> Lake:
        """Create an empty lake in the shared scratch directory. By default, its quality gates only count failures."""
        return Lake(
            self.spark, Settings(ScratchDir(self.spark).path, gates=gates, **settings)
        )

    def lake_with_silver(self) -> Lake:
        """Create a lake with the pre-delivery silver table, computing the deliveries' net changes concurrently."""
        lake = self.new_lake()
        run_concurrently(
            self.spark, lambda: rebuild_claims(lake, self.landed), lambda: self.merged
        )
        return lake

    @cached_property
    def scratch(self) -> ScratchDir:
        return ScratchDir(self.spark)

    @cached_property
    def landed(self) -> BronzeTables:
        """The bronze tables before the deliveries."""
        return BronzeTables(*map(self.table, FEEDS))

    @cached_property
    def silver(self) -> DataFrame:
        """The silver claims before the deliveries."""
        return member_claims(self.landed)

    @cached_property
    def merged(self) -> BronzeTables:
        """The bronze tables after the deliveries. A trailing `written` column flags inserted and updated rows."""
        return BronzeTables(
            *map_concurrently(
                self.spark, partial(self._merge, scratch=self.scratch), FEEDS
            )
        )

    def _merge(self, feed: str, scratch: ScratchDir) -> DataFrame:
        """Upsert a feed's deliveries. Materialize all members and providers for repeated joins, but only candidate claims."""
        landed = self.table(feed)
        keys = [business_key(feed)]
        if feed not in self._delivering:
            return landed.withColumn("written", lit(False))
        unhashed = with_ingestion_metadata(self.deliveries(feed), feed).drop(
            "record_hash"
        )
        changes, delivered_keys, _ = stage_rows(
            scratch, compute_net_changes(unhashed, keys), keys
        )
        if feed != "claims":
            return scratch.keep(apply_net_changes(landed, changes, keys))
        unaffected, candidates = delivered_keys.screen(landed)
        return unaffected.withColumn("written", lit(False)).union(
            scratch.keep(apply_net_changes(candidates, changes, keys))
        )

    @cached_property
    def impacted(self) -> DataFrame:
        """The claims impacted by deliveries after silver's watermark, with their change flags."""
        silver = self.silver
        merged, watermark = run_concurrently(
            self.spark,
            lambda: self.merged,
            lambda: high_water_mark(silver, "last_touched_at"),
        )
        return find_impacted_since(merged, watermark)

    @cached_property
    def impacted_ids(self) -> KeySet:
        return stage_rows(
            self.scratch, self.impacted.select("claim_id"), ["claim_id"]
        ).keys

    @cached_property
    def _valid_impacted(self) -> DataFrame:
        claim_ids = self.impacted_ids
        return get_claims_to_rebuild(self.merged.claims, claim_ids)

    @cached_property
    def rebuilt(self) -> DataFrame:
        """The rebuilt silver rows of the impacted claims."""
        return build_silver_rows(
            self._valid_impacted, self.merged.members, self.merged.providers
        )

    @cached_property
    def rebuilt_ids(self) -> KeySet:
        """The ids of the claims whose silver rows are replaced by `rebuilt`."""
        return stage_rows(
            self.scratch,
            self._valid_impacted.select("claim_id").distinct(),
            ["claim_id"],
        ).keys

    @cached_property
    def updated_silver(self) -> DataFrame:
        """The stored silver table after one incremental run."""
        lake = self.lake_with_silver()
        merge_since_high_water_mark(lake, self.merged)
        return lake.member_claims.read()
