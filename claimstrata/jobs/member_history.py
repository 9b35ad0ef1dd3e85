"""The member history table (SCD Type 2), updated incrementally with each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from claimstrata.functions.dates import timestamp_literal
from claimstrata.jobs.lake import Lake
from claimstrata.operators.keysets import KeySet, key_size_stats
from claimstrata.operators.staging import stage_rows
from claimstrata.plans.history import extend_member_versions, build_member_versions
from claimstrata.sources.scratch import ScratchDir

_VERSION_KEY = ["member_id", "version_no"]


class MemberHistory:
    """Member records as numbered versions with validity periods. Updates need no state beyond this table."""

    def __init__(self, lake: Lake) -> None:
        self._table = lake.table(
            "silver",
            "member_history",
            partition_by="year",
            derive=lambda: year("valid_from"),
        )

    def start_from(self, members_df: DataFrame) -> None:
        """Initialize the history from the members ingested before the first delivery."""
        self._table.overwrite(build_member_versions(members_df))

    def advance(self, batch_df: DataFrame) -> None:
        """Close the current versions that a delivery changes and insert the new ones, in one idempotent commit.

        Reads only the delivered members' versions that were valid at or after the delivery time. For an in-order
        delivery, these are the current versions.
        """
        table = self._table
        with ScratchDir(table.spark) as scratch:
            earliest = F.min("delivered_at").cast("string")
            batch_df, stats = scratch.keep_measured(
                batch_df, volume=key_size_stats(["member_id"]), earliest=earliest
            )
            member_ids = KeySet(batch_df.select("member_id"), stats["volume"])
            if member_ids.is_empty():
                return
            active_df = table.read().filter(
                col("is_current")
                | (col("valid_to") >= timestamp_literal(stats["earliest"]))
            )
            existing = stage_rows(
                scratch, member_ids.matching(active_df), _VERSION_KEY, table.folder()
            )
            updated = stage_rows(
                scratch,
                extend_member_versions(existing.rows, batch_df),
                _VERSION_KEY,
                table.folder(),
            )
            table.merge(
                updated.rows,
                existing.keys,
                existing.partitions + updated.partitions,
                updated.partitions,
            )

    def read(self) -> DataFrame:
        return self._table.read().drop("seen_at")
