"""Streaming ingestion into bronze: land raw lines, upsert the latest version of each claim, and deduplicate records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimstrata.functions.dates import month_start, parse_date
from claimstrata.functions.fingerprints import record_hash
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.staging import stage_rows
from claimstrata.plans.landing import FILE_ORDER, with_ingestion_metadata
from claimstrata.schemas import FEEDS, business_key, source_columns
from claimstrata.session import get_shuffle_partitions
from claimstrata.settings import Feed
from claimstrata.sources.csv_lines import parse_lines
from claimstrata.sources.feeds import stream_files
from claimstrata.sources.inputs import landed_schema
from claimstrata.sources.scratch import ScratchDir
from claimstrata.sources.table import Table
from claimstrata.streaming.runtime import StreamRunConfig

DELIVERY_ORDER = ("delivered_at", *FILE_ORDER)

_CLAIM_COLUMNS = source_columns("claims")


def land_files(
    spark: SparkSession, feeds: Sequence[Feed], run: StreamRunConfig, folder: str
) -> list[StreamingQuery]:
    """Append each feed's incoming files to `folder/feed` as typed rows with ingestion metadata."""
    streams = {
        feed.name: with_ingestion_metadata(
            stream_files(spark, feed), feed.name, feed.schema_name
        )
        for feed in feeds
    }
    return _start_append_stream(streams, run, folder)


def land_lines(
    lines: DataFrame, run: StreamRunConfig, folder: str
) -> list[StreamingQuery]:
    """Like `land_files`, but for a single stream of raw CSV lines from all feeds."""
    return _start_append_stream(
        {
            feed: with_ingestion_metadata(parse_lines(lines, feed), feed)
            for feed in FEEDS
        },
        run,
        folder,
    )


def _start_append_stream(
    streams: Mapping[str, DataFrame], run: StreamRunConfig, folder: str
) -> list[StreamingQuery]:
    """Start one append query per feed. The file sink commits each batch exactly once, even across restarts."""
    output_dfs = {feed: df.drop("line_no") for feed, df in streams.items()}
    return [
        run.start(
            df.writeStream.format("parquet").option("path", f"{folder}/{feed}"),
            f"land_{feed}",
        )
        for feed, df in output_dfs.items()
    ]


def summarize_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ingestion statistics per source file for the three feeds landed under `folder`."""
    landed_df = union_by_name(
        spark.read.schema(landed_schema(feed).add("record_hash", "string"))
        .parquet(f"{folder}/{feed}")
        .withColumnRenamed(business_key(feed), "business_key")
        for feed in FEEDS
    )
    return landed_df.groupBy("record_source", "source_file").agg(
        count("*").alias("row_count"),
        count_if(isnull("business_key")).alias("null_key_rows"),
        count_distinct("record_hash").alias("distinct_records"),
        F.max("ingested_at").alias("ingested_at"),
    )


class DistinctClaims:
    """An append-only table of deduplicated claim records.

    Duplicates can arrive arbitrarily late, so deduplication state can never expire and the table itself serves as
    that state. It is partitioned by service month, and each batch scans only the months it has records for.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = Table(spark, path)

    def follow(self, deliveries: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        """Deduplicate a stream of delivered claim rows into the table."""
        return run.start(
            deliveries.writeStream.foreachBatch(self.apply_batch), "distinct_claims"
        )

    def read(self) -> DataFrame:
        return self._table.read().select(*_CLAIM_COLUMNS, "record_hash")

    def apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Append records that are not already in the table. Idempotent, even with a new checkpoint."""
        month = month_start(parse_date("service_date")).alias("claim_month")
        distinct_df = batch_df.select(
            *_CLAIM_COLUMNS, record_hash(_CLAIM_COLUMNS).alias("record_hash"), month
        ).distinct()
        with ScratchDir(self._table.spark) as scratch:
            incoming_df, hashes, months = stage_rows(
                scratch, distinct_df, ["record_hash"], "claim_month"
            )
            if self._table.exists():
                # Compare column values too, because text containing the separator can cause hash collisions.
                record = struct("record_hash", *_CLAIM_COLUMNS)
                existing_df = hashes.screen(self._table.read(months)).candidates.select(
                    record.alias("seen")
                )
                incoming_df = incoming_df.join(
                    existing_df, record == col("seen"), "left_anti"
                )
            self._table.write(incoming_df, "append")


class LatestClaims:
    """A table with the latest delivered version of each claim, regardless of arrival order.

    The table is the only state. It is bucketed by claim ID (`buckets` defaults to the number of shuffle partitions),
    and each batch reads and rewrites only the affected buckets. Each claim stores the ID of the last batch that
    counted it, which makes batch replays idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._table = Table(
            spark,
            path,
            (),
            bucket_by=["claim_id"],
            buckets=buckets or get_shuffle_partitions(spark),
        )

    def follow(self, deliveries: DataFrame, run: StreamRunConfig) -> StreamingQuery:
        """Upsert a stream of delivered claim rows."""
        return run.start(
            deliveries.writeStream.foreachBatch(self.apply_batch), "latest_claims"
        )

    def read(self) -> DataFrame:
        columns = [
            *_CLAIM_COLUMNS,
            "source_file",
            "delivered_at",
            "first_delivered_at",
            "times_delivered",
        ]
        return self._table.read().select(*columns)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._table
        merge_versions = partial(_merge_claim_versions, batch_id=batch_id)
        deliveries = batch_df.filter(isnotnull("claim_id")).withColumns(
            {
                "first_delivered_at": col("delivered_at"),
                "times_delivered": lit(1),
                "last_batch": lit(None).cast("bigint"),
            }
        )
        table.claim_for_stream()
        if not table.exists():
            table.overwrite(merge_versions(deliveries))
            return
        with ScratchDir(table.spark) as scratch:
            incoming_df, claim_ids, folders = stage_rows(
                scratch, merge_versions(deliveries), ["claim_id"], table.folder()
            )
            existing_df = claim_ids.matching(table.read_folders(folders))
            table.merge(
                merge_versions(
                    union_by_name([existing_df, incoming_df.drop("last_batch")])
                ),
                claim_ids,
                folders,
                folders,
            )


def _merge_claim_versions(rows: DataFrame, batch_id: int) -> DataFrame:
    """Merge existing and incoming rows into one per claim. Counts that already include this batch are unchanged."""
    version = struct(*_CLAIM_COLUMNS[1:], *DELIVERY_ORDER)
    committed_count = F.max(when(col("last_batch") == batch_id, col("times_delivered")))
    merged_df = rows.groupBy("claim_id").agg(
        max_by(version, struct(*DELIVERY_ORDER)).alias("latest"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        coalesce(committed_count, F.sum("times_delivered")).alias("times_delivered"),
    )
    return merged_df.select(
        "*", "latest.*", lit(batch_id).cast("bigint").alias("last_batch")
    ).drop("latest")
