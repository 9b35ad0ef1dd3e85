"""Bronze layer queries: raw file parsing, ingestion, upserts and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from claimstrata.functions.dates import timestamp_literal
from claimstrata.jobs import bronze
from claimstrata.jobs.member_history import MemberHistory
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.partitions import collect_partitions
from claimstrata.plans import history
from claimstrata.plans.landing import with_ingestion_metadata, with_record_hash
from claimstrata.queries.book import InputDataset
from claimstrata.schemas import FEEDS
from claimstrata.session import map_concurrently
from claimstrata.sources.csv_lines import parse_lines


def csv_scan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw claim lines into typed rows. Malformed lines produce nulls instead of failing the read."""
    return parse_lines(InputDataset(spark, data_dir).table("feed_lines"), "claims")


def ingestion_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ingestion metadata and a hash of the source values to each delivered claim row."""
    return with_ingestion_metadata(
        InputDataset(spark, data_dir).deliveries("claims"), "claims"
    )


def _ingest_feed(dataset: InputDataset, feed: str) -> DataFrame:
    lake = dataset.new_lake(feeds=dataset.line_feeds([feed]))
    lines_df = dataset.table("feed_lines").filter(col("feed") == feed)
    bronze.run(
        lake, run_time=lines_df.agg(F.min("delivered_at").cast("string")).first()[0]
    )
    bronze.run(lake)
    return lake.bronze(feed).read()


def bronze_ingest_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bronze claims table from the first raw delivery, then upsert later deliveries."""
    return _ingest_feed(InputDataset(spark, data_dir), "claims")


def bronze_ingest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bronze members table from the first raw delivery, then upsert later deliveries."""
    return _ingest_feed(InputDataset(spark, data_dir), "members")


def bronze_ingest_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the bronze providers table from the first raw delivery, then upsert later deliveries."""
    return _ingest_feed(InputDataset(spark, data_dir), "providers")


def _merge(dataset: InputDataset, feed: str) -> DataFrame:
    lake = dataset.new_lake(feeds=dataset.delivery_feeds([feed]))
    bronze.load(lake, feed, with_record_hash(dataset.table(feed), feed))
    bronze.run(lake)
    return lake.bronze(feed).read()


def bronze_merge_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed claims into bronze and upsert the deliveries. Unchanged rows keep their ingestion time."""
    return _merge(InputDataset(spark, data_dir), "claims")


def bronze_merge_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed members into bronze and upsert the deliveries. Unchanged rows keep their ingestion time."""
    return _merge(InputDataset(spark, data_dir), "members")


def bronze_merge_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed providers into bronze and upsert the deliveries. Unchanged rows keep their ingestion time."""
    return _merge(InputDataset(spark, data_dir), "providers")


def bronze_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the data and schema of all three bronze tables from raw lines and return per-table statistics."""
    dataset = InputDataset(spark, data_dir)
    lake = dataset.new_lake(feeds=dataset.line_feeds(), incremental=False)
    lake.each(lambda feed: bronze.load(lake, feed, dataset.table(feed)), FEEDS)
    bronze.run(lake)
    return union_by_name(
        df.agg(
            lit(feed).alias("dataset"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
            count_if(isnull(df.columns[0])).alias("null_key_rows"),
            count_distinct(df.columns[0]).alias("distinct_keys"),
            count_distinct("record_hash").alias("distinct_records"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        for feed, df in lake.read_bronze()._asdict().items()
    )


def merge_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the merge inserts, updates and ignores for each feed and delivery."""
    dataset = InputDataset(spark, data_dir)

    def count_feed_outcomes(feed: str) -> DataFrame:
        return history.count_merge_outcomes(
            dataset.table(feed), dataset.deliveries(feed), feed
        )

    return union_by_name(map_concurrently(spark, count_feed_outcomes, FEEDS))


def claim_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claim corrections with their delivery time, changed fields, and old and new payment and status."""
    dataset = InputDataset(spark, data_dir)
    return history.find_claim_corrections(
        dataset.table("claims"), dataset.deliveries("claims")
    )


def member_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the SCD Type 2 member history, then apply each delivery in order to close and insert versions."""
    dataset = InputDataset(spark, data_dir)
    member_history = MemberHistory(dataset.new_lake())
    deliveries_df = dataset.deliveries("members")
    member_history.start_from(dataset.table("members"))
    for delivered_at in collect_partitions(deliveries_df, "delivered_at"):
        member_history.advance(
            deliveries_df.filter(col("delivered_at") == timestamp_literal(delivered_at))
        )
    return member_history.read()


def claims_with_plan_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each delivered claim to the member's plan as of delivery time and to their current plan."""
    dataset = InputDataset(spark, data_dir)
    versions_df = history.build_member_versions(
        dataset.table("members"), dataset.deliveries("members")
    )
    return history.join_plan_as_of_arrival(dataset.deliveries("claims"), versions_df)
