"""Input tables for the built-in queries, each stored as a `NAME.parquet` file or directory in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructType

from claimstrata.schemas import FEEDS, feed_schema

DELIVERY_TABLES = {
    "claims": "claim_deliveries",
    "members": "member_deliveries",
    "providers": "provider_deliveries",
}

LINES_SCHEMA = (
    StructType()
    .add("source_file", "string")
    .add("line_no", "long")
    .add("feed", "string")
    .add("delivered_at", "timestamp_ntz")
    .add("raw_line", "string")
)

RULES_SCHEMA = (
    StructType()
    .add("rule_id", "long")
    .add("dataset", "string")
    .add("column_name", "string")
    .add("rule_type", "string")
    .add("min_value", "double")
    .add("max_value", "double")
    .add("regex", "string")
    .add("value_set", ArrayType(StringType()))
)


def landed_schema(feed: str) -> StructType:
    """Return the schema of a feed ingested by an upstream system, with provenance columns but no record hash."""
    return (
        feed_schema(feed)
        .add("source_file", "string")
        .add("ingested_at", "timestamp_ntz")
        .add("record_source", "string")
    )


def deliveries_schema(feed: str) -> StructType:
    """Return the feed schema extended with source file, line number and delivery time."""
    return (
        feed_schema(feed)
        .add("source_file", "string")
        .add("line_no", "long")
        .add("delivered_at", "timestamp_ntz")
    )


INPUT_SCHEMAS = {
    **{feed: landed_schema(feed) for feed in FEEDS},
    **{table: deliveries_schema(feed) for feed, table in DELIVERY_TABLES.items()},
    "feed_lines": LINES_SCHEMA,
    "pending_months": StructType().add("claim_month", "date"),
    "quality_rules": RULES_SCHEMA,
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table from `data_dir` with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(input_path(data_dir, table))
