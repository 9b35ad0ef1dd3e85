"""Date and timestamp expressions that are independent of the session time zone and ANSI mode."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    month,
    timestamp_add,
    trunc,
    try_to_date,
    unix_micros,
    year,
)

# Sentinel for an unknown ingestion time, so that those rows sort as the oldest.
BEGINNING_OF_TIME = "1900-01-01 00:00:00"


def parse_date(column: str) -> Column:
    """Parse a column of `year-month-day` strings, ignoring any trailing time. Invalid values become null."""
    return try_to_date(column)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col) - 1


def timestamp_literal(timestamp: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO string in UTC."""
    return lit(timestamp).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to `timestamp_ntz` in UTC."""
    return timestamp_add(
        "microsecond", unix_micros(timestamp), timestamp_literal("1970-01-01")
    )


def format_utc(timestamp: datetime | str | None = None) -> str:
    """Format a timestamp (default: now) in UTC using Spark's string format. Naive timestamps are treated as UTC."""
    if timestamp is None:
        timestamp = datetime.now(timezone.utc)
    elif isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return timestamp.isoformat(sep=" ", timespec="microseconds").rstrip("0").rstrip(".")


def high_water_mark(df: DataFrame, column: str) -> str | None:
    """Return the maximum of a timestamp column as an ISO string, or None if it has no non-null values."""
    return df.agg(F.max(column).cast("string")).first()[0]
