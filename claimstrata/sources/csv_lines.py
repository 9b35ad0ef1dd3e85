"""Parse a table of raw CSV lines (`source_file`, `line_no`, `feed`, `delivered_at`, `raw_line`) into typed rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_csv, lit, regexp_count, regexp_replace

from claimstrata.functions.text import is_blank
from claimstrata.schemas import feed_schema, source_columns

HEADER_LINE = 1

# Matches an entire double-quoted field, in which a backslash escapes the next character.
_QUOTED_FIELD_PATTERN = r'(?s)(?<![^,])"(?:[^"\\]++|\\.)*+"(?![^,])'


def parse_line(schema: str, options: Mapping[str, str] | None = None) -> Column:
    """Parse `raw_line` into a struct. Fields are matched by position; missing or malformed fields become null."""
    return from_csv("raw_line", schema, {"mode": "PERMISSIVE", **(options or {})})


def field_count() -> Column:
    """Count the fields in `raw_line`. Quoted commas are not delimiters, and a trailing comma adds a field."""
    return (
        regexp_count(regexp_replace("raw_line", _QUOTED_FIELD_PATTERN, ""), lit(","))
        + 1
    )


def parse_lines(
    lines_df: DataFrame,
    feed: str,
    schema_name: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse a feed's data lines into typed rows with source file, line number and delivery time.

    Blank lines are skipped. The first line of each file is skipped regardless of content, unless the `header`
    option is false. `schema_name` selects the declared schema and defaults to the feed name. Supports both batch
    and streaming DataFrames.
    """
    schema_name = schema_name or feed
    options = dict(options or {})
    df = lines_df.filter((col("feed") == feed) & ~is_blank("raw_line"))
    if str(options.pop("header", True)).lower() == "true":
        df = df.filter(col("line_no") != HEADER_LINE)
    df = df.withColumn(
        "record", parse_line(feed_schema(schema_name).simpleString(), options)
    )
    fields = [f"record.{name}" for name in source_columns(schema_name)]
    return df.select("source_file", "line_no", *fields, "delivered_at")
