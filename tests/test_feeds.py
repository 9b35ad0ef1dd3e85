"""Test that ingesting real CSV files gives the same result as ingesting the table of their raw lines."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from claimstrata import Feed
from claimstrata.queries.expected import build_expected_sql
from claimstrata.schemas import FEEDS
from claimstrata.streaming.landing import land_files, summarize_landed_files
from claimstrata.streaming.runtime import StreamRunConfig, await_queries
from tests.support import assert_matches_sql, to_records, run_sql

RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}


def write_daily_files(data_dir: str, source_dir: Path):
    """Write the raw lines to files one delivery at a time, yielding each delivery timestamp."""
    deliveries: dict[datetime, dict[Path, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for line in to_records(
        run_sql("FROM feed_lines ORDER BY delivered_at, line_no", data_dir)
    ):
        path = (
            source_dir
            / line.feed
            / f"{line.delivered_at:%Y%m%d}"
            / "sent"
            / line.source_file
        )
        deliveries[line.delivered_at][path].append(line.raw_line)
    for delivered_at, files in deliveries.items():
        for path, lines in files.items():
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join(lines), encoding="utf-8")
            os.utime(path, (delivered_at.replace(tzinfo=UTC).timestamp(),) * 2)
        yield delivered_at


def normalize_source_file(df):
    return df.withColumn("source_file", substring_index("source_file", "/sent/", -1))


def test_file_stream_ingests_each_line_exactly_once_across_restarts(
    spark, tmp_path, odd_book
):
    feeds = [
        Feed(name, str(tmp_path / name), options=RECURSIVE_READ_OPTIONS)
        for name in FEEDS
    ]
    landing_dir = str(tmp_path / "landed")
    for _ in write_daily_files(odd_book, tmp_path):
        await_queries(
            land_files(
                spark, feeds, StreamRunConfig(str(tmp_path / "checkpoint")), landing_dir
            )
        )
    assert_matches_sql(
        normalize_source_file(summarize_landed_files(spark, landing_dir)),
        build_expected_sql("stream_csv_landing"),
        odd_book,
    )
