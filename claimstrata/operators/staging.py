"""Stage changed rows once, collecting the statistics that a merge needs during the same write."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from claimstrata.operators.keysets import KeySet, key_size_stats
from claimstrata.operators.partitions import (
    Partition,
    collect_partition_set,
    merge_partition_sets,
)
from claimstrata.sources.scratch import ScratchDir


class StagedRows(NamedTuple):
    """Materialized rows that are cheap to re-read, with their key set and partition values."""

    rows: DataFrame
    keys: KeySet
    partitions: list[Partition]


def stage_rows(
    scratch: ScratchDir,
    df: DataFrame,
    keys: Sequence[str],
    partition_by: Column | str | None = None,
) -> StagedRows:
    """Write the rows to scratch space and collect the values of `partition_by`, such as a table's partition column."""
    metric_exprs = {"volume": key_size_stats(keys)}
    if partition_by is not None:
        metric_exprs["partitions"] = collect_partition_set(partition_by)
    staged, metrics = scratch.keep_measured(df, **metric_exprs)
    key_set = KeySet(staged.select(*keys), metrics["volume"], scratch)
    return StagedRows(
        staged, key_set, merge_partition_sets(metrics.get("partitions", []))
    )


def find_duplicate_candidates(
    scratch: ScratchDir, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all rows that are duplicated on `columns`, plus rare false positives from hash collisions.

    When duplicates are rare, this shuffles an 8-byte hash per row, and full rows only for the few candidates.
    """
    hashed = df.withColumn("_digest", xxhash64(*columns))
    duplicate_hashes = (
        hashed.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    return (
        stage_rows(scratch, duplicate_hashes, ["_digest"])
        .keys.matching(hashed)
        .drop("_digest")
    )
