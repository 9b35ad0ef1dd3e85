"""Helpers for sets of partition values, such as the months that a run has to refresh."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, collect_set, isnotnull, lit, struct, when

# A partition value as a string, such as 2025-03-01. None represents the null partition.
Partition = str | None


def normalize_partitions(values: Iterable[object]) -> list[Partition]:
    """Convert dates, timestamps, numbers or strings to sorted, deduplicated strings, with None last."""
    values = list(values)
    return sorted({str(value) for value in values if value is not None}) + (
        [None] if None in values else []
    )


def in_partitions(column: str, values: Iterable[object]) -> Column:
    """Build a predicate for the given partitions that never evaluates to null and supports partition pruning."""
    partitions = normalize_partitions(values)
    if not partitions:
        raise ValueError(f"Name at least one value of {column}.")
    is_not_null = isnotnull(column)
    is_listed = col(column).isin([value for value in partitions if value is not None])
    return ~is_not_null | is_listed if None in partitions else is_not_null & is_listed


def collect_partitions(df: DataFrame, column: str = "claim_month") -> list[Partition]:
    """Collect the distinct partition values. There is one per partition directory, regardless of the row count."""
    values = df.select(column).distinct().select(col(column).cast("string"))
    return normalize_partitions(row[0] for row in values.collect())


def collect_partition_set(column: Column | str, where: Column | None = None) -> Column:
    """Build an aggregate of distinct partition values, optionally filtered by `where`, for `merge_partition_sets`.

    Each value is wrapped in a struct because `collect_set` drops nulls.
    """
    value_struct = struct(
        (col(column) if isinstance(column, str) else column).cast("string")
    )
    return collect_set(value_struct if where is None else when(where, value_struct))


def merge_partition_sets(*partition_sets: Iterable[Row]) -> list[Partition]:
    """Return the union of the given `collect_partition_set` results."""
    return normalize_partitions(
        row[0] for partition_set in partition_sets for row in partition_set
    )


def flag_partitions(
    df: DataFrame, values: Iterable[object], flag_col: str, column: str = "claim_month"
) -> DataFrame:
    """Add a boolean column indicating whether each row is in one of the given partitions. `values` may be empty."""
    partitions = normalize_partitions(values)
    return df.withColumn(
        flag_col, in_partitions(column, partitions) if partitions else lit(False)
    )
