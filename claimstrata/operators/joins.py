"""Skew-aware joins and aggregations for data with hot keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from claimstrata.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.01
MAX_SALTS = 4096

# Only this many of the most frequent keys can be salted. Any other key has less than 0.1% of the rows.
MAX_HOT_KEYS = 1000

# This much compressed columnar data expands to a few hundred MB of rows in the task that sorts or groups them.
SOURCE_BYTES_PER_TASK = 10 * 2**20

# Spark reports at least this many bytes for a source of unknown size.
_UNKNOWN_BYTES = 2**50

SOURCE_PARTITION_COL = "_origin"
_SALT_COL = "_salt"
_TASK_COL = "_task"
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Keys of any type and width are identified by their 64-bit hash. None represents all keys that contain a null.
HotKeys = Sequence[int | None]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def tasks_for(*dfs: DataFrame) -> int | None:
    """Return the task count needed to bound the source bytes per task, or None if one task per core is enough.

    Spark sizes shuffle tasks by compressed bytes and never exceeds the session's shuffle partition count.
    """
    num_tasks = math.ceil(sum(map(_estimate_source_bytes, dfs)) / SOURCE_BYTES_PER_TASK)
    return (
        num_tasks
        if num_tasks > dfs[0].sparkSession.sparkContext.defaultParallelism
        else None
    )


def find_hot_keys(rows: DataFrame, on: str | Sequence[str]) -> HotKeys:
    """Return the hashes of keys that would each fill more than half a shuffle partition.

    Frequencies are estimated from a sample. Sampling affects only how work is distributed, never the query result.
    """
    key_counts = (
        rows.select(_digest(rows, on).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(count("*").alias("rows"), grouping("key").alias("is_total"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(MAX_HOT_KEYS + 1)
    )
    if not key_counts:
        return []
    rows_per_partition = key_counts[0]["rows"] / get_shuffle_partitions(
        rows.sparkSession
    )
    return [
        row["key"]
        for row in key_counts[1:]
        if row["rows"] > max(rows_per_partition / 2, 1)
    ]


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str,
    hot: HotKeys,
    tasks: int | None = None,
) -> DataFrame:
    """Join with hot keys salted on the left side and replicated across all salt values on the right.

    The salt comes from the row's source partition ID. Unlike a row hash it spreads exact duplicates, and unlike a
    random salt it is deterministic across task retries. It blocks predicate pushdown, so filter the rows first.
    If `tasks` is set, this runs as a shuffle hash join with that many partitions and `table` as the build side.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(
            f"A salted join must be one of {', '.join(_SALTABLE_JOIN_TYPES)}, not {how!r}."
        )
    keys = _as_list(on)
    if not hot:
        return _shuffle_hash_join(tasks, rows, table, keys, how)
    num_salts = min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SALTS)
    key_hash = _digest(rows, keys)
    is_hot = _is_hot_key(key_hash, hot)
    source_partition = (
        col(SOURCE_PARTITION_COL)
        if SOURCE_PARTITION_COL in rows.columns
        else spark_partition_id()
    )
    salt = when(is_hot | key_hash.isNull(), source_partition % num_salts).otherwise(0)
    replicated = table.withColumn(
        _SALT_COL, explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return _shuffle_hash_join(
        tasks, rows.withColumn(_SALT_COL, salt), replicated, [*keys, _SALT_COL], how
    ).drop(_SALT_COL)


def with_source_partition(rows: DataFrame) -> DataFrame:
    """Add each row's partition ID as `SOURCE_PARTITION_COL` to keep chained salted joins balanced.

    Otherwise each join would salt by the previous join's fewer, more skewed partitions. If no join needs a salt,
    Spark prunes the column.
    """
    return rows.withColumn(SOURCE_PARTITION_COL, spark_partition_id())


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise both sides are shuffled, with
    hot keys salted. `keys_from` is a cheaper DataFrame with the same keys as `rows`, used for hot key detection.
    See `salted_join` for `tasks`.
    """
    if fits_broadcast(table):
        return salted_join(rows, table, on, how, [])
    return salted_join(
        rows,
        table,
        on,
        how,
        find_hot_keys(rows if keys_from is None else keys_from, on),
        tasks,
    )


def lookup_join_both(
    rows: DataFrame,
    first_table: DataFrame,
    first_key: str,
    second_table: DataFrame,
    second_key: str,
) -> DataFrame:
    """Left join a DataFrame to two lookup tables with few rows per key, shuffling a large input at most once.

    If neither table can be broadcast, `rows` is co-partitioned with the first, and each task receives the rows it
    needs from the second. `rows` is read more than once, so it must be deterministic.
    """
    tasks = tasks_for(rows, first_table, second_table)
    lookups = ((first_table, first_key), (second_table, second_key))
    if tasks and all(
        not fits_broadcast(table) and _is_hash_compatible(rows, table, key)
        for table, key in lookups
    ):
        return _shuffle_hash_join_both(
            tasks, rows, first_table, first_key, second_table, second_key
        )
    joined = lookup_join(
        with_source_partition(rows), first_table, first_key, tasks=tasks
    )
    return lookup_join(
        joined, second_table, second_key, keys_from=rows, tasks=tasks
    ).drop(SOURCE_PARTITION_COL)


def apply_by_key_skew(
    rows: DataFrame,
    on: str | Sequence[str],
    regular: Callable[[DataFrame], DataFrame],
    hot: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply separate but equivalent per-key transformations to regular and hot keys, and union the results.

    `regular` receives the keys that fit in one task, so it can group them with a single shuffle. `hot` receives the
    remaining keys, if any, and must distribute them across tasks.
    """
    hot_keys = find_hot_keys(rows, on)
    if not hot_keys:
        return regular(rows)
    is_hot = _digest(rows, on).isNull() | _is_hot_key(_digest(rows, on), hot_keys)
    return regular(rows.filter(~is_hot)).unionByName(hot(rows.filter(is_hot)))


def _shuffle_hash_join(
    tasks: int | None, rows: DataFrame, table: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if tasks is None:
        return rows.join(table, keys, how)
    return rows.repartition(tasks, *keys).join(
        table.repartition(tasks, *keys).hint("shuffle_hash"), keys, how
    )


def _shuffle_hash_join_both(
    tasks: int,
    rows: DataFrame,
    first_table: DataFrame,
    first_key: str,
    second_table: DataFrame,
    second_key: str,
) -> DataFrame:
    """Join both tables, partitioning each row by its first non-hot, non-null key, or else by its source partition.

    Lookup rows for hot keys are replicated to every task, so a row finds its matches in any partition.
    """
    hot_filters = {
        key: _is_hot_key(_digest(rows, key), find_hot_keys(rows, key))
        for key in (first_key, second_key)
    }
    regular_filters = {
        key: isnotnull(key) & ~is_hot for key, is_hot in hot_filters.items()
    }
    task_by_key = {
        key: when(is_regular, pmod(F.hash(key), lit(tasks)))
        for key, is_regular in regular_filters.items()
    }
    target_task = coalesce(task_by_key[first_key], task_by_key[second_key])
    all_tasks = sequence(lit(0), lit(tasks - 1))

    first_tasks = when(hot_filters[first_key], all_tasks).when(
        regular_filters[first_key], array(task_by_key[first_key])
    )
    key_routes = (
        rows.filter(regular_filters[second_key])
        .select(second_key, target_task.alias(_TASK_COL))
        .repartition(tasks, second_key)
    )
    routed_second = key_routes.distinct().join(
        second_table.repartition(tasks, second_key).hint("shuffle_hash"), second_key
    )
    routed_tables = {
        first_key: first_table.withColumn(_TASK_COL, explode(first_tasks)),
        second_key: routed_second.unionByName(
            second_table.filter(hot_filters[second_key]).withColumn(
                _TASK_COL, explode(all_tasks)
            )
        ),
    }
    joined = rows.withColumn(
        _TASK_COL, coalesce(target_task, spark_partition_id() % tasks)
    ).repartitionById(tasks, _TASK_COL)
    for key, table in routed_tables.items():
        joined = joined.join(
            table.repartitionById(tasks, _TASK_COL).hint("shuffle_hash"),
            [key, _TASK_COL],
            "left",
        )
    return joined.drop(_TASK_COL)


def _is_hash_compatible(rows: DataFrame, table: DataFrame, key: str) -> bool:
    """Return whether equal keys hash the same on both sides, which requires the same type and binary collation."""
    data_type = rows.schema[key].dataType
    return (
        data_type == table.schema[key].dataType
        and "collate" not in data_type.simpleString()
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the size of the files and micro-batches that a plan reads, ignoring sources of unknown size."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf.computeStats().sizeInBytes()))
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() in ("LogicalRelation", "LogicalRDD")
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _digest(rows: DataFrame, on: str | Sequence[str]) -> Column:
    """Hash the join key after casting it to the types in `rows`, so the hash is the same on both sides of a join."""
    key_cols = [col(name).try_cast(rows.schema[name].dataType) for name in _as_list(on)]
    return when(
        reduce(and_, [key_col.isNotNull() for key_col in key_cols]), xxhash64(*key_cols)
    )


def _is_hot_key(key: Column, hot: HotKeys) -> Column:
    return key.isin([key_hash for key_hash in hot if key_hash is not None])
