"""Key-based DataFrame merges. As in SQL MERGE, a key containing a null never matches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, lit, row_number, struct, when

from claimstrata.operators.joins import lookup_join

# Takes the source row as a struct and returns whether it replaces the target row. Target columns keep their names.
UpdateCondition = Callable[[Column], Column]

INCOMING_COL = "incoming"


def require_keys(keys: Sequence[str]) -> list[str]:
    """Return the merge keys as a list. Raise if there are none, since every pair of rows would then match."""
    if not keys:
        raise ValueError("A merge needs at least one key column.")
    return list(keys)


def has_key(keys: Sequence[str]) -> Column:
    """Build a predicate that is true when all key columns are non-null."""
    return reduce(and_, [isnotnull(key) for key in require_keys(keys)])


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the latest row according to `order_by`.

    Spark keeps only the top row per key in each task before the shuffle, so a hot key sends one row per task.
    """
    latest_first = Window.partitionBy(*require_keys(keys)).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_place", row_number().over(latest_first))
        .filter("_place = 1")
        .drop("_place")
    )


def find_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target.

    Hot target keys are deduplicated map-side before the shuffle. Rows with null keys bypass the join, since they
    would all land in one task.
    """
    keys, is_keyed = require_keys(keys), has_key(keys)
    unmatched = source.filter(is_keyed).join(
        target.select(*keys).distinct(), keys, "left_anti"
    )
    return source.filter(~is_keyed).unionByName(unmatched)


def with_incoming(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join each target row to its matching source row, added as the struct column `incoming`."""
    keys = require_keys(keys)
    return lookup_join(
        target,
        source.select(*keys, struct(*source.columns).alias(INCOMING_COL)),
        keys,
        how,
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_when: UpdateCondition | None = None,
) -> DataFrame:
    """Return the target with matched rows updated, subject to `update_when`, and unmatched source rows inserted.

    A trailing `written` column is true for rows that came from the source. Source keys must be unique
    (see `get_latest_per_key`). Duplicate target keys are preserved.
    """
    incoming = col(INCOMING_COL)
    written = col("written")
    should_update = (
        incoming.isNotNull()
        if update_when is None
        else incoming.isNotNull() & update_when(incoming)
    )
    joined = with_incoming(target, source, keys, "left").withColumn(
        "written", should_update.eqNullSafe(True)
    )
    merged_cols = [
        when(written, incoming[name]).otherwise(col(name)).alias(name)
        for name in target.columns
    ]
    return joined.select(*merged_cols, written).union(
        find_unmatched_rows(source, target, keys).select(*target.columns, lit(True))
    )
