"""DataFrame helpers that avoid name collisions with the caller's columns."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, posexplode

from claimstrata.operators.keysets import KeySet
from claimstrata.session import session_options

ROW = "row"


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in the `ROW` struct and add `columns` alongside it."""
    return rows.select(
        F.struct("*").alias(ROW),
        *[column.alias(name) for name, column in columns.items()],
    )


def unwrap_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns nested in `ROW` and append `extra_cols`, replacing columns of the same name."""
    replaced_cols = {name.lower() for name in extra_cols}
    original_cols = [
        name
        for name in rows.schema[ROW].dataType.names
        if name.lower() not in replaced_cols
    ]
    return rows.select(
        *[col(ROW)[name].alias(name) for name in original_cols], *extra_cols
    )


def expand_struct(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing columns of the same name."""
    tmp_col = _unique_name()
    rows = rows.withColumn(tmp_col, struct)
    return rows.withColumns(
        {name: col(tmp_col)[name] for name in rows.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def rows_where(
    rows: DataFrame, struct: Column, condition: Callable[[Column], Column]
) -> DataFrame:
    """Filter rows by `condition(struct)` without modifying them. The struct is evaluated once per row."""
    tmp_col = _unique_name()
    return (
        rows.withColumn(tmp_col, struct).filter(condition(col(tmp_col))).drop(tmp_col)
    )


def deduplicate_by_key(rows: DataFrame, key_counts: DataFrame, key: str) -> DataFrame:
    """Return one row per key in `key_counts`, a materialized table whose `copies` column is the row count per key.

    Only rows with duplicate keys are grouped. The rest are selected by `KeySet`, which filters without a shuffle
    when the key set is small enough to broadcast and falls back to a join otherwise.
    """
    unique_keys, duplicate_keys = (
        KeySet(key_counts.filter(condition).select(key))
        for condition in ("copies = 1", "copies > 1")
    )
    if duplicate_keys.is_empty():
        return unique_keys.matching(rows)
    return unique_keys.matching(rows).union(
        duplicate_keys.matching(rows).dropDuplicates([key])
    )


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build a single array literal from a list of numbers, strings, lists or dictionaries."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def literal_rows(
    spark: SparkSession, values: Sequence[object], element_type: str
) -> DataFrame:
    """Create a DataFrame with the index (`number`) and `value` of each element. Accepts what `array_literal` does."""
    return spark.range(0, 1, 1, 1).select(
        posexplode(array_literal(values, element_type)).alias("number", "value")
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a write finishes instead of waiting for GC."""
    return session_options(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _unique_name() -> str:
    return f"_{uuid.uuid4().hex}"
