"""Helpers for running NumPy inside Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimstrata.session import session_options
from claimstrata.sources.filesystem import Location
from claimstrata.sources.scratch import ScratchDir

# Bytes of text a task processes at a time. Intermediate arrays use roughly 30 times as much memory.
CHUNK_BYTES = 4 * 2**20

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"
_BYTES_PER_ROW = 16

# A batch of rows in columnar form: one list, NumPy array or Arrow array per column.
Columns = Sequence[Any]


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that they don't need it installed."""
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    target = Location(spark, ScratchDir(spark).path) / _ARCHIVE
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at `CHUNK_BYTES` to bound JVM and Python buffers."""
    return session_options(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    )


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def chunk_slices(texts: pa.Array, run_bytes: int) -> Iterator[slice]:
    """Yield slices that group consecutive texts into chunks of about `run_bytes`, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _BYTES_PER_ROW
    return equal_runs((np.cumsum(sizes) - sizes) // run_bytes)


def equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(len(values[:1]), bool), values[1:] != values[:-1]])
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], text: str, run_bytes: int
) -> Iterator[pa.Table]:
    """Regroup a partition's rows into tables of about `run_bytes` of text, regardless of Spark's batch size."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        for chunk in chunk_slices(batch[text], max(run_bytes // 8, 1)):
            buffer.append(batch[chunk])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= run_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def per_text(
    spark: SparkSession,
    text: Column | str,
    compute: Callable[[pa.Array], Columns],
    returns: str,
    run_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `compute` to chunks of UTF-8 encoded texts, returning a struct column with the DDL schema `returns`."""
    to_batch = _batch_maker(spark, returns)

    def apply(texts: pa.Array) -> pa.Array:
        results = _release_memory_after(
            to_batch(compute(texts[chunk])) for chunk in chunk_slices(texts, run_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in results])

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when filtering on its result.
    return arrow_udf(apply, StructType.fromDDL(returns)).asNondeterministic()(
        utf8(text)
    )


def map_partitions(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    returns: str,
) -> DataFrame:
    """Apply `compute` to each partition's Arrow batches, producing any number of output rows."""
    to_batch = _batch_maker(df.sparkSession, returns)
    return df.mapInArrow(
        lambda batches: _release_memory_after(map(to_batch, compute(batches))), returns
    )


def reduce_groups(
    df: DataFrame,
    key_col: str,
    compute: Callable[[Any, Iterator[pa.RecordBatch]], Columns],
    returns: str,
) -> DataFrame:
    """Group by `key_col` and reduce each group. Rows are streamed in batches, so a group need not fit in memory."""
    to_batch = _batch_maker(df.sparkSession, returns)

    def apply(
        keys: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield to_batch(compute(keys[0].as_py(), batches))

    return df.groupBy(key_col).applyInArrow(apply, returns)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table, pa.Table], Columns],
    returns: str,
) -> DataFrame:
    """Cogroup two DataFrames by `keys` and apply `compute`. The caller must ensure each cogroup fits in memory."""
    to_batch = _batch_maker(left.sparkSession, returns)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_batch(compute(left_group, right_group))])

    # toDF assigns new expression IDs, avoiding ambiguous columns when both DataFrames come from the same table.
    return (
        left.groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
        .applyInArrow(apply, returns)
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def matrix_rows(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of numeric lists to a matrix, zero-padding shorter rows."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _release_memory_after(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield all batches, then release unused Arrow pool memory that an idle worker would otherwise retain."""
    yield from batches
    pa.default_memory_pool().release_unused()


def _batch_maker(spark: SparkSession, ddl: str) -> Callable[[Columns], pa.RecordBatch]:
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def to_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=schema)

    return to_batch
