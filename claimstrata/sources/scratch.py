"""Scratch storage shared by all executors, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimstrata.sources.filesystem import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from `spark.checkpoint.dir` or the SparkContext.

    If neither is set, a local session falls back to a temporary directory; any other session raises RuntimeError.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimstrata-"))
    return sc.getCheckpointDir()


def store(
    rows: DataFrame, path: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` as Parquet and return the reloaded DataFrame and the value of each aggregate in `measures`.

    The aggregates are collected as observed metrics during the write, so they need no extra scan.
    """
    observation = Observation()
    metric_exprs = [measure.alias(name) for name, measure in measures.items()]
    (rows.observe(observation, *metric_exprs) if metric_exprs else rows).write.parquet(
        path, mode="overwrite"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if metric_exprs else {}
    )


class ScratchDir:
    """A randomly named temporary directory under the shared checkpoint directory.

    As a context manager, it is deleted on exit. Otherwise it is retained until the application exits, because
    lazily evaluated DataFrames may still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = (
            Location(spark, get_checkpoint_dir(spark))
            / f"claimstrata-{uuid.uuid4().hex}"
        )
        self._folder.file_system.mkdirs(self._folder.hadoop_path)
        self._folder.file_system.deleteOnExit(self._folder.hadoop_path)
        self.path = self._folder.path
        self._kept: dict[DataFrame, Location] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize and reload `rows` to truncate lineage and give the planner accurate size statistics."""
        return self.keep_measured(rows)[0]

    def keep_measured(
        self, rows: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize `rows` like `keep`, and also return the metrics collected by `store`."""
        output_dir = self._folder / f"rows-{uuid.uuid4().hex}"
        materialized_df, metrics = store(rows, output_dir.path, **measures)
        self._kept[materialized_df] = output_dir
        return materialized_df, metrics

    def release(self, materialized_df: DataFrame) -> None:
        """Delete the files backing a DataFrame returned by `keep`. It must not be read afterwards."""
        output_dir = self._kept.pop(materialized_df)
        output_dir.file_system.delete(output_dir.hadoop_path, True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.file_system.delete(self._folder.hadoop_path, True)
        self._folder.file_system.cancelDeleteOnExit(self._folder.hadoop_path)
