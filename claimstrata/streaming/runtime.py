"""Helpers for reading a directory as a file stream, starting streaming jobs, and replaying a table as a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from claimstrata.session import session_options
from claimstrata.sources.filesystem import Location
from claimstrata.sources.scratch import ScratchDir

# With artifact isolation enabled, every stream start gets its own class loader and recompiles all generated code.
_NO_ARTIFACT_ISOLATION_CONF = {"spark.sql.artifact.isolation.enabled": "false"}


@dataclass(frozen=True)
class StreamRunConfig:
    """Checkpoint and trigger settings for a streaming job.

    Attributes:
        checkpoint: Shared directory for the job's offsets and state. It must stay in sync with the output tables:
            restart with both to resume, or with neither to start from scratch.
        every: Trigger interval, such as `5 minutes`. If unset, the job processes all available input and stops.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start one of the job's queries with its own checkpoint location."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.checkpoint}/{name}"
        )


StreamJob = Callable[
    [DataFrame, StreamRunConfig], StreamingQuery | Sequence[StreamingQuery]
]


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, batch_bytes: int = 2**40
) -> DataFrame:
    """Stream Parquet files under `path` recursively, reading each once and at most `batch_bytes` per trigger."""
    return spark.readStream.load(
        path,
        "parquet",
        schema,
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
    )


def await_queries(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    queries = queries if isinstance(queries, Sequence) else [queries]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_as_stream(df: DataFrame, job: StreamJob, waves: int = 3) -> None:
    """Replay a DataFrame through a streaming job in `waves` hash-partitioned batches, ignoring event-time order.

    The job terminates after each batch and restarts from its checkpoint, as it would under a scheduler.
    """
    spark = df.sparkSession
    with ScratchDir(spark) as scratch, session_options(
        spark, _NO_ARTIFACT_ISOLATION_CONF
    ):
        staging_dir = Location(spark, f"{scratch.path}/waiting")
        input_dir = Location(spark, f"{scratch.path}/inbox")
        batch_index = pmod(F.hash(*df.columns), lit(waves))
        with session_options(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(waves + 1)}
        ):
            df.withColumn("wave", batch_index).write.parquet(
                staging_dir.path, partitionBy="wave"
            )
        batch_dirs = sorted(
            name for name in staging_dir.names() if name.startswith("wave=")
        )
        if not batch_dirs:
            # An empty file still triggers one batch, which lets the job create its tables.
            batch_dirs = ["empty"]
            df.write.parquet((staging_dir / "empty").path)
        for name in batch_dirs:
            (staging_dir / name).move_to(input_dir / name)
            await_queries(
                job(
                    read_parquet_stream(spark, input_dir.path, df.schema),
                    StreamRunConfig(f"{scratch.path}/checkpoint"),
                )
            )
