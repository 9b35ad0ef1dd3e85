"""Parquet or ORC tables updated through dynamic partition overwrites and appends."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nvl,
    pmod,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from claimstrata.operators.keysets import KeySet
from claimstrata.operators.partitions import (
    Partition,
    normalize_partitions,
    in_partitions,
    collect_partitions,
)
from claimstrata.session import get_shuffle_partitions, map_concurrently
from claimstrata.settings import TABLE_FORMATS, WRITE_MODES, require_one_of
from claimstrata.sources.filesystem import Document, Location

# Source file bytes per key bucket when sizing a new table. A table that needs only one bucket is not bucketed.
SOURCE_BYTES_PER_BUCKET = 4 * 2**30
MAX_BUCKETS = 1024

# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OUT_OF_PARTITION_ERROR = "A row lies outside the partitions being replaced"
_LAYOUT_FILE = "_layout.json"
_STAGING_PREFIX = ".spark-staging-"
_BUCKET_COL = "key_bucket"
_BATCH_ID_COL = "batch_id"
_MAX_SUMMARY_WRITERS = 32


class Table:
    """A table stored as one folder per partition, with a subfolder per key bucket. Any Spark job can read it.

    Spark stages new files and replaces whole folders when the job commits. A table can therefore be rewritten from
    its own rows, failed tasks can be retried, and a failed job leaves the table unchanged. A table with neither
    partitions nor buckets has no folders to replace, so it can only be written in full, from other tables. A small
    layout file stores the schema, which preserves column order and avoids schema inference on read.

    Args:
        partition_by: The partition columns, if any. Partial updates require date or integer columns.
        derive: Computes the single partition column when it is not in the input. The column is dropped on read.
        summary: Whether partitions are known to be small, so that each is written by a single task. Otherwise
            Spark splits large partitions and coalesces small ones based on their runtime size.
        options: Spark writer options, such as `compression` and `maxRecordsPerFile`. Unless a codec is set here
            or in the session, Parquet uses Zstandard, matching Spark's default for ORC.
        bucket_by, buckets: The columns to hash and the number of buckets per partition. The bucket count is
            fixed by the first write, or earlier by `size_for`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | Sequence[str] = "claim_month",
        file_format: str = "parquet",
        derive: Callable[[], Column] | None = None,
        summary: bool = False,
        options: Mapping[str, object] | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int | None = None,
    ) -> None:
        require_one_of("table format", file_format, TABLE_FORMATS)
        self.spark = spark
        self.path = path
        self.partition_by = (
            [partition_by] if isinstance(partition_by, str) else list(partition_by)
        )
        self._format = file_format
        self._derive = derive
        self._summary = summary
        self._options = dict(options or {})
        if file_format == "parquet" and not _is_codec_configured(spark, self._options):
            self._options["compression"] = "zstd"
        self._is_dealt = False
        self._bucket_by = list(bucket_by)
        self._wanted_buckets = buckets if bucket_by else 0
        self._folder = Location(spark, path)
        self._layout = Document(spark, f"{path}/{_LAYOUT_FILE}")

    def exists(self) -> bool:
        """Return whether an initial write has completed, even an empty one."""
        return "schema" in self._layout.read()

    def size_for(self, source_df: DataFrame) -> None:
        """Derive a new table's bucket count from the size of its source files, unless it is already set."""
        if self._wanted_buckets is None:
            num_buckets = min(
                math.ceil(_input_file_bytes(source_df) / SOURCE_BYTES_PER_BUCKET),
                MAX_BUCKETS,
            )
            self._wanted_buckets = num_buckets if num_buckets > 1 else 0

    def for_rows(self, shuffled: bool) -> Table:
        """Return a copy of this table configured for input that may already be shuffled into well-sized tasks.

        If `shuffled` is true, each task writes one file per table partition, avoiding another shuffle. Bucketed
        tables are still rebalanced, since they would otherwise produce too many files.
        """
        table = copy.copy(self)
        table._is_dealt = shuffled
        return table

    def folder(self) -> Column:
        """Return an expression for each row's folder path, relative to the table root."""
        computed = self._computed_columns()
        values = {
            name: computed.get(name, col(name)).cast("string")
            for name in self._levels()
        }
        parts = [
            concat(lit(f"{name}="), nvl(value, lit(_NULL_PARTITION)))
            for name, value in values.items()
        ]
        return concat_ws("/", *parts)

    def folders(self) -> list[str]:
        """Return the folders that contain rows."""
        empty_folders = self._emptied()
        return [folder for folder in self._all_folders() if folder not in empty_folders]

    def folders_holding(self, keys: KeySet) -> list[str]:
        """Return the folders containing rows with the given keys. Only the key columns are scanned."""
        return (
            []
            if keys.is_empty() or not self.exists()
            else self._folders_of(keys.matching(self._scan()))
        )

    def folders_in_buckets_of(self, rows: DataFrame) -> list[str]:
        """Return the folders, across all partitions, for the buckets that the keys in `rows` hash to."""
        if not self._buckets():
            return self.folders()
        buckets = {
            f"{_BUCKET_COL}={value}"
            for value in collect_partitions(
                rows.select(self._bucket().alias(_BUCKET_COL)), _BUCKET_COL
            )
        }
        return [
            folder for folder in self.folders() if folder.rpartition("/")[2] in buckets
        ]

    def partitions(self, folders: Iterable[str] | None = None) -> list[Partition]:
        """Return the first partition column's values for the given folders, or for all non-empty folders."""
        return normalize_partitions(
            map(_parse_partition_value, self.folders() if folders is None else folders)
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table or the given partitions, preserving the written column order."""
        return self.read_folders(
            None if partitions is None else self._folders_in(partitions)
        )

    def read_folders(self, folders: Collection[str] | None) -> DataFrame:
        """Read the given folders, skipping any that do not exist. Files in other folders are not listed."""
        return self._scan(folders).drop(*self._computed_columns())

    def accepts(self, mode: str) -> bool:
        """Return whether a write in the given Spark save mode would proceed. `error` raises if the table exists."""
        require_one_of("write mode", mode, WRITE_MODES)
        if mode in ("overwrite", "append") or not self.exists():
            return True
        if mode == "error":
            raise FileExistsError(f"The table at {self.path} already exists.")
        return False

    def write(self, rows: DataFrame, mode: str, **derived_columns: Column) -> None:
        """Write `rows` using a Spark save mode, which determines what happens if the table exists.

        `derived_columns` are recomputed from the other columns after the shuffle to reduce shuffle size.
        """
        if mode == "append" and self.exists():
            self._save(
                self._grouped(self._conformed(rows)).withColumns(derived_columns),
                "append",
            )
        elif self.accepts(mode):
            self.overwrite(rows, **derived_columns)

    def overwrite(self, rows: DataFrame, **derived_columns: Column) -> None:
        """Overwrite the table's data and schema with `rows`. See `write` for `derived_columns`."""
        repartitioned_df = self._grouped(rows.withColumns(self._computed_columns()))
        self._replace(repartitioned_df.withColumns(derived_columns), self.folders())

    def replace_partitions(self, rows: DataFrame, partitions: Iterable[object]) -> None:
        """Overwrite the given partitions with `rows`. Partitions that receive no rows are no longer listed.

        Raises:
            ValueError: No partitions are given, or a row falls outside them. The table is left unchanged.
        """
        if not self.partition_by:
            raise ValueError(f"The table at {self.path} has no partitions to replace.")
        partitions = normalize_partitions(partitions)
        column = self.partition_by[0]
        validated_col = when(in_partitions(column, partitions), col(column)).otherwise(
            raise_error(_OUT_OF_PARTITION_ERROR)
        )
        validated_df = self._conformed(rows).withColumn(column, validated_col)
        try:
            self._replace(self._grouped(validated_df), self._folders_in(partitions))
        except PySparkException as error:
            if _OUT_OF_PARTITION_ERROR in str(error):
                raise ValueError(
                    f"{_OUT_OF_PARTITION_ERROR} in {self.path}."
                ) from error
            raise

    def merge(
        self,
        rows: DataFrame,
        delete_keys: KeySet,
        rewrite_folders: Collection[str] | None = None,
        gaining: Collection[str] | None = None,
    ) -> None:
        """Delete existing rows matching `delete_keys` and insert `rows`, creating the table if needed.

        Only folders with deletions are rewritten, and their retained rows are shuffled at most once. New rows for
        other folders are appended afterwards. If `delete_keys` covers the keys of `rows`, the merge is idempotent:
        retrying after an interruption completes it without creating duplicates.

        Args:
            rewrite_folders: The folders to rewrite, if known. Must include `folders_holding(delete_keys)`.
            gaining: The folders receiving new rows, if known. If all are rewritten, the merge is a single commit.
        """
        if not self.exists():
            self.overwrite(rows)
            return
        if not self._levels():
            raise ValueError(
                f"The table at {self.path} needs partitions or buckets to be merged into."
            )
        rows = self._conformed(rows)
        rewrite_folders = set(
            self.folders_holding(delete_keys)
            if rewrite_folders is None
            else rewrite_folders
        )
        all_rewritten = gaining is not None and rewrite_folders.issuperset(gaining)
        if rewrite_folders:
            is_rewritten = (
                lit(True)
                if all_rewritten
                else self.folder().isin(sorted(rewrite_folders))
            )
            self._replace(
                self._staying(delete_keys, rewrite_folders).union(
                    self._grouped(rows.filter(is_rewritten))
                ),
                rewrite_folders,
            )
            rows = rows.filter(~is_rewritten)
        if not all_rewritten:
            self._save(self._grouped(rows), "append")

    def delete(self, keys: KeySet) -> None:
        """Delete rows matching the given keys. Nothing is written if no rows match."""
        self.merge(self.read().filter(lit(False)), keys, gaining=[])

    def claim_for_stream(self) -> None:
        """Register the current streaming query as the table's writer. Call inside `foreachBatch`.

        Batch IDs are only meaningful within a single query, so other queries are rejected.

        Raises:
            ValueError: The table was written by a query with a different checkpoint.
        """
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self._claim_folder()
        if self._layout.read().get("stream", query_id) != query_id:
            raise ValueError(
                f"The table at {self.path} was written by a stream with another checkpoint."
            )
        self._layout.update(stream=query_id)

    def append_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, tagging rows with the batch ID so a replay can first roll back the prior attempt."""
        self.claim_for_stream()
        if self.exists() and self._layout.read().get("last_batch") == batch_id:
            is_current_batch = col(_BATCH_ID_COL).eqNullSafe(batch_id)
            if folders := self._folders_of(
                self._scan(with_batch=True).filter(is_current_batch)
            ):
                self._replace(
                    self._scan(folders, with_batch=True)
                    .filter(~is_current_batch)
                    .drop(_BATCH_ID_COL),
                    folders,
                )
        self._layout.update(last_batch=batch_id)
        batch_df = self._grouped(self._conformed(rows)).withColumn(
            _BATCH_ID_COL, lit(batch_id).cast("long")
        )
        self._save(batch_df, "append" if self.exists() else "overwrite")

    def _schema(self) -> StructType | None:
        schema_json = self._layout.read().get("schema")
        return None if schema_json is None else StructType.fromJson(schema_json)

    def _buckets(self) -> int:
        layout = self._layout.read() if self._bucket_by else {}
        return layout.get("buckets", 0) if layout else self._wanted_buckets or 0

    def _bucket(self) -> Column:
        """Return an expression for each row's bucket ID.

        Uses Spark's shuffle hash, so shuffling into a multiple of the bucket count never mixes buckets in a task.
        """
        return pmod(F.hash(*self._bucket_by), lit(self._buckets()))

    def _levels(self) -> list[str]:
        return (
            [*self.partition_by, _BUCKET_COL] if self._buckets() else self.partition_by
        )

    def _computed_columns(self) -> dict[str, Column]:
        derived = {self.partition_by[0]: self._derive()} if self._derive else {}
        return derived | ({_BUCKET_COL: self._bucket()} if self._buckets() else {})

    def _all_folders(self) -> list[str]:
        folders = [""]
        for column in self._levels():
            entries = (
                (parent, name)
                for parent in folders
                for name in self._folder.names(parent)
            )
            folders = [
                f"{parent}/{name}".lstrip("/")
                for parent, name in entries
                if name.startswith(f"{column}=")
            ]
        return sorted(filter(None, folders))

    def _data_files(self, folder: str) -> list[str]:
        return [name for name in self._folder.names(folder) if name.startswith("part-")]

    def _emptied(self) -> dict[str, list[str]]:
        """Return the truncated folders that still contain only their empty data file."""
        recorded_files = self._layout.read().get("emptied", {})
        return {
            folder: files
            for folder, files in recorded_files.items()
            if self._data_files(folder) == files
        }

    def _folders_in(self, partitions: Iterable[object]) -> list[str]:
        partition_values = set(normalize_partitions(partitions))
        return [
            folder
            for folder in self.folders()
            if _parse_partition_value(folder) in partition_values
        ]

    def _folders_of(self, df: DataFrame) -> list[str]:
        partition_cols = self._levels()
        partition_rows = (
            df.select(*partition_cols)
            .distinct()
            .select(*[col(name).cast("string") for name in partition_cols])
            .collect()
        )
        return sorted(
            "/".join(
                f"{name}={row[name] or _NULL_PARTITION}" for name in partition_cols
            )
            for row in partition_rows
        )

    def _scan(
        self, folders: Collection[str] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the stored rows, including partition and bucket columns."""
        schema = self._schema()
        if schema is None:
            raise FileNotFoundError(
                f"There is no table at {self.path}; run the job that writes it first."
            )
        self._require_whole()
        schema = schema.add(_BATCH_ID_COL, "long") if with_batch else schema
        paths = [self.path]
        if folders is not None:
            paths = [
                f"{self.path}/{folder}"
                for folder in sorted(set(folders).intersection(self._all_folders()))
            ]
        return self.spark.read.load(paths, self._format, schema, basePath=self.path).to(
            schema
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Validate and reorder columns to match the table. A write that keeps old files must not change the schema."""
        rows = rows.withColumns(self._computed_columns())
        schema = self._schema()
        if schema is None:
            return rows
        expected_types = {field.name: field.dataType.simpleString() for field in schema}
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"The table at {self.path} has the columns {expected_types}, not {dict(rows.dtypes)}."
            )
        return rows if rows.columns == schema.names else rows.to(schema)

    def _grouped(self, rows: DataFrame) -> DataFrame:
        """Repartition by output folder, so each task writes a few large files instead of one per folder."""
        if self._summary and self.partition_by:
            return rows.repartition(
                min(get_shuffle_partitions(self.spark), _MAX_SUMMARY_WRITERS),
                *self.partition_by,
            )
        if self._is_dealt and not self._buckets():
            return rows
        return rows.hint("rebalance", *self._levels())

    def _staying(self, delete_keys: KeySet, folders: Collection[str]) -> DataFrame:
        """Return the existing rows a merge retains. If the anti join shuffles, it also clusters them by bucket."""
        num_buckets = self._buckets() or 1
        if delete_keys.is_small or num_buckets == 1:
            return delete_keys.without(self._scan(folders))
        if delete_keys.columns != self._bucket_by:
            return self._grouped(delete_keys.without(self._scan(folders)))
        return delete_keys.without(
            self._scan(folders),
            tasks=num_buckets
            * math.ceil(get_shuffle_partitions(self.spark) / num_buckets),
        )

    def _replace(self, rows: DataFrame, folders: Collection[str]) -> None:
        """Overwrite the folders that receive rows, then truncate the rest of `folders`.

        Dynamic partition overwrite skips folders that receive no rows. These are detected by checking whether an
        old file still exists, which avoids recomputing `rows`.
        """
        old_files = {
            folder: name for folder in folders for name in self._data_files(folder)[:1]
        }
        self._save(rows, "overwrite")
        stale_folders = [
            folder
            for folder, name in old_files.items()
            if self._folder.holds(f"{folder}/{name}")
        ]

        def truncate(folder: str) -> tuple[str, list[str]]:
            empty_df = rows.drop(*self._levels()).filter(lit(False))
            empty_df.write.save(
                f"{self.path}/{folder}", self._format, "overwrite", **self._options
            )
            return folder, self._data_files(folder)

        if stale_folders:
            self._layout.update(
                emptied=self._emptied()
                | dict(map_concurrently(self.spark, truncate, stale_folders))
            )

    def _save(self, rows: DataFrame, mode: str) -> None:
        layout = self._claim_folder()
        partition_cols = self._levels()
        self._require_whole()
        rows.write.save(
            self.path,
            self._format,
            mode,
            partition_cols,
            **self._options,
            partitionOverwriteMode="dynamic",
        )
        schema = StructType(
            [field for field in rows.schema.toNullable() if field.name != _BATCH_ID_COL]
        )
        self._layout.update(
            **layout, schema=schema.jsonValue(), folders=self._all_folders()
        )

    def _require_whole(self) -> None:
        """Raise OSError if an interrupted commit left folders missing.

        Spark deletes the old folder before moving the staged one in, so a crash in between leaves the table incomplete.
        """
        if not any(name.startswith(_STAGING_PREFIX) for name in self._folder.names()):
            return
        if missing_folders := sorted(
            set(self._layout.read().get("folders", [])) - set(self._all_folders())
        ):
            raise OSError(
                f"A commit to {self.path} was cut off. Move {', '.join(missing_folders)} back from its "
                f"{_STAGING_PREFIX}* folder, then run the job again."
            )

    def _claim_folder(self) -> dict[str, object]:
        """Initialize or validate the table layout and return it.

        The path must be empty or contain a table with the same layout, so a wrong path cannot damage other data.
        """
        expected_layout = {
            "format": self._format,
            "partition_by": self._levels(),
            "buckets": self._buckets(),
        }
        stored_layout = self._layout.read()
        if not stored_layout:
            if any(
                _LAYOUT_FILE not in name and name != "_temporary"
                for name in self._folder.names()
            ):
                raise FileExistsError(
                    f"{self.path} holds files that are not a table of this library."
                )
            self._layout.write(expected_layout)
        elif any(
            stored_layout[name] != expected_layout[name]
            for name in ("format", "partition_by")
        ):
            raise ValueError(
                f"{self.path} is stored as {stored_layout['format']} by {stored_layout['partition_by']}."
            )
        return expected_layout


def _parse_partition_value(folder: str) -> Partition:
    value = folder.partition("/")[0].partition("=")[2]
    return None if value == _NULL_PARTITION else value


def _is_codec_configured(spark: SparkSession, options: Iterable[str]) -> bool:
    has_session_codec = (
        spark.conf.get("spark.sql.parquet.compression.codec", None) is not None
    )
    return has_session_codec or any(
        name.lower() in ("compression", "parquet.compression") for name in options
    )


def _input_file_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the files read by the DataFrame's query plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return sum(leaf.relation().sizeInBytes() for leaf in relations)
