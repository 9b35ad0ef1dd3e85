"""Pipeline configuration: feed and table locations, merge behaviour and quality gates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from claimstrata.schemas import business_key, source_columns

LAYERS = ("bronze", "silver", "gold")
FOLDERS = (*LAYERS, "system", "quality")
TABLE_FORMATS = ("parquet", "orc")
WRITE_MODES = ("overwrite", "append", "ignore", "error")

# A claim is high-cost when the plan paid at least this much.
HIGH_COST_THRESHOLD = 200.00


def require_one_of(label: str, value: str, choices: Sequence[str]) -> None:
    """Raise ValueError if `value` is not in `choices`."""
    if value not in choices:
        raise ValueError(
            f"Unknown {label} {value!r}; choose one of {', '.join(choices)}."
        )


@dataclass(frozen=True)
class Feed:
    """Configuration for a raw data source.

    Attributes:
        name: The bronze table name, also used as `record_source`.
        path: File, directory or glob on any file system that Spark can read.
        format: A Spark file format (`csv`, `json`, `parquet`, ...), `lines` for a Parquet table of raw CSV
            lines, or `deliveries` for a Parquet table of typed rows with source file, line number and delivery time.
        schema: The name of the declared schema to read with. Defaults to the feed name.
        options: Reader options. CSV files are assumed to have a header unless overridden here.
        keys: The merge key columns. Defaults to the business key. An empty list triggers a full reload instead.
        base: Base directory for plain files. If set, `source_file` is relative to it instead of a full URI.
    """

    name: str
    path: str
    format: str = "csv"
    schema: str = ""
    options: Mapping[str, str] = field(default_factory=dict)
    keys: Sequence[str] | None = None
    base: str = ""

    def __post_init__(self) -> None:
        columns = self.columns
        unknown_keys = [key for key in self.merge_keys if key not in columns]
        if unknown_keys:
            raise ValueError(
                f"Feed {self.name!r} has no column {unknown_keys[0]!r} to merge on."
            )

    @property
    def schema_name(self) -> str:
        return self.schema or self.name

    @property
    def columns(self) -> list[str]:
        return source_columns(self.schema_name)

    @property
    def merge_keys(self) -> list[str]:
        return (
            [business_key(self.schema_name)] if self.keys is None else list(self.keys)
        )


@dataclass(frozen=True)
class Gates:
    """Configuration for the data quality checks that run after each layer.

    Attributes:
        enabled: Validate each layer after it is written.
        fail_on_error: Abort the run when a rule fails.
        offending_values: How many of the most frequent invalid values to report per failed rule. Collecting them
            requires a second scan of the failed table; set to 0 to skip it.
    """

    enabled: bool = True
    fail_on_error: bool = True
    offending_values: int = 20


@dataclass(frozen=True)
class Storage:
    """Storage configuration for a table. Unset fields fall back to the layer's defaults.

    Attributes:
        format: `parquet` or `orc`.
        options: Spark writer options, such as `compression` and `maxRecordsPerFile`.
        partition_by: Partition columns to use instead of the month, or empty for an unpartitioned table.
            Either way, the table is always written in full.
        buckets: The number of key hash buckets per month for a bronze table or the silver claims table.
            Derived from the size of the initial load by default, and fixed once the table exists.
    """

    format: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    partition_by: Sequence[str] | None = None
    buckets: int | None = None

    def __post_init__(self) -> None:
        require_one_of("table format", self.format or TABLE_FORMATS[0], TABLE_FORMATS)


@dataclass(frozen=True)
class Settings:
    """Configuration for a data lake.

    Attributes:
        root: Contains a directory per layer, `system` for control documents and `quality` for reports.
        feeds: The sources to ingest into bronze.
        paths: Location overrides for the directories under `root`.
        formats: The table format per layer. Defaults to Parquet.
        tables: Storage overrides, keyed by table name.
        incremental: Merge changes into existing tables. When disabled, every run fully rebuilds every table.
        write_mode: The save mode for bronze and silver tables when `incremental` is disabled.
        silver_keys: The claim columns used to upsert rebuilt rows into silver. Empty means full rebuilds.
        exact_silver: Detect changes from the bronze change log instead of by timestamp, and delete claims that
            became invalid, so that silver always matches a full rebuild.
        high_cost_threshold: The minimum paid amount for a claim to be flagged as high-cost.
        gates: Quality gate configuration.
        parallel_writes: The maximum number of tables processed concurrently within a layer.
        spark: Session options, used when the CLI creates the session.
    """

    root: str
    feeds: Sequence[Feed] = ()
    paths: Mapping[str, str] = field(default_factory=dict)
    formats: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, Storage] = field(default_factory=dict)
    incremental: bool = True
    write_mode: str = "overwrite"
    silver_keys: Sequence[str] = ("claim_id",)
    exact_silver: bool = False
    high_cost_threshold: float = HIGH_COST_THRESHOLD
    gates: Gates = Gates()
    parallel_writes: int = 3
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("The lake needs a root folder.")
        require_one_of("write mode", self.write_mode, WRITE_MODES)
        for name in self.paths:
            require_one_of("folder", name, FOLDERS)
        for layer, table_format in self.formats.items():
            require_one_of("layer", layer, LAYERS)
            require_one_of("table format", table_format, TABLE_FORMATS)
        for name, storage in self.tables.items():
            if (
                self.incremental
                and storage.partition_by is not None
                and list(storage.partition_by) != ["claim_month"]
            ):
                raise ValueError(
                    f"Incremental runs work month by month; turn them off to partition {name} otherwise."
                )
        if self.silver_keys and "claim_id" not in self.silver_keys:
            raise ValueError(
                "Silver is rebuilt claim by claim, so its merge keys must include claim_id."
            )
        for key in self.silver_keys:
            require_one_of("claim column", key, source_columns("claims"))

    def folder(self, name: str) -> str:
        """Return the directory for a layer's tables, the control documents or the quality reports."""
        require_one_of("folder", name, FOLDERS)
        return self.paths.get(name, f"{self.root.rstrip('/')}/{name}")

    def table_format(self, layer: str) -> str:
        """Return the file format of a layer's tables."""
        return self.formats.get(layer, "parquet")


def load_settings(path: str | Path) -> Settings:
    """Load settings from a YAML file whose keys are the attributes of `Settings`.

    `feeds` and `tables` map names to attributes. Relative paths are resolved against the file's directory.
    """
    import yaml

    config_path = Path(path).resolve()
    config = yaml.safe_load(config_path.read_text(encoding="utf-8"))

    def resolve_path(location: str) -> str:
        return (
            location
            if ":/" in location
            else str((config_path.parent / location).resolve())
        )

    config["root"] = resolve_path(config["root"])
    config["paths"] = {
        name: resolve_path(location)
        for name, location in config.get("paths", {}).items()
    }
    config["gates"] = Gates(**config.get("gates", {}))
    config["tables"] = {
        name: Storage(**storage) for name, storage in config.get("tables", {}).items()
    }
    config["feeds"] = [
        Feed(
            name,
            **feed
            | {key: resolve_path(feed[key]) for key in ("path", "base") if key in feed},
        )
        for name, feed in config.get("feeds", {}).items()
    ]
    return Settings(**config)
