"""Deduplicate delivered rows and upsert them into bronze.

The result is equivalent to applying deliveries in order: each delivery's last row per key replaces the stored
rows of that key whose record hash differs. `compute_net_changes` collapses any number of deliveries into one
row per key with the same effect, so a backlog costs one pass over the stored table rather than one per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    when,
)

from claimstrata.functions.dates import month_start
from claimstrata.functions.fingerprints import record_hash
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.merge import (
    INCOMING_COL,
    UpdateCondition,
    has_key,
    get_latest_per_key,
    find_unmatched_rows,
    upsert,
    with_incoming,
)
from claimstrata.schemas import INGESTION_COLUMNS, bronze_columns, source_columns

FILE_ORDER = ("source_file", "line_no")

# Identify a bronze row's record version and source file.
PROVENANCE_COLUMNS = ("source_file", "record_hash", "ingested_at")


def ingest_month() -> Column:
    """Return the ingestion month, which is the bronze partition key."""
    return month_start(col("ingested_at").cast("date"))


def with_ingestion_metadata(
    delivered: DataFrame, feed: str, schema: str | None = None
) -> DataFrame:
    """Convert delivered rows to the bronze schema plus `line_no`. `ingested_at` is delivery time, not wall-clock time."""
    columns = source_columns(schema or feed)
    return delivered.select(
        *columns,
        "source_file",
        record_hash(columns).alias("record_hash"),
        col("delivered_at").alias("ingested_at"),
        lit(feed).alias("record_source"),
        "line_no",
    )


def with_record_hash(landed: DataFrame, feed: str) -> DataFrame:
    """Add `record_hash` to rows ingested without one and select the bronze columns."""
    return landed.withColumn("record_hash", record_hash(source_columns(feed))).select(
        *bronze_columns(feed)
    )


def stored_hash(stored: DataFrame, prefix: str = "") -> Column:
    """Return the record hash of stored rows, computing it if the column is missing.

    `prefix` qualifies the column names when a join has nested them in a struct.
    """
    if "record_hash" in stored.columns:
        return col(f"{prefix}record_hash")
    return record_hash(
        [prefix + name for name in stored.columns if name not in INGESTION_COLUMNS]
    )


def _deduplicate_per_delivery(ingested: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the last row per key and delivery. The surrogate key `keyless` preserves null-key rows and avoids skew."""
    df = ingested.withColumn(
        "keyless", when(~has_key(keys), struct("ingested_at", *FILE_ORDER))
    )
    return get_latest_per_key(df, [*keys, "keyless", "ingested_at"], FILE_ORDER)


def get_delivered_versions(ingested: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last row per key and delivery, with the hash from the key's previous delivery.

    Deduplicating first limits each key's window partition to one row per delivery. A missing record hash is
    computed after the shuffles, because it would otherwise dominate the shuffle size.
    """
    versions = _deduplicate_per_delivery(ingested, keys)
    if "record_hash" not in ingested.columns:
        repartitioned = versions.repartition(*keys, "keyless")
        versions = repartitioned.withColumn(
            "record_hash", stored_hash(ingested.drop("line_no"))
        )
    history_window = Window.partitionBy(*keys, "keyless").orderBy("ingested_at")
    return versions.withColumn("previous_hash", lag("record_hash").over(history_window))


def get_delivered_changes(ingested: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter `get_delivered_versions` to each key's first version and those that differ from the previous one."""
    return get_delivered_versions(ingested, keys).filter(
        "record_hash IS DISTINCT FROM previous_hash"
    )


def compute_net_changes(
    ingested: DataFrame, keys: Sequence[str], single_delivery: bool = False
) -> DataFrame:
    """Return the latest change per key, ignoring unchanged redeliveries, plus all null-key rows.

    `overrides` is true if the key's record changed between deliveries. The row then replaces even a stored row
    with the same hash, because a reverted change must carry the later timestamp. Set `single_delivery` when the
    rows come from one delivery, as in a daily run, to skip change tracking and save a shuffle. The result has a
    record hash only if the input does.
    """
    if single_delivery:
        net_changes = _deduplicate_per_delivery(ingested, keys).withColumn(
            "overrides", lit(False)
        )
    else:
        net_changes = get_latest_per_key(
            get_delivered_changes(ingested, keys), [*keys, "keyless"], ["ingested_at"]
        )
        net_changes = net_changes.withColumn("overrides", isnotnull("previous_hash"))
    net_changes = net_changes.drop("line_no", "keyless", "previous_hash")
    return (
        net_changes
        if "record_hash" in ingested.columns
        else net_changes.drop("record_hash")
    )


def _build_update_condition(stored: DataFrame, changes: DataFrame) -> UpdateCondition:
    incoming_hash = stored_hash(changes.drop("overrides"), f"{INCOMING_COL}.")
    return lambda incoming: incoming["overrides"] | (
        incoming_hash != stored_hash(stored)
    )


def apply_net_changes(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the net changes, flagging inserts and updates as `written`. Other rows keep their ingestion metadata."""
    return upsert(stored, changes, keys, _build_update_condition(stored, changes))


def build_change_log(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that `apply_net_changes` writes, flagged as `added`, and the stored rows they replace."""
    updates = with_incoming(stored, changes, keys, "inner").filter(
        _build_update_condition(stored, changes)(col(INCOMING_COL))
    )
    preimage = struct(*stored.columns, lit(False).alias("added"))
    postimage = struct(
        *[col(INCOMING_COL)[name].alias(name) for name in stored.columns],
        lit(True).alias("added"),
    )
    inserts = find_unmatched_rows(changes, stored, keys).select(
        *stored.columns, lit(True)
    )
    return updates.select(inline(array(preimage, postimage))).union(inserts)


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows from both snapshots for each key whose rows differ. Rows from `after` are flagged as `added`."""
    combined = before.withColumn("added", lit(False)).union(
        after.withColumn("added", lit(True))
    )
    count_deltas = combined.groupBy(*keys, *PROVENANCE_COLUMNS).agg(
        expr("sum(IF(added, 1, -1)) AS gained")
    )
    return lookup_join(
        combined,
        count_deltas.filter("gained != 0").select(*keys).distinct(),
        keys,
        "left_semi",
    ).select(*combined.columns)
