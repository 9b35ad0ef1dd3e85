"""Change history across deliveries: merge metrics, the claim correction audit trail and SCD Type 2 member versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from claimstrata.functions.dates import BEGINNING_OF_TIME, timestamp_literal
from claimstrata.functions.text import concat_matching_labels
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.keysets import KeySet
from claimstrata.operators.merge import (
    INCOMING_COL,
    get_latest_per_key,
    find_unmatched_rows,
    with_incoming,
)
from claimstrata.operators.staging import stage_rows
from claimstrata.plans.landing import (
    FILE_ORDER,
    get_delivered_changes,
    get_delivered_versions,
    with_ingestion_metadata,
    stored_hash,
)
from claimstrata.schemas import business_key, source_columns
from claimstrata.sources.scratch import ScratchDir

_MEMBER_ATTRIBUTES = source_columns("members")[1:]


def count_merge_outcomes(
    stored: DataFrame, delivered: DataFrame, feed: str
) -> DataFrame:
    """Count the merge outcomes per delivery. The five outcomes add up to the rows received.

    Only a key's first delivery is compared with the stored rows; later ones are compared with the previous delivery.
    """
    key = business_key(feed)
    stored = KeySet(delivered.select(key)).screen(stored).candidates
    ingested = with_ingestion_metadata(delivered, feed)
    versions = get_delivered_versions(ingested.filter(isnotnull(key)), [key])
    received_counts = ingested.groupBy("ingested_at").agg(
        count("*").alias("received"), count(key).alias("keyed")
    )
    hashes = stored.select(key, stored_hash(stored).alias("hash"))
    hash_bounds = hashes.groupBy(key).agg(
        F.min("hash").alias("least_hash"), F.max("hash").alias("greatest_hash")
    )
    min_hash, max_hash = (
        coalesce("previous_hash", name) for name in ("least_hash", "greatest_hash")
    )
    outcome_counts = (
        versions.join(hash_bounds, key, "left")
        .groupBy("ingested_at")
        .agg(
            count("*").alias("counted"),
            count_if(min_hash.isNull()).alias("inserted"),
            count_if(
                (min_hash != col("record_hash")) | (max_hash != col("record_hash"))
            ).alias("updated"),
        )
    )
    return (
        union_by_name([received_counts, outcome_counts])
        .fillna(0)
        .groupBy(lit(feed).alias("dataset"), col("ingested_at").alias("delivered_at"))
        .agg(
            F.sum("received").alias("rows_received"),
            F.sum(expr("received - keyed")).alias("null_key_rows"),
            F.sum(expr("keyed - counted")).alias("superseded_rows"),
            F.sum("inserted").alias("inserted_keys"),
            F.sum("updated").alias("updated_keys"),
            F.sum(expr("counted - inserted - updated")).alias("unchanged_keys"),
        )
    )


def find_claim_corrections(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return one row per update to a claim row, with the changed columns and the old and new paid amount and status."""
    columns = source_columns("claims")
    record = struct(*columns, "record_hash")
    changes, delivered_ids, _ = stage_rows(
        ScratchDir(stored.sparkSession),
        _number_claim_changes(delivered, record),
        ["claim_id"],
    )
    stored = delivered_ids.screen(stored).candidates.select(
        *columns, stored_hash(stored).alias("record_hash")
    )
    change_no = col(f"{INCOMING_COL}.change_no")
    previous = col(f"{INCOMING_COL}.previous")
    is_stored_current = (change_no == 1) | (
        (change_no == 2) & (previous["record_hash"] == col("record_hash"))
    )
    old_record = when(is_stored_current, record).otherwise(previous)
    matched_changes = with_incoming(stored, changes, ["claim_id"], "inner").select(
        f"{INCOMING_COL}.*", old_record.alias("old")
    )
    unmatched_changes = find_unmatched_rows(
        changes.filter("change_no > 1"), stored, ["claim_id"]
    )
    change_flags = {
        name: expr(f"old.{name} IS DISTINCT FROM new.{name}") for name in columns
    }
    return (
        matched_changes.unionByName(
            unmatched_changes.withColumn("old", col("previous"))
        )
        .filter("old.record_hash != new.record_hash")
        .select(
            "claim_id",
            "delivered_at",
            "source_file",
            concat_matching_labels(change_flags).alias("changed_columns"),
            *[
                col(f"{side}.{name}").alias(f"{side}_{name}")
                for name in ("paid_amount", "claim_status")
                for side in ("old", "new")
            ],
        )
    )


def _number_claim_changes(delivered: DataFrame, record: Column) -> DataFrame:
    """Number each claim's first delivered record and later changes, pairing each `new` record with the `previous` one."""
    history_window = Window.partitionBy("claim_id", "keyless").orderBy("ingested_at")
    ingested = with_ingestion_metadata(
        delivered.filter(isnotnull("claim_id")), "claims"
    )
    return get_delivered_changes(ingested, ["claim_id"]).select(
        "claim_id",
        col("ingested_at").alias("delivered_at"),
        "source_file",
        record.alias("new"),
        lag(record).over(history_window).alias("previous"),
        row_number().over(history_window).alias("change_no"),
    )


def build_member_versions(
    stored: DataFrame, delivered: DataFrame | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of the raw member records. An unchanged redelivery creates no new version.

    Timestamp ties resolve to the last delivered row, or else the stored row with the greatest hash. This limits
    each member's window partition to one row per load. `seen_at` lists the loads in which each version was
    received, so that a late-arriving delivery can be inserted at the right point in the history.
    """
    snapshots = stored.select(
        *source_columns("members"),
        coalesce("ingested_at", timestamp_literal(BEGINNING_OF_TIME)).alias(
            "valid_from"
        ),
        stored_hash(stored).alias("record_hash"),
    )
    return _build_versions(
        snapshots.withColumn("version_no", lit(1)), delivered, "record_hash"
    )


def extend_member_versions(versions: DataFrame, delivered: DataFrame) -> DataFrame:
    """Apply a delivery to the given members' latest stored versions, continuing their version numbers."""
    snapshots = versions.select(
        *source_columns("members"), "version_no", explode("seen_at").alias("valid_from")
    )
    return _build_versions(snapshots, delivered, "version_no")


def _build_versions(
    snapshots: DataFrame, delivered: DataFrame | None, tiebreak_col: str
) -> DataFrame:
    order_cols = [tiebreak_col]
    if delivered is not None:
        snapshots = union_by_name(
            [snapshots, delivered.withColumnRenamed("delivered_at", "valid_from")]
        )
        order_cols = [*FILE_ORDER, tiebreak_col]
    snapshots = get_latest_per_key(
        snapshots.filter(isnotnull("member_id")),
        ["member_id", "valid_from"],
        order_cols,
    )
    member_window = Window.partitionBy("member_id")
    history_window = member_window.orderBy("valid_from")
    record = struct(*_MEMBER_ATTRIBUTES)
    version_offset = coalesce(F.min("version_no").over(member_window), lit(1)) - 1
    return (
        snapshots.withColumn(
            "is_change", ~record.eqNullSafe(lag(record).over(history_window))
        )
        .withColumn(
            "version_no",
            version_offset + count_if("is_change").over(history_window).cast("int"),
        )
        .withColumn(
            "seen_at",
            collect_list("valid_from").over(
                Window.partitionBy("member_id", "version_no")
            ),
        )
        .filter("is_change")
        .withColumn("valid_to", lead("valid_from").over(history_window))
        .withColumn("is_current", isnull("valid_to"))
        .select(
            "member_id",
            "version_no",
            *_MEMBER_ATTRIBUTES,
            "valid_from",
            "valid_to",
            "is_current",
            "seen_at",
        )
    )


def join_plan_as_of_arrival(
    delivered_claims: DataFrame, versions: DataFrame
) -> DataFrame:
    """Join each delivered claim to the member version and plan as of its arrival, and to the current plan.

    The as-of join unions each member's distinct arrival times with the versions and forward-fills the version.
    Claims then equi-join on member and time, which avoids a fan-out across all versions of a member.
    """
    claims = delivered_claims.select(
        "source_file", "line_no", "claim_id", "member_id", "delivered_at"
    )
    arrivals = (
        claims.filter(isnotnull("member_id"))
        .select("member_id", "delivered_at")
        .distinct()
    )
    changes = versions.select(
        "member_id",
        col("valid_from").alias("delivered_at"),
        struct("version_no", "plan_id").alias("version"),
    )
    history_window = Window.partitionBy("member_id").orderBy(
        "delivered_at", isnull("version")
    )
    last_version = last("version", ignorenulls=True)
    as_of_version = last_version.over(
        history_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    current_version = last_version.over(
        history_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    plan_lookup = (
        union_by_name([changes, arrivals])
        .withColumns({"then": as_of_version, "now": current_version})
        .filter(isnull("version"))
        .select(
            "member_id",
            "delivered_at",
            col("then.version_no").alias("member_version"),
            col("then.plan_id").alias("plan_at_arrival"),
            col("now.plan_id").alias("current_plan"),
        )
    )
    joined = lookup_join(claims, plan_lookup, ["member_id", "delivered_at"])
    return joined.select(
        *claims.columns, "member_version", "plan_at_arrival", "current_plan"
    )
