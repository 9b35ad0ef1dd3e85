"""Impact analysis: find the claims to rebuild and the months to refresh after a change in bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit

from claimstrata.functions.dates import high_water_mark, timestamp_literal
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.keysets import KeySet, filter_by_key_sets
from claimstrata.operators.partitions import Partition, collect_partitions
from claimstrata.plans.cleaning import clean_claims, with_claim_month
from claimstrata.plans.member_claims import BronzeTables
from claimstrata.session import map_concurrently

_CHANGE_FLAGS = ("claim_changed", "member_changed", "provider_changed")


def _filter_impacted_claims(
    claims: DataFrame, members: DataFrame, providers: DataFrame, or_condition: Column
) -> DataFrame:
    """Keep claims with a non-null id that match a given member or provider (flagged for each) or `or_condition`."""
    changed_keys = {
        "member_changed": members.select("member_id"),
        "provider_changed": providers.select("provider_id"),
    }
    key_sets = dict(
        zip(
            changed_keys,
            map_concurrently(claims.sparkSession, KeySet, changed_keys.values()),
            strict=True,
        )
    )
    return filter_by_key_sets(
        claims.filter(isnotnull("claim_id")), key_sets, or_condition
    )


def find_impacted_since(bronze: BronzeTables, watermark: str | None) -> DataFrame:
    """Return one row per claim id whose claim, member or provider was ingested after the watermark, with a flag for each.

    Invalid claims are included. No watermark means an initial load, so every claim is flagged as `claim_changed`.
    """
    if watermark is None:
        claim_ids = (
            bronze.claims.select("claim_id").filter(isnotnull("claim_id")).distinct()
        )
        return claim_ids.withColumns(
            {flag: lit(flag == "claim_changed") for flag in _CHANGE_FLAGS}
        )
    is_new = isnotnull("ingested_at") & (
        col("ingested_at") > timestamp_literal(watermark)
    )
    claims = bronze.claims.select(
        "claim_id", "member_id", "provider_id", is_new.alias("claim_changed")
    )
    impacted = _filter_impacted_claims(
        claims,
        bronze.members.filter(is_new),
        bronze.providers.filter(is_new),
        col("claim_changed"),
    )
    return impacted.groupBy("claim_id").agg(
        *[bool_or(flag).alias(flag) for flag in _CHANGE_FLAGS]
    )


def find_impacted_by_keys(claims: DataFrame, changed_keys: BronzeTables) -> DataFrame:
    """Return the distinct claim ids impacted by the changed business keys, regardless of timestamps."""
    impacted = _filter_impacted_claims(
        claims, changed_keys.members, changed_keys.providers, lit(False)
    ).select("claim_id")
    return (
        impacted.union(changed_keys.claims.select("claim_id"))
        .filter(isnotnull("claim_id"))
        .distinct()
    )


def get_claims_to_rebuild(claims: DataFrame, claim_ids: KeySet) -> DataFrame:
    """Return the valid bronze rows of the impacted claims, cleaned and with their current `claim_month`."""
    return with_claim_month(clean_claims(claim_ids.matching(claims))).drop(
        "record_hash"
    )


def count_impacted_rows_by_month(
    stored: DataFrame, claim_ids: KeySet, rebuilt: DataFrame
) -> DataFrame:
    """Count the impacted claims' silver rows per month, before and after the rebuild."""
    old_rows = claim_ids.matching(stored.select("claim_id", "claim_month")).withColumn(
        "old", lit(True)
    )
    new_rows = rebuilt.select("claim_month", lit(True).alias("new"))
    return (
        union_by_name([old_rows, new_rows])
        .filter(isnotnull("claim_month"))
        .groupBy("claim_month")
        .agg(count("old").alias("old_rows"), count("new").alias("new_rows"))
    )


def find_months_after_watermark(
    silver: DataFrame, report: DataFrame
) -> list[Partition]:
    """Return the months with silver rows newer than the report's watermark. Months that only lost claims are not detected."""
    watermark = high_water_mark(report, "source_max_last_touched_at")
    if watermark is None:
        return []
    return collect_partitions(
        silver.filter(
            (col("last_touched_at") > timestamp_literal(watermark))
            & isnotnull("claim_month")
        )
    )
