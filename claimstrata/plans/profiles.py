"""Profile the raw data for missing values, duplicate keys, orphan foreign keys and malformed files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from claimstrata.functions import money
from claimstrata.functions.text import is_blank
from claimstrata.operators.frames import union_by_name
from claimstrata.operators.staging import find_duplicate_candidates
from claimstrata.plans.cleaning import REQUIRED_IDS, clean_claims
from claimstrata.plans.member_claims import BronzeTables
from claimstrata.schemas import (
    AMOUNT_COLUMNS,
    FEEDS,
    business_key,
    feed_schema,
    source_columns,
)
from claimstrata.sources.csv_lines import HEADER_LINE, field_count, parse_line
from claimstrata.sources.scratch import ScratchDir


def _profile_defects(
    df: DataFrame, group_col: str, entity: str, defects: Mapping[str, Column]
) -> DataFrame:
    counts = [
        count_if(condition).alias(f"{name}_count")
        for name, condition in defects.items()
    ]
    return df.groupBy(group_col).agg(count("*").alias(f"{entity}_count"), *counts)


def claims_profile(claims: DataFrame) -> DataFrame:
    """Count claims with a missing id or a negative paid amount, by raw status."""
    defects = {f"missing_{name}": isnull(name) for name in REQUIRED_IDS}
    defects["negative_paid_amount"] = col("paid_amount") < 0
    return _profile_defects(claims, "claim_status", "claim", defects)


def members_profile(members: DataFrame) -> DataFrame:
    """Count members with a missing id, name, birth date or state, by raw plan."""
    checks = {
        "member_id": isnull,
        "full_name": is_blank,
        "date_of_birth": isnull,
        "state": is_blank,
    }
    return _profile_defects(
        members,
        "plan_id",
        "member",
        {f"missing_{name}": check(name) for name, check in checks.items()},
    )


def providers_profile(providers: DataFrame) -> DataFrame:
    """Count providers with a missing id, name, NPI or state, by raw specialty."""
    checks = {
        "provider_id": isnull,
        "provider_name": is_blank,
        "npi": is_blank,
        "state": is_blank,
    }
    defects = {f"missing_{name}": check(name) for name, check in checks.items()}
    return _profile_defects(providers, "specialty", "provider", defects)


def find_duplicate_keys(bronze: BronzeTables) -> DataFrame:
    """Find duplicate business keys. A `version_count` of 1 means exact duplicates; more means conflicting records."""
    records = union_by_name(
        df.select(
            lit(feed).alias("dataset"),
            col(business_key(feed)).alias("business_key"),
            array(*[col(name).cast("string") for name in source_columns(feed)]).alias(
                "version"
            ),
            "ingested_at",
        )
        for feed, df in bronze._asdict().items()
    )
    keys = ["dataset", "business_key"]
    return (
        find_duplicate_candidates(
            ScratchDir(records.sparkSession),
            records.filter(isnotnull("business_key")),
            keys,
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            count_distinct("version").alias("version_count"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .filter("row_count > 1")
    )


def find_orphan_keys(
    bronze: BronzeTables, member_deliveries: DataFrame, provider_deliveries: DataFrame
) -> DataFrame:
    """Find member and provider ids on valid claims that are missing from bronze, with their first delivery time, if any."""
    claims = clean_claims(bronze.claims)

    def find_orphans(
        entity: str, dimension: DataFrame, delivered: DataFrame
    ) -> DataFrame:
        key = f"{entity}_id"
        claim_totals = claims.groupBy(key).agg(
            count("*").alias("claim_count"),
            money.total("paid_amount").alias("total_paid_amount"),
        )
        first_deliveries = delivered.groupBy(key).agg(
            F.min("delivered_at").alias("first_delivered_at")
        )
        orphans = claim_totals.join(
            dimension.select(key).distinct(), key, "left_anti"
        ).join(first_deliveries, key, "left")
        return orphans.select(
            lit(entity).alias("reference_type"), "*"
        ).withColumnRenamed(key, "missing_id")

    member_orphans = find_orphans("member", bronze.members, member_deliveries)
    return member_orphans.union(
        find_orphans("provider", bronze.providers, provider_deliveries)
    )


def _by_feed(values: Mapping[str, object]) -> Column:
    return coalesce(
        *[when(col("feed") == feed, value) for feed, value in values.items()]
    )


def audit_raw_files(lines: DataFrame) -> DataFrame:
    """Check each raw file for header drift and malformed lines, which permissive positional parsing hides."""
    is_header = col("line_no") == HEADER_LINE
    is_blank_line = is_blank("raw_line")
    is_data = ~is_header & ~is_blank_line
    is_claim = is_data & (col("feed") == "claims")
    string_schema = ", ".join(f"{name} string" for name in source_columns("claims"))
    expected_header = _by_feed({feed: ",".join(source_columns(feed)) for feed in FEEDS})
    expected_fields = _by_feed({feed: len(source_columns(feed)) for feed in FEEDS})
    bad_amount_sql = " OR ".join(
        f"(text.{name} IS NOT NULL AND typed.{name} IS NULL)" for name in AMOUNT_COLUMNS
    )
    return (
        lines.filter(col("feed").isin(*FEEDS))
        .withColumns(
            {
                "extra_fields": when(is_data, field_count() - expected_fields),
                "text": when(is_claim, parse_line(string_schema)),
                "typed": when(
                    is_claim, parse_line(feed_schema("claims").simpleString())
                ),
            }
        )
        .groupBy("source_file", "feed")
        .agg(
            bool_or(is_header & (col("raw_line") == expected_header)).alias(
                "header_matches"
            ),
            count_if(is_data).alias("data_lines"),
            count_if(~is_header & is_blank_line).alias("blank_lines"),
            count_if(col("extra_fields") < 0).alias("short_lines"),
            count_if(col("extra_fields") > 0).alias("long_lines"),
            count_if(expr(bad_amount_sql)).alias("bad_amount_lines"),
        )
    )
