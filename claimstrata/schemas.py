"""Explicit schemas for the three feeds and the column order of every published table."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# The columns of each feed in file order. The first one is the business key.
_FEED_COLUMNS = {
    "claims": (
        "claim_id",
        "member_id",
        "provider_id",
        "service_date",
        "diagnosis_code",
        "procedure_code",
        "billed_amount",
        "paid_amount",
        "claim_status",
    ),
    "members": (
        "member_id",
        "full_name",
        "date_of_birth",
        "gender",
        "city",
        "state",
        "plan_id",
    ),
    "providers": ("provider_id", "provider_name", "specialty", "npi", "city", "state"),
}

FEEDS = tuple(_FEED_COLUMNS)

# All other columns, including dates, are ingested as strings so that bronze preserves the raw source values.
AMOUNT_COLUMNS = ("billed_amount", "paid_amount")

# Metadata columns appended after the source columns in bronze.
INGESTION_COLUMNS = ("source_file", "record_hash", "ingested_at", "record_source")

# Expected claim status values after cleaning.
CLAIM_STATUSES = ("PAID", "DENIED", "PENDING")

# Columns of the silver and gold tables. Downstream consumers depend on this order.
TABLE_COLUMNS = {
    "member_claims": (
        "claim_id",
        "member_id",
        "member_name",
        "date_of_birth",
        "gender",
        "member_city",
        "member_state",
        "plan_id",
        "provider_id",
        "provider_name",
        "provider_specialty",
        "npi",
        "provider_city",
        "provider_state",
        "service_date",
        "claim_month",
        "diagnosis_code",
        "procedure_code",
        "claim_status",
        "billed_amount",
        "paid_amount",
        "patient_responsibility",
        "is_high_cost_claim",
        "source_file",
        "ingested_at",
        "last_touched_at",
        "record_source",
    ),
    "claim_quality_metrics": (
        "claim_month",
        "plan_id",
        "claim_status",
        "claim_count",
        "total_billed_amount",
        "total_paid_amount",
        "average_patient_responsibility",
        "source_max_last_touched_at",
    ),
    "monthly_cost_by_plan_state": (
        "claim_month",
        "plan_id",
        "member_state",
        "total_claims",
        "distinct_members",
        "distinct_providers",
        "total_billed_amount",
        "total_paid_amount",
        "average_paid_amount",
        "source_max_last_touched_at",
        "paid_to_billed_ratio",
    ),
    "provider_specialty_summary": (
        "claim_month",
        "provider_specialty",
        "provider_state",
        "total_claims",
        "distinct_providers",
        "distinct_members",
        "total_paid_amount",
        "average_patient_responsibility",
        "high_cost_claim_count",
        "source_max_last_touched_at",
    ),
}


def source_columns(feed: str) -> list[str]:
    """Return the feed's source columns in file order."""
    if feed not in _FEED_COLUMNS:
        raise ValueError(f"Unknown schema {feed!r}; choose one of {', '.join(FEEDS)}.")
    return list(_FEED_COLUMNS[feed])


def business_key(feed: str) -> str:
    """Return the name of the feed's business key column."""
    return source_columns(feed)[0]


def bronze_columns(feed: str) -> list[str]:
    """Return the columns of the feed's bronze table."""
    return [*source_columns(feed), *INGESTION_COLUMNS]


def feed_schema(feed: str) -> StructType:
    """Return the read schema for the feed's files. No types are inferred, and all fields are nullable."""
    return StructType(
        [
            StructField(name, DoubleType() if name in AMOUNT_COLUMNS else StringType())
            for name in source_columns(feed)
        ]
    )
