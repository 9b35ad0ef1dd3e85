"""The denormalized silver table: valid claims enriched with member and provider attributes and derived measures."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, year

from claimstrata.functions import money
from claimstrata.functions.dates import BEGINNING_OF_TIME, timestamp_literal
from claimstrata.functions.fingerprints import keyed_token
from claimstrata.operators.joins import fits_broadcast, lookup_join_both
from claimstrata.plans.cleaning import (
    clean_claims,
    clean_members,
    clean_providers,
    is_high_cost,
    with_claim_month,
)
from claimstrata.schemas import TABLE_COLUMNS
from claimstrata.settings import HIGH_COST_THRESHOLD


class BronzeTables(NamedTuple):
    """DataFrames for the three bronze tables."""

    claims: DataFrame
    members: DataFrame
    providers: DataFrame


def _select_member_attributes(members: DataFrame) -> DataFrame:
    return clean_members(members).selectExpr(
        "member_id",
        "full_name AS member_name",
        "date_of_birth",
        "gender",
        "city AS member_city",
        "state AS member_state",
        "plan_id",
        "ingested_at AS member_ingested_at",
    )


def _select_provider_attributes(providers: DataFrame) -> DataFrame:
    return clean_providers(providers).selectExpr(
        "provider_id",
        "provider_name",
        "specialty AS provider_specialty",
        "npi",
        "city AS provider_city",
        "state AS provider_state",
        "ingested_at AS provider_ingested_at",
    )


def enrich_claims(
    cleaned_claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    threshold: float = HIGH_COST_THRESHOLD,
) -> DataFrame:
    """Add member and provider attributes and derived measures to cleaned claims, keeping all claim columns.

    Claims with an unmatched member or provider are kept with null attributes for the quality gate to report.
    A duplicate member or provider id fans out its claims in the join.
    """
    members = _select_member_attributes(members)
    providers = _select_provider_attributes(providers)
    joined = lookup_join_both(
        with_claim_month(cleaned_claims), members, "member_id", providers, "provider_id"
    )
    return joined.withColumns(_derived_measures(threshold))


def requires_claims_shuffle(members: DataFrame, providers: DataFrame) -> bool:
    """Return whether `enrich_claims` must shuffle the claims, which yields balanced partitions of bounded size."""
    return not (
        fits_broadcast(_select_member_attributes(members))
        and fits_broadcast(_select_provider_attributes(providers))
    )


@cache
def _derived_measures(threshold: float) -> dict[str, Column]:
    default_timestamp = timestamp_literal(BEGINNING_OF_TIME)
    ingestion_times = [
        coalesce(name, default_timestamp)
        for name in ("ingested_at", "member_ingested_at", "provider_ingested_at")
    ]
    return {
        "patient_responsibility": money.difference("billed_amount", "paid_amount"),
        "is_high_cost_claim": is_high_cost(threshold),
        "last_touched_at": greatest(*ingestion_times),
    }


def build_silver_rows(
    cleaned_claims: DataFrame,
    members: DataFrame,
    providers: DataFrame,
    threshold: float = HIGH_COST_THRESHOLD,
) -> DataFrame:
    """Build silver rows for the given cleaned claims using the full bronze member and provider tables."""
    return enrich_claims(cleaned_claims, members, providers, threshold).selectExpr(
        *TABLE_COLUMNS["member_claims"]
    )


def member_claims(
    bronze: BronzeTables, threshold: float = HIGH_COST_THRESHOLD
) -> DataFrame:
    """Build silver rows for all valid claims."""
    return build_silver_rows(
        clean_claims(bronze.claims), bronze.members, bronze.providers, threshold
    )


def mask_claims(silver: DataFrame, secret: str) -> DataFrame:
    """Mask silver rows for analysts: use a keyed member token and drop names, cities and exact birth and service dates."""
    return silver.select(
        "claim_id",
        keyed_token(silver.sparkSession, "member_id", secret).alias("member_token"),
        year("date_of_birth").alias("birth_year"),
        *(
            "gender",
            "member_state",
            "plan_id",
            "provider_id",
            "provider_specialty",
            "claim_month",
        ),
        *(
            "diagnosis_code",
            "procedure_code",
            "claim_status",
            "billed_amount",
            "paid_amount",
        ),
    )
