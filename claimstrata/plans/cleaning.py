"""Type casting, standardization and claim validation rules for bronze rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from claimstrata.functions.dates import month_start, parse_date
from claimstrata.functions.money import finite_or_null
from claimstrata.functions.text import (
    normalize_code,
    to_title_case,
    concat_matching_labels,
)
from claimstrata.operators.merge import has_key
from claimstrata.settings import HIGH_COST_THRESHOLD

REQUIRED_IDS = ("claim_id", "member_id", "provider_id")


def is_valid_claim() -> Column:
    """True for a claim with all required ids and a finite, non-negative paid amount. Never evaluates to null.

    Uses plain comparisons to allow predicate pushdown. Spark orders NaN above infinity, so NaN is excluded too.
    """
    paid = col("paid_amount")
    return (
        has_key(REQUIRED_IDS) & paid.isNotNull() & (paid >= 0) & (paid < float("inf"))
    )


def is_high_cost(threshold: float = HIGH_COST_THRESHOLD) -> Column:
    """True when the paid amount is at least the threshold."""
    return col("paid_amount") >= threshold


def is_denied() -> Column:
    """True for a cleaned claim that was denied."""
    return col("claim_status") == "DENIED"


def is_decided() -> Column:
    """True for a cleaned claim that was either paid or denied."""
    return col("claim_status").isin("PAID", "DENIED")


def standardize_claims(claims: DataFrame) -> DataFrame:
    """Parse the service date, normalize the status and replace non-finite billed amounts with null."""
    return claims.withColumns(
        {
            "service_date": parse_date("service_date"),
            "billed_amount": finite_or_null("billed_amount"),
            "claim_status": normalize_code("claim_status"),
        }
    )


def clean_claims(claims: DataFrame) -> DataFrame:
    """Filter to valid claims and standardize them. An unparseable date or unknown status doesn't invalidate a claim."""
    return standardize_claims(claims.filter(is_valid_claim()))


def with_claim_month(standardized_claims: DataFrame) -> DataFrame:
    """Add `claim_month`, the first day of the month of service."""
    return standardized_claims.withColumn("claim_month", month_start("service_date"))


def get_dated_claims(claims: DataFrame) -> DataFrame:
    """Return the cleaned claims that have a service date, with `claim_month` added."""
    return with_claim_month(clean_claims(claims).filter(isnotnull("service_date")))


def get_rejected_claims(claims: DataFrame) -> DataFrame:
    """Return exactly the rows that `clean_claims` drops, unchanged, with all rejection reasons in `reasons`."""
    paid = finite_or_null("paid_amount")
    reasons = {f"missing_{name}": isnull(name) for name in REQUIRED_IDS}
    reasons |= {"missing_paid_amount": paid.isNull(), "negative_paid_amount": paid < 0}
    return claims.withColumn("reasons", concat_matching_labels(reasons)).filter(
        col("reasons") != ""
    )


def _standardize_address() -> dict[str, Column]:
    return {"city": to_title_case("city"), "state": normalize_code("state")}


def clean_members(members: DataFrame) -> DataFrame:
    """Parse each member's birth date and standardize the city and state."""
    return members.withColumns(
        {"date_of_birth": parse_date("date_of_birth"), **_standardize_address()}
    )


def clean_providers(providers: DataFrame) -> DataFrame:
    """Standardize each provider's specialty, city and state."""
    return providers.withColumns(
        {"specialty": to_title_case("specialty"), **_standardize_address()}
    )
