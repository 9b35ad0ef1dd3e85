"""Tests that the warehouse SQL statements return the same results as the DataFrame jobs."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from claimstrata import warehouse
from claimstrata.plans import profiles
from claimstrata.plans.summaries import (
    METRICS,
    MONTHLY_COST,
    PROVIDER_SUMMARY,
    summarize,
)
from claimstrata.queries.book import InputDataset
from claimstrata.session import session_options
from tests.books import write_dataset
from tests.support import assert_same_rows, plan_of, rows_of

DATAFRAME_EQUIVALENTS = {
    "claims_profile": lambda dataset: profiles.claims_profile(dataset.landed.claims),
    "members_profile": lambda dataset: profiles.members_profile(dataset.landed.members),
    "providers_profile": lambda dataset: profiles.providers_profile(
        dataset.landed.providers
    ),
    "silver_member_claims": lambda dataset: dataset.silver,
    "claim_quality_metrics": lambda dataset: summarize(dataset.silver, METRICS),
    "monthly_cost_summary": lambda dataset: summarize(dataset.silver, MONTHLY_COST),
    "provider_specialty_summary": lambda dataset: summarize(
        dataset.silver, PROVIDER_SUMMARY
    ),
}


@pytest.mark.parametrize("name", warehouse.STATEMENTS)
def test_sql_statement_matches_dataframe_equivalent(spark, odd_book, name):
    dataset = InputDataset(spark, odd_book)
    warehouse.register_views(dataset.landed)
    actual_df = warehouse.report(spark, name)
    expected_df = DATAFRAME_EQUIVALENTS[name](dataset)
    assert sorted(actual_df.columns) == sorted(expected_df.columns)
    if "claim_month" in actual_df.columns:
        actual_df = actual_df.withColumn("claim_month", col("claim_month").cast("date"))
    assert_same_rows(actual_df.select(*expected_df.columns), rows_of(expected_df))


def test_extreme_amounts_aggregate_exactly_in_dataframe_and_sql_reports(
    spark, tmp_path
):
    cases = [
        [1e16, 5.0],
        [9e15] * 2000,
        [0.0049996],
        [0.0049999999999999],
        [1e18, 0.25],
        [0.004, 0.001],
    ]
    payments_by_month = dict(enumerate(cases, 1))
    claims = [
        (
            "C",
            "M",
            "P",
            f"2025-{month}-1",
            "D",
            "1",
            2 * paid,
            paid,
            "paid",
            "file",
            None,
            "claims",
        )
        for month, payments in payments_by_month.items()
        for paid in payments
    ]
    dataset = InputDataset(spark, write_dataset(tmp_path, {"claims": claims}))
    warehouse.register_views(dataset.landed)

    def round_cents(amount: Decimal) -> Decimal:
        return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)

    expected = []
    for month, payments in payments_by_month.items():
        paid = sum(Decimal(str(amount)) for amount in payments)
        owed = sum(
            round_cents(Decimal(str(2 * amount)) - Decimal(str(amount)))
            for amount in payments
        )
        expected.append(
            (
                month,
                *(
                    float(round_cents(x))
                    for x in (paid, paid / len(payments), owed / len(payments))
                ),
            )
        )
    for run_report in (
        lambda name: DATAFRAME_EQUIVALENTS[name](dataset),
        lambda name: warehouse.report(spark, name),
    ):
        owed = run_report("provider_specialty_summary").select(
            "claim_month", "average_patient_responsibility"
        )
        actual_df = run_report("monthly_cost_summary").join(owed, "claim_month")
        columns = [
            "total_paid_amount",
            "average_paid_amount",
            "average_patient_responsibility",
        ]
        assert_same_rows(
            actual_df.select(F.month("claim_month"), *columns), expected, tolerance=0
        )


def test_aqe_splits_skewed_provider_partition_in_sql_join(
    spark, nothing_fits, medium_book
):
    """The AQE size thresholds are scaled down to match the test data."""
    aqe_options = {
        "coalescePartitions.enabled": "false",
        "advisoryPartitionSizeInBytes": "10k",
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    landed = InputDataset(spark, medium_book).landed
    skewed_df = landed.claims.withColumn(
        "provider_id", expr("IF(hash(claim_id) % 2 = 0, 'hot', provider_id)")
    )
    with session_options(
        spark,
        {f"spark.sql.adaptive.{name}": value for name, value in aqe_options.items()},
    ):
        warehouse.register_views(landed._replace(claims=skewed_df))
        silver = warehouse.report(spark, warehouse.SILVER_VIEW)
        silver.toArrow()
        assert "skew=true" in plan_of(silver)


def test_unknown_statement_is_rejected():
    with pytest.raises(ValueError, match="Unknown statement"):
        warehouse.load_statement("../settings")


@pytest.mark.parametrize("name", warehouse.SUMMARIES)
def test_summary_computes_distinct_counts_without_expand(spark, odd_book, name):
    warehouse.register_views(InputDataset(spark, odd_book).landed)
    assert "Expand" not in plan_of(warehouse.report(spark, name))
