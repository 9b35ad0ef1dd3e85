"""Test reports against hand-calculated results for a few claims. All IDs and amounts are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from claimstrata.jobs.member_history import MemberHistory
from claimstrata.operators.frames import create_literal_df
from claimstrata.plans.audits import detect_drift
from claimstrata.queries import finance, members, providers, review
from claimstrata.queries.book import InputDataset
from tests.books import write_dataset
from tests.support import assert_same_rows

LANDED, FIRST, SECOND, THIRD = (datetime(2026, 1, day) for day in (1, 2, 3, 4))

# Columns: claim ID, member ID, provider ID, service date, procedure code, paid amount.
CLAIMS = [
    ("K1", "A", "X", "2024-03-01", "scan", 100.0),
    ("K2", "A", "X", "2024-03-20", "visit", 20.0),
    ("K3", "A", "X", "2025-03-02", "scan", 110.0),
    ("K4", "A", "X", "2025-03-02", "scan", 130.0),
    ("K5", "A", "Y", "2025-03-09", "visit", 30.0),
    ("K6", "B", "X", "2025-03-09", "splint", 50.0),
]


def make_member(member_id: str, plan_id: str) -> tuple:
    return member_id, "Ada Quill", "1980-02-03", "F", "port elm", "QN", plan_id


@pytest.fixture(scope="module")
def book(tmp_path_factory) -> str:
    tables = {
        "claims": [
            (*row[:4], "D", row[4], 200.0, row[5], "paid", "file", LANDED, "claims")
            for row in CLAIMS
        ],
        "members": [
            (*make_member(member_id, "GOLD"), "file", LANDED, "members")
            for member_id in "AB"
        ],
        "member_deliveries": [
            (*make_member("A", "BASIC"), "first", 2, FIRST),
            (*make_member("A", "GOLD"), "second", 2, SECOND),
            (*make_member("B", "BASIC"), "second", 3, SECOND),
            (*make_member("B", "BASIC"), "third", 2, THIRD),
        ],
    }
    return write_dataset(tmp_path_factory.mktemp("by_hand"), tables)


def test_cost_change_drivers(spark, book):
    """At prior-year prices, two scans (100 each), a visit (20) and the new splint (current price, 50) total 270."""
    expected = [
        ("GOLD", date(2025, 3, 1), 2, 4, 120.0, 320.0, 270.0, 2.0, 270 / 240, 320 / 270)
    ]
    assert_same_rows(finance.cost_change_drivers(spark, book), expected)


def test_provider_attribution_breaks_visit_day_ties_by_latest_visit(spark, book):
    expected = [
        ("X", 2024, 1, 2, 120.0, 0.0, 120.0),
        ("X", 2025, 1, 1, 50.0, 0.0, 50.0),
        ("Y", 2025, 1, 3, 270.0, 240.0, 270.0),
    ]
    assert_same_rows(providers.provider_panel_cost(spark, book), expected)


def test_plan_cost_trend(spark, book):
    expected = [
        ("GOLD", date(2024, 3, 1), 120.0, None, None, 120.0, 120.0, None),
        ("GOLD", date(2025, 3, 1), 320.0, None, 120.0, 320.0, 320.0, 320 / 120),
    ]
    assert_same_rows(finance.plan_cost_trend(spark, book), expected)


def test_cost_concentration(spark, book):
    actual = finance.cost_concentration(spark, book).filter(
        "service_year = 2025 AND top_percent >= 50"
    )
    assert_same_rows(
        actual,
        [(2025, 50, 1, 270.0, 270.0, 270 / 320), (2025, 100, 2, 320.0, 50.0, 1.0)],
    )


def test_detects_duplicate_billing(spark, book):
    suspects = review.duplicate_billing_suspects(spark, book)
    amounts = suspects.select(
        "procedure_code", "total_paid_amount", "excess_paid_amount"
    )
    assert_same_rows(amounts, [("scan", 240.0, 110.0)])


def test_year_without_claims_ends_care_episode(spark, book):
    actual = members.care_episodes(spark, book).select("member_id", "total_paid_amount")
    assert_same_rows(actual, [("A", 120.0), ("A", 270.0), ("B", 50.0)])


def test_incremental_member_history_handles_late_and_duplicate_deliveries(spark, book):
    """The second delivery re-sends A unchanged, but creates a new version once the late first delivery arrives."""
    dataset = InputDataset(spark, book)
    history = MemberHistory(dataset.new_lake())
    history.start_from(dataset.table("members"))
    for file in ("second", "third", "first", "first"):
        history.advance(dataset.deliveries("members").filter(f"source_file = '{file}'"))
    assert_same_rows(
        history.read().select(
            "member_id", "version_no", "plan_id", "valid_from", "valid_to"
        ),
        [
            ("A", 1, "GOLD", LANDED, FIRST),
            ("A", 2, "BASIC", FIRST, SECOND),
            ("A", 3, "GOLD", SECOND, None),
            ("B", 1, "GOLD", LANDED, SECOND),
            ("B", 2, "BASIC", SECOND, None),
        ],
    )


def test_drift_detects_microsecond_null_and_duplicate_count_differences(spark):
    def make_silver_df(*rows: tuple):
        return create_literal_df(
            spark,
            rows,
            "claim_id string, plan_id string, paid_amount double, touched timestamp_ntz",
        )

    unchanged = [("same", None, 1.0, FIRST)] * 2
    gold = ("repeats", "GOLD", 0.1, FIRST)
    basic = ("repeats", "BASIC", 0.3, FIRST)
    stored = [
        ("null", None, 1.0, FIRST),
        ("time", "GOLD", 1.0, FIRST),
        ("gone", "GOLD", 5.0, FIRST),
    ]
    later_ts = FIRST.replace(microsecond=1)
    rebuilt = [
        ("null", "null", 1.0, FIRST),
        ("time", "GOLD", 1.0, later_ts),
        ("new", "", 7.0, None),
    ]
    expected = [
        ("repeats", "different", 3, 3, -0.2),
        ("null", "different", 1, 1, 0.0),
        ("time", "different", 1, 1, 0.0),
        ("gone", "stale", 1, 0, 5.0),
        ("new", "missing", 0, 1, -7.0),
    ]
    actual = detect_drift(
        make_silver_df(*unchanged, gold, gold, basic, *stored),
        make_silver_df(*unchanged, gold, basic, basic, *rebuilt),
    )
    assert_same_rows(actual, expected)
