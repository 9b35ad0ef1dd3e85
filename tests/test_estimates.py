"""Test sketches, sampling, relativities and masking against brute-force computations over the silver rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import desc

from claimstrata.analytics.relativities import DIMENSIONS, relativities
from claimstrata.analytics.review import audit_sample
from claimstrata.queries import review, silver
from claimstrata.queries.book import InputDataset
from claimstrata.session import session_options
from tests.support import expected_records, rows_of


@pytest.fixture(params=["medium_book", "odd_book", "empty_book"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_reference_factors(data_dir: str, num_iterations: int) -> list[tuple]:
    rows = [
        ([(name, getattr(row, name)) for name in DIMENSIONS], row.paid_amount)
        for row in expected_records("silver_member_claims", data_dir)
        if all(getattr(row, name) is not None for name in DIMENSIONS)
    ]
    claim_counts = Counter(level for levels, _ in rows for level in levels)
    factors = dict.fromkeys(claim_counts, 1.0)
    mean_paid = sum(paid for _, paid in rows) / max(len(rows), 1)
    for dim_idx in list(range(len(DIMENSIONS))) * num_iterations:
        actual, expected = Counter(), Counter()
        for levels, paid in rows:
            actual[levels[dim_idx]] += paid
            expected[levels[dim_idx]] += mean_paid * math.prod(
                factors[level] for level in levels
            )
        for level in +expected:
            factors[level] *= actual[level] / expected[level]
    return [(*level, claim_counts[level], factors[level]) for level in claim_counts]


def test_audit_sample_has_exact_size_per_stratum_and_is_unbiased(spark, data_dir):
    strata = defaultdict(set)
    for row in expected_records("clean_claims", data_dir):
        if row.claim_status == "PAID":
            strata[
                row.service_date and row.service_date.replace(day=1),
                row.paid_amount >= 200,
            ].add(row.claim_id)
    sample = rows_of(review.claims_audit_sample(spark, data_dir))
    expected_sizes = {
        (*key, len(ids)): math.ceil(len(ids) * (5 if key[1] else 1) / 100)
        for key, ids in strata.items()
    }
    assert (
        Counter(
            (month, is_high_cost, size) for month, is_high_cost, _, size in set(sample)
        )
        == expected_sizes
    )
    offsets = [
        (sorted(strata[month, is_high_cost]).index(claim_id) + 0.5) / size - 0.5
        for month, is_high_cost, claim_id, size in sample
    ]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(offsets))


def test_audit_sample_ignores_row_order_and_duplicates(spark, small_book):
    claims = InputDataset(spark, small_book).table("claims")
    assert rows_of(
        audit_sample(claims.union(claims).orderBy(desc("claim_id")))
    ) == rows_of(audit_sample(claims))


def run_masking_query(spark, data_dir: str, secret: str):
    with session_options(spark, {silver.SECRET_CONF_KEY: secret}):
        return silver.masked_member_claims(spark, data_dir)


def test_masking_has_no_default_secret(spark, odd_book, monkeypatch):
    monkeypatch.delenv(silver.SECRET_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match="secret"):
        silver.masked_member_claims(spark, odd_book)
