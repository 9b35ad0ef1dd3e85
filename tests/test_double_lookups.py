"""Tests for joining to two lookup tables that are too large to broadcast while shuffling the input only once."""

from __future__ import annotations

import re

import pytest

from claimstrata.operators import joins
from claimstrata.queries import silver
from tests.support import rows_of
from tests.test_joins import get_largest_partition_fraction


@pytest.fixture
def many_tasks(nothing_fits, monkeypatch):
    monkeypatch.setattr(joins, "tasks_for", lambda *_: 11)


@pytest.mark.parametrize(
    ("every", "kind"),
    [(3, "bigint"), (100, "bigint"), (3, "int")],
    ids=["hot", "even", "cast"],
)
def test_hot_null_unmatched_and_duplicate_keys_join_correctly_without_skew(
    spark, many_tasks, every, kind
):
    df = spark.range(0, 9000, 1, 22).selectExpr(
        "id",
        f"CASE id % {every} WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 701 END AS a",
        f"CASE id div 3 % {every} WHEN 0 THEN 5 WHEN 1 THEN NULL ELSE id % 499 END AS b",
    )
    lookup_a = spark.range(650).selectExpr(
        f"CAST(nullif(id % 600, 1) AS {kind}) AS a", "id AS x"
    )
    lookup_b = spark.range(450).selectExpr("nullif(id % 400, 1) AS b", "id AS y")
    joined = joins.lookup_join_both(df, lookup_a, "a", lookup_b, "b")
    expected = df.join(lookup_a, "a", "left").join(lookup_b, "b", "left")
    assert joined.dtypes == expected.dtypes and rows_of(joined) == rows_of(expected)
    assert get_largest_partition_fraction(joined) < 1 / 4
