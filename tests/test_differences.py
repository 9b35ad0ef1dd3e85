"""Tests for subtracting monetary amounts."""

from __future__ import annotations

import math
import random

from pyspark.sql.functions import lit

from claimstrata.functions import money
from claimstrata.operators.frames import create_literal_df
from tests.support import rows_of


def test_whole_cents_are_subtracted_without_decimal_cast(spark, monkeypatch):
    monkeypatch.setattr(money, "exact", lambda _: lit(None).cast(money.EXACT_TYPE))
    amounts = create_literal_df(
        spark, [(0.3, 0.1), (1.005, 0.0)], "billed double, paid double"
    )
    assert rows_of(amounts.select("billed", money.difference("billed", "paid"))) == [
        (1.005, None),
        (0.3, 0.2),
    ]


def test_difference_matches_decimal_subtraction_bit_for_bit(spark):
    rng = random.Random(1)
    values = [
        None,
        0.0,
        -0.0,
        0.005,
        1.005,
        9999999999999.99,
        -9999999999999.99,
        1e13,
        1e20,
        math.nan,
        math.inf,
    ]
    values += [
        rng.randrange(-(10**digits), 10**digits) / 100
        for digits in range(1, 17)
        for _ in range(6)
    ]
    amounts = create_literal_df(
        spark,
        [(left, right) for left in values for right in values],
        "billed double, paid double",
    )
    decimal_diff = money.to_money(money.exact("billed") - money.exact("paid"))
    pairs = rows_of(
        amounts.repartition(2).select(money.difference("billed", "paid"), decimal_diff)
    )
    assert len(pairs) == len(values) ** 2 and all(
        repr(actual) == repr(expected) for actual, expected in pairs
    )
