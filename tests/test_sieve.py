"""Tests for key sets that exceed the broadcast limit but whose Bloom filter fits within it."""

from __future__ import annotations

import re

import pytest

from claimstrata.operators import keysets
from claimstrata.operators.frames import create_literal_df
from claimstrata.operators.keysets import KeySet
from tests.support import assert_same_rows, plan_of, rows_of


@pytest.mark.parametrize("key_bytes", [4096, 512], ids=["fine", "coarse"])
def test_key_set_is_exact_and_shuffles_rows_only_with_coarse_bloom_filter(
    spark, monkeypatch, key_bytes
):
    monkeypatch.setattr(keysets, "MAX_KEY_BYTES", key_bytes)
    records = [(str(i % 6000), i) for i in range(9000)] + [(None, 1)]
    lookup_keys = {str(i) for i in range(0, 7000, 7)}
    df = create_literal_df(spark, records, "key string, wide int")
    key_set = KeySet(
        create_literal_df(
            spark, [(key,) for key in [*lookup_keys, "7", None]], "key string"
        )
    )
    assert not key_set.is_small
    expected_matches = [row for row in records if row[0] in lookup_keys]
    unmatched_df = key_set.without(df)
    assert_same_rows(key_set.matching(df), expected_matches)
    assert_same_rows(
        unmatched_df, [row for row in records if row[0] not in lookup_keys]
    )
    non_candidates_df, candidates_df = key_set.screen(df)
    assert_same_rows(non_candidates_df.union(candidates_df), records)
    assert len(expected_matches) < len(rows_of(candidates_df)) < len(records) / 2
    assert bool(re.search(r"\) Exchange\nInput.*wide", plan_of(unmatched_df))) == (
        key_bytes == 512
    )


def test_keys_match_across_integer_types(spark, monkeypatch):
    monkeypatch.setattr(keysets, "MAX_KEY_BYTES", 4096)
    key_set = KeySet(spark.range(1000))
    df = spark.range(3000).selectExpr("int(id) AS id")
    assert (key_set.matching(df).count(), key_set.without(df).count()) == (1000, 2000)


def test_matching_excludes_false_positives_without_shuffling_rows(spark, monkeypatch):
    monkeypatch.setattr(keysets, "MAX_KEY_BYTES", 4096)
    key_set = KeySet(spark.range(0, 7000, 7).toDF("key"))
    df = spark.range(20_000).selectExpr("nullif(id % 10000, 1) AS key", "id AS wide")
    matched_df = key_set.matching(df)
    expected = [
        (key, payload) for key in range(0, 7000, 7) for payload in (key, key + 10_000)
    ]
    assert not re.search(r"\) Exchange\nInput.*wide", plan_of(matched_df))
    assert key_set.screen(df).candidates.count() > len(expected)
    assert_same_rows(matched_df, expected)
