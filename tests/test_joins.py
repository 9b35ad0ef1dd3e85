"""Test merges, key sets and salted joins for correct results and distribution of hot keys across partitions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, expr, isnull, lit, spark_partition_id

from claimstrata.operators import keysets
from claimstrata.operators.frames import create_literal_df
from claimstrata.operators.joins import find_hot_keys, lookup_join, salted_join
from claimstrata.operators.keysets import KeySet, filter_by_key_sets
from claimstrata.operators.merge import get_latest_per_key, upsert
from claimstrata.operators.staging import stage_rows
from claimstrata.plans.cleaning import is_valid_claim
from claimstrata.plans.member_claims import BronzeTables, member_claims
from claimstrata.queries.book import InputDataset
from claimstrata.session import session_options
from claimstrata.sources.scratch import ScratchDir
from tests.support import assert_same_rows, plan_of, rows_of

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share one hot key and a third have a null key."""
    key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END")
    return spark.range(0, 60_000, 1, 32).select(key.alias("key"), "id")


def get_largest_partition_fraction(df) -> float:
    with session_options(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        sizes = [size for _, size in rows_of(df.groupBy(spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def test_upsert_updates_all_matching_rows_and_never_matches_null_keys(spark):
    target = create_literal_df(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], KEY_VALUE_SCHEMA
    )
    source = create_literal_df(spark, [("a", 9), ("c", 8), (None, 7)], KEY_VALUE_SCHEMA)
    expected = [
        ("a", 9, True),
        ("a", 9, True),
        ("b", 3, False),
        (None, 4, False),
        ("c", 8, True),
        (None, 7, True),
    ]
    assert_same_rows(upsert(target, source, ["key"]), expected)


def test_upsert_updates_only_where_the_condition_is_true(spark):
    target = create_literal_df(
        spark, [("a", 1), ("a", 9), ("a", None)], KEY_VALUE_SCHEMA
    )
    merged = upsert(
        target,
        create_literal_df(spark, [("a", 5)], KEY_VALUE_SCHEMA),
        ["key"],
        lambda source: source["value"] > col("value"),
    )
    assert_same_rows(merged, [("a", 5, True), ("a", 9, False), ("a", None, False)])


def test_upsert_rejects_empty_key_list(spark):
    with pytest.raises(ValueError, match="at least one key"):
        upsert(spark.range(1), spark.range(1), [])


def test_latest_per_key_reduces_before_shuffle(skewed):
    latest = get_latest_per_key(skewed, ["key"], ["id"])
    assert "1, Partial" in plan_of(latest)
    assert rows_of(latest.filter("key = 'hot'")) == [("hot", 59_997)]


def test_find_hot_keys_detects_frequent_values_and_null(spark, skewed):
    assert set(find_hot_keys(skewed, "key")) == {
        spark.sql("SELECT xxhash64('hot')").first()[0],
        None,
    }


def test_find_hot_keys_uses_all_columns_of_composite_key(skewed):
    assert find_hot_keys(skewed, ["key", "id"]) == [None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_with_mixed_key_types(
    spark, nothing_fits, how
):
    records = [(key, i) for i, key in enumerate([1, 3, None] * 9 + [2])]
    df = create_literal_df(spark, records, "key int, value int")
    lookup_df = create_literal_df(
        spark, [(1, 1), (1, 2), (2, 3), (None, 4), (2**40, 5)], "key bigint, other int"
    )
    hot_keys = find_hot_keys(df, "key")
    assert len(hot_keys) == 3
    assert rows_of(salted_join(df, lookup_df, "key", how, hot_keys)) == rows_of(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_rejects_join_types_that_would_duplicate_right_rows(spark):
    with pytest.raises(ValueError, match="salted join"):
        salted_join(spark.range(1), spark.range(1), "id", "full", [0])


def test_shuffled_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, nothing_fits, skewed
):
    lookup_df = create_literal_df(spark, [("hot", 1), ("1", 2)], KEY_VALUE_SCHEMA)
    assert get_largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert get_largest_partition_fraction(lookup_join(skewed, lookup_df, "key")) < 1 / 4


@pytest.mark.parametrize("key_bytes", [2**20, 0], ids=["broadcast", "shuffle"])
def test_key_set_is_exact_with_broadcast_and_shuffle(spark, monkeypatch, key_bytes):
    monkeypatch.setattr(keysets, "MAX_KEY_BYTES", key_bytes)
    records = [(str(i % 1500), i % 2) for i in range(3000)]
    records += [("7", 1)] * 1500 + [(None, 1), ("7", None)]
    key_rows = [(str(i), 1) for i in range(900)] + [("7", 1), (None, 1), ("7", None)]
    df = create_literal_df(spark, records, KEY_VALUE_SCHEMA)
    key_set = KeySet(create_literal_df(spark, key_rows, KEY_VALUE_SCHEMA))
    non_null_keys = {key for key in key_rows if None not in key}
    assert_same_rows(
        key_set.matching(df), [row for row in records if row in non_null_keys]
    )
    assert_same_rows(
        key_set.without(df), [row for row in records if row not in non_null_keys]
    )
    assert_same_rows(
        key_set.without(df, tasks=3),
        [row for row in records if row not in non_null_keys],
    )
    assert_same_rows(
        key_set.flag(df, "found"), [(*row, row in non_null_keys) for row in records]
    )
    matched_or_null = [
        (*row, row in non_null_keys)
        for row in records
        if row in non_null_keys or row[0] is None
    ]
    assert_same_rows(
        filter_by_key_sets(df, {"found": key_set}, isnull("key")), matched_or_null
    )


def test_large_key_set_avoids_skew_from_duplicate_rows(spark, nothing_fits, skewed):
    key_set = KeySet(create_literal_df(spark, [("hot",)], "key string"))
    assert (
        get_largest_partition_fraction(key_set.matching(skewed.select("key"))) < 1 / 3
    )


def test_silver_avoids_skew_from_duplicate_claims(spark, nothing_fits, small_book):
    claims, members, providers = InputDataset(spark, small_book).landed
    valid_claim = claims.filter(is_valid_claim()).first()
    duplicates = spark.range(0, 10_000, 1, 32).select(
        *[lit(valid_claim[name]).cast(dtype) for name, dtype in claims.dtypes]
    )
    assert (
        get_largest_partition_fraction(
            member_claims(BronzeTables(claims.union(duplicates), members, providers))
        )
        < 1 / 3
    )


def test_staging_collects_keys_and_partitions_during_write(spark):
    records = [("a", date(2025, 2, 1)), ("b", None), (None, date(2025, 1, 1))]
    df = create_literal_df(spark, records, "key string, month date")
    with ScratchDir(spark) as scratch:
        staged = stage_rows(scratch, df, ["key"], "month")
        assert staged.partitions == ["2025-01-01", "2025-02-01", None]
        assert_same_rows(staged.keys.matching(df), records[:2])
        staged_empty = stage_rows(
            scratch, df.distinct().filter("key = 'z'"), ["key"], "month"
        )
        assert staged_empty.keys.is_empty() and staged_empty.partitions == []
