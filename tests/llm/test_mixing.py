"""Test the mixing invariant: in every prefix, each source deviates from its target share by less than one block."""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter

import pytest

from claimstrata.llm import mixing, queries
from claimstrata.llm.mixing import (
    MAX_ADJACENT_ROWS,
    mix_sources,
    period_slots,
    temperature_weights,
    to_integer_weights,
)
from claimstrata.operators.frames import create_literal_df
from claimstrata.session import session_options
from tests.llm.corpora import with_conflicting_columns
from tests.support import plan_of, to_records, rows_of

SOURCES_SCHEMA = "doc_id long, source string"


@pytest.fixture
def docs(spark):
    sources = ["hot"] * 700 + ["small"] * 30 + [None] * 250 + ["unwanted"] * 20
    return create_literal_df(spark, list(enumerate(sources)), SOURCES_SCHEMA)


def test_schedule_keeps_each_source_within_one_block_of_target_share():
    rng = random.Random(1)
    for weights in [
        [30] + [1] * 30,
        *([rng.randint(1, 40) for _ in range(rng.randint(1, 9))] for _ in range(200)),
    ]:
        period, slots = sum(weights), period_slots(weights)
        assert sorted(slot for source_slots in slots for slot in source_slots) == list(
            range(period)
        )
        for weight, source_slots in zip(weights, slots, strict=True):
            for emitted, slot in enumerate(source_slots):
                assert abs(emitted * period - slot * weight) < period
                assert abs((emitted + 1) * period - (slot + 1) * weight) < period


def test_integer_weights_preserve_exact_ratios_when_possible():
    assert (
        to_integer_weights([0.5, 0.3, 0.2])
        == to_integer_weights([10, 6, 4])
        == [5, 3, 2]
    )
    assert to_integer_weights([1, 1e-9]) == [10**9, 1]
    assert to_integer_weights([1, 1e-30]) == [mixing.MAX_TOTAL_WEIGHT, 1]


def test_block_counts_at_any_slot_match_materialized_schedule():
    rng = random.Random(2)
    for _ in range(200):
        weights = to_integer_weights(
            [rng.random() ** 3 for _ in range(rng.randint(1, 9))]
        )
        slots, stops = period_slots(weights, 1000), sorted(rng.sample(range(1000), 15))
        assert list(mixing.count_blocks_before(weights, stops)) == [
            [bisect_left(source_slots, stop) for source_slots in slots]
            for stop in stops
        ]


def test_long_mixture_does_not_drift_from_irrational_weights(docs):
    weights = {"hot": 700**0.5, "small": 30**0.5, None: 250**0.5, "unwanted": 1e-7}
    mixed = mix_sources(docs, weights, total_rows=400_000).select(
        "position", "source", "target_weight"
    )
    mixed = mixed.toArrow().sort_by("position").to_pydict()
    source_counts = Counter()
    target_shares = {
        name: weight / sum(weights.values()) for name, weight in weights.items()
    }
    assert mixed["position"] == list(range(400_000))
    for count, source in enumerate(mixed["source"], 1):
        source_counts[source] += 1
        assert all(
            abs(source_counts[name] - share * count) < 1
            for name, share in target_shares.items()
        )
    for source, weight in set(
        zip(mixed["source"], mixed["target_weight"], strict=True)
    ):
        assert weight == pytest.approx(target_shares[source], rel=1e-12)


@pytest.mark.parametrize(
    "weights",
    [{"hot": 7, "small": 2, None: 4}, {"hot": 7**0.5, "small": 0.01, None: 3**0.5}],
)
def test_chunked_schedule_matches_materialized_schedule(docs, monkeypatch, weights):
    expected = rows_of(mix_sources(docs, weights, total_rows=9001, block_rows=2))
    monkeypatch.setattr(mixing, "MAX_LISTED_SLOTS", 0)
    assert (
        rows_of(mix_sources(docs, weights, total_rows=9001, block_rows=2)) == expected
    )


@pytest.mark.parametrize("block_rows", [1, 7])
def test_mixture_has_contiguous_positions_and_matches_target_shares(docs, block_rows):
    weights = {"hot": 0.5, "small": 0.2, None: 0.3}
    mixed = mix_sources(
        docs,
        weights | {"absent": 1, "unwanted": 0},
        total_rows=503,
        block_rows=block_rows,
    )
    rows = to_records(mixed.orderBy("position"))
    source_counts = Counter()
    assert [row.position for row in rows] == list(range(503))
    for count, row in enumerate(rows, 1):
        source_counts[row.source] += 1
        assert (
            row.release <= row.slot < row.deadline
            and row.target_weight == weights[row.source]
        )
        assert all(
            abs(source_counts[name] - weight * count) < block_rows
            for name, weight in weights.items()
        )
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert [row.epoch for row in rows if row.source == "small"] == [
        index // 30 for index in range(source_counts["small"])
    ]


def test_order_depends_on_seed_but_not_on_partitioning(spark, docs):
    weights = temperature_weights(docs)
    baseline = rows_of(mix_sources(docs, weights))
    with session_options(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert rows_of(mix_sources(docs.repartition(5), weights)) == baseline
    assert (
        len(baseline) == 1000
        and rows_of(mix_sources(docs, weights, seed=1)) != baseline
    )


def test_preserves_null_ids_duplicate_ids_and_input_columns(spark):
    docs = with_conflicting_columns(
        create_literal_df(
            spark, [(1, "a"), (1, "a"), (None, "b"), (None, "b")], SOURCES_SCHEMA
        )
    )
    mixed = mix_sources(docs, {"a": 1, "b": 1}).select(
        "position", "doc_id", "place", "`a.b`"
    )
    assert rows_of(mixed) == [
        (position, doc_id, "mine", "mine")
        for position, doc_id in enumerate([1, None, 1, None])
    ]


def test_handles_empty_input_and_rejects_negative_weights_or_too_many_sources(
    docs, monkeypatch
):
    assert (
        mix_sources(docs.limit(0), {"hot": 1}).collect()
        == mix_sources(docs, {}).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"hot": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="may have 3 sources"):
        temperature_weights(docs)


def test_plan_has_no_python_udfs_and_splits_sources_across_partitions(
    spark, small_book
):
    plan = plan_of(queries.source_mixture(spark, small_book))
    assert not re.findall("Python|Arrow|SinglePartition|NestedLoopJoin", plan)
    assert re.search(r"hashpartitioning\(number#\d+, range#", plan)


@pytest.mark.parametrize("hot_id", ["NULL", "-1"])
def test_skewed_id_is_evenly_distributed_without_row_loss(spark, hot_id):
    num_rows = 6 * MAX_ADJACENT_ROWS
    docs = spark.range(num_rows).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id", "'web' AS source", "id"
    )
    mixed = mix_sources(docs, {"web": 1}).toArrow().sort_by("position").to_pydict()
    assert mixed["position"] == sorted(mixed["id"]) == list(range(num_rows))
    deciles = [
        mixed["id"][start : start + num_rows // 10]
        for start in range(0, num_rows, num_rows // 10)
    ]
    assert all(
        0.3 < sum(row_id % 3 == 0 for row_id in decile) / len(decile) < 0.37
        for decile in deciles
    )
