"""Tests for benchmark decontamination, checked against a brute-force n-gram search. All questions are synthetic."""

from __future__ import annotations

import random

import pytest

from claimstrata.llm.decontamination import Benchmark
from claimstrata.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("window", [1, 5, 10])
def test_scan_matches_brute_force_search(spark, window):
    rng = random.Random(window)
    items = [rng.choices("ab", k=size) for size in (0, 4, 6, 9, 10, 11, 14, 15, 23)]
    docs = [
        rng.choices("abc", [9, 9, 1], k=rng.randrange(80)) for _ in range(200)
    ] + items
    expected = []
    for doc_id, words in enumerate(docs):
        matches = [
            (item_id, range(doc_start, doc_start + size))
            for item_id, item_words in enumerate(items)
            if (size := min(window, len(item_words)))
            for item_start in range(len(item_words) - size + 1)
            for doc_start in range(len(words))
            if words[doc_start : doc_start + size]
            == item_words[item_start : item_start + size]
        ]
        matched_positions = {
            position for _, positions in matches for position in positions
        }
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted({item_id for item_id, _ in matches}),
            )
        )
    benchmark = Benchmark(
        create_literal_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA),
        window,
    )
    result_df = benchmark.scan(
        create_documents_df(spark, [", ".join(words).upper() for words in docs])
    )
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_span_offsets_index_original_text_in_long_document(spark):
    items = create_literal_df(
        spark,
        [("q1", "Où est le café?", "Rue 9")],
        "item_id string, question string, answer string",
    )
    text = f"\U0001f600 {prose(random.Random(1), 200_000, 'él')} -- Où  EST,\nle_café! Not rue 90, but RUE 9."
    (result,) = (
        Benchmark(items, texts=["question", "answer"])
        .scan(create_documents_df(spark, [text]))
        .collect()
    )
    assert [text[start:end] for start, end in result.spans] == [
        "Où  EST,\nle_café",
        "RUE 9",
    ]
    assert (result.n_hit, result.item_ids) == (6, ["q1"])


def test_handles_edge_case_items_and_documents(spark):
    items = with_conflicting_columns(
        create_literal_df(
            spark,
            [(1, "x"), (1, "x"), (None, "12"), (2, None), (3, "?!")],
            ITEMS_SCHEMA,
        )
    )
    benchmark = Benchmark(items)
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_TEXTS))
    result_df = benchmark.scan(docs.union(docs)).select(
        "doc_id", "n_words", "n_hit", "item_ids"
    )
    expected = [
        (0, 0, 0, []),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 2, 1, []),
        (4, 1, 1, [1]),
        (5, 4, 0, []),
    ]
    assert_same_rows(result_df, expected * 2)
    assert rows_of(benchmark.drop_contaminated(docs)) == rows_of(
        docs.filter("doc_id NOT IN (3, 4)")
    )
    assert benchmark.scan(docs.limit(0)).collect() == []


def test_sharded_benchmark_matches_single_automaton(spark):
    questions = [
        (1, "a b c d"),
        (2, "c d e f"),
        (3, "g h é"),
        (1, "x y z"),
        (None, "12"),
    ]
    items = create_literal_df(spark, questions * 2, ITEMS_SCHEMA)
    docs = with_conflicting_columns(
        create_documents_df(
            spark, ["no A b c d e f, g h é no x y z", "a b no c d", *EDGE_CASE_TEXTS]
        )
    )
    docs = docs.union(docs)
    unsharded = Benchmark(items, window=3)
    sharded = Benchmark(items, window=3, max_bytes=30)
    result_df = sharded.scan(docs)
    assert rows_of(result_df) == rows_of(unsharded.scan(docs))
    contaminated = result_df.filter("doc_id = 0").first()
    assert (contaminated.n_hit, contaminated.item_ids, contaminated.spans) == (
        12,
        [1, 2, 3],
        [(3, 21), (25, 30)],
    )
    assert rows_of(sharded.drop_contaminated(docs)) == rows_of(
        unsharded.drop_contaminated(docs)
    )
    assert sharded.scan(docs.limit(0)).collect() == []


def test_empty_benchmark_drops_nothing_and_oversized_item_raises(spark):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS)
    assert rows_of(
        Benchmark(create_literal_df(spark, [], ITEMS_SCHEMA)).drop_contaminated(docs)
    ) == rows_of(docs)
    with pytest.raises(ValueError, match="one automaton may hold 10"):
        Benchmark(
            create_literal_df(spark, [(1, "more than ten bytes")], ITEMS_SCHEMA),
            max_bytes=10,
        )
