"""Test the corpus queries that can be expressed in SQL against reference SQL run in DuckDB."""

from __future__ import annotations

import random

import pytest

from claimstrata.llm import queries
from claimstrata.llm.expected import expected_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    replace_random_words,
    prose,
    write_tables,
)
from tests.support import assert_same_rows, rows_of

QUERIES_WITH_EXPECTED_SQL = [
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.nearest_vectors,
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    text = prose(rng, 200)
    items = [prose(rng, num_words, "él") for num_words in (3, 10, 12, 30)] * 3
    texts = [
        *EDGE_CASE_TEXTS,
        text,
        text.upper(),
        replace_random_words(rng, text, 2),
        *(f"({item[:70]}) {items[0]}" for item in items),
    ]
    vectors = [
        [rng.choice([-0.5, 0.001, -0.001, 1.0]) for _ in range(3)] for _ in range(160)
    ]
    vectors[50:54] = [
        None,
        [1.0, None, 0.0],
        [float("nan"), 1.0, 1.0],
        [float("inf"), 0.0, 0.0],
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=("doc_id long, text string", list(enumerate(texts))),
        benchmark=("item_id long, text string", list(enumerate([*items, None, ""]))),
        embeddings=(
            "vec_id long, embedding array<float>",
            list(enumerate(vectors, -50)),
        ),
    )


@pytest.mark.parametrize("corpus", ["medium_book", "odd_corpus"])
@pytest.mark.parametrize(
    "query", QUERIES_WITH_EXPECTED_SQL, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(spark, request, query, corpus):
    data_dir = request.getfixturevalue(corpus)
    actual = query(spark, data_dir).toArrow()
    expected = run_corpus_sql(expected_sql(query.__name__), data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, rows_of(expected))
