"""Test top-k inner product search against a brute-force reference using Python's arbitrary-precision integers."""

from __future__ import annotations

import numpy as np
import pytest

from claimstrata.llm.top_k import LengthBuckets, top_k_products
from claimstrata.operators.frames import create_literal_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, plan_of, rows_of

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


def test_tiled_search_is_exact_with_varied_norms_and_skewed_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(2400, 4)) * rng.lognormal(3, 1, (2400, 1))).astype(int)
    matrix[::3], matrix[1::50] = [300, -200, 100, 0], 0
    vectors = list(enumerate(matrix.tolist()))
    df = create_literal_df(spark, vectors, VECTORS_SCHEMA)
    actual = top_k_products(df.filter("vec_id % 25 = 1"), df, k=5, tile_rows=60)
    assert not any(
        join in plan_of(actual) for join in ("CartesianProduct", "NestedLoopJoin")
    )
    assert_same_rows(actual, brute_force_top_k(vectors[1::25], vectors, 5))


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(3, 0.0), (24, 1.5)], ids=["by coordinates", "by length"]
)
def test_pruning_skips_most_inner_products_without_changing_results(dimensions, spread):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(20_000, dimensions))
    matrix *= (
        1000
        * rng.lognormal(0, spread, (len(matrix), 1))
        / np.linalg.norm(matrix, axis=1)[:, None]
    )
    matrix, ids = matrix.astype(np.int64), np.arange(len(matrix))
    buckets = LengthBuckets(ids, matrix)
    queries = matrix[:300]
    _, top_ids, _ = buckets.search(queries, np.full(len(queries), -(2**63)), 3, None)
    assert np.array_equal(
        top_ids, np.argsort(-queries @ matrix.T, axis=1, kind="stable")[:, :3].ravel()
    )
    assert buckets.verified < 0.15 * len(queries) * len(matrix)


def test_handles_nulls_duplicate_ids_negative_scores_and_overflow(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-1, -2, 5]),
        (3, []),
        (4, [2**62, 2**62]),
        (5, [-3]),
    ]
    valid_rows += [(6, [2**27 + 1, 1]), (7, [2**27 + 3])]
    invalid_rows = [(None, [9, 9]), (8, None), (9, [1, None]), (1, [1, 2]), (1, [0, 7])]
    df = with_conflicting_columns(
        create_literal_df(spark, valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    assert_same_rows(
        top_k_products(df, df, k=10), brute_force_top_k(valid_rows, valid_rows, 10)
    )


def test_handles_empty_input_and_optional_self_match(spark):
    df = create_literal_df(spark, [(1, [2])], VECTORS_SCHEMA)
    assert (
        rows_of(top_k_products(df, df.limit(0), k=1))
        == rows_of(top_k_products(df.limit(0), df, k=1))
        == []
    )
    assert rows_of(top_k_products(df, df, k=1, exclude_self=False)) == [(1, 1, 1, 4)]
