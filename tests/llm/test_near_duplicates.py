"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from claimstrata.llm import near_duplicates
from claimstrata.llm.minhash import MinHash
from claimstrata.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from claimstrata.llm.tasks import as_matrix
from claimstrata.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_groups(texts: list[str | None]) -> list[tuple]:
    shingle_sets, group_ids = [shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [low if root == high else root for root in group_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(group_ids)
    ]


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{index}" for index in range(start, stop))


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    long_text = prose(rng, 200_000)
    edit_chain = [prose(rng, 150)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 3))
    boundary_texts = [
        numbered_words(*bounds)
        for bounds in ((0, 104), (0, 79), (200, 304), (200, 278))
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *boundary_texts,
        "A b",
        "a\tB ",
        "a b c",
    ]
    texts += [long_text, replace_random_words(rng, long_text, 9)]
    rng.shuffle(texts)
    assert_same_rows(
        duplicate_groups(create_documents_df(spark, texts)), brute_force_groups(texts)
    )


def test_finds_all_duplicates_in_skewed_buckets_with_false_positives(
    spark, nothing_fits, monkeypatch
):
    """A long shared passage causes LSH bucket collisions, but only texts that also share an ending are linked."""
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    monkeypatch.setattr(
        near_duplicates._DuplicateLinker,
        "_pairs_with_leaders",
        with_every_third_leader_pair(),
    )
    rng = random.Random(4)
    passage = prose(rng, 100)
    endings = [prose(rng, 16, "vo") for _ in range(20)]
    texts = [f"{passage} {ending} {prose(rng, 6, 'él')}" for ending in endings * 2]
    texts += [f"{passage} {endings[0]} {index}" for index in range(40)] + [
        f"{passage} {prose(rng, 40)}"
    ] * 30
    rng.shuffle(texts)
    expected = brute_force_groups(texts)
    assert sum(is_representative for *_, is_representative in expected) == 21
    assert_same_rows(duplicate_groups(create_documents_df(spark, texts)), expected)


def test_texts_sharing_only_a_passage_are_pruned_before_tiled_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 2)
    original_suspects = near_duplicates._DuplicateLinker._suspects
    tiled_row_counts = []
    monkeypatch.setattr(
        near_duplicates._DuplicateLinker,
        "_suspects",
        lambda linker, df: tiled_row_counts.append(df.count())
        or original_suspects(linker, df),
    )
    texts = [
        f"{numbered_words(0, 110)} {numbered_words(100 * index, 100 * index + 40)}"
        for index in range(2, 202)
    ]
    texts += [f"{text} and more" for text in texts[:4]]
    assert_same_rows(
        duplicate_groups(create_documents_df(spark, texts)), brute_force_groups(texts)
    )
    assert tiled_row_counts[0] < len(texts)


def with_every_third_leader_pair():
    """Wrap `_pairs_with_leaders` to keep every third node, so the tiled comparison must find most links."""
    original_pairs_with_leaders = near_duplicates._DuplicateLinker._pairs_with_leaders
    return lambda linker, members: original_pairs_with_leaders(linker, members).filter(
        "node % 3 = 0"
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_are_unbiased_and_match_between_spark_and_numpy(spark, bits):
    minhash = MinHash(bits=bits)
    texts = [
        numbered_words(1000 * pair_id + offset, 1000 * pair_id + offset + 154)
        for pair_id in range(100)
        for offset in (0, 50)
    ]
    signatures = as_matrix(minhash.sketch(pa.array(texts, pa.binary()))[2])
    mismatch_counts = minhash.differing_minima_of_all(signatures[::2], signatures[1::2])
    assert signatures.shape[1] * 64 == minhash.hashes * bits
    assert minhash.estimate(np.diag(mismatch_counts)).mean() == pytest.approx(
        0.5, abs=0.02
    )
    assert minhash.estimate(np.diag(mismatch_counts, 1)).mean() == pytest.approx(
        0, abs=0.02
    )
    pair_df = create_literal_df(
        spark, [signatures[:2].tolist()], "one array<long>, other array<long>"
    )
    assert rows_of(
        pair_df.select(minhash.differing_minima(col("one"), col("other")))
    ) == [(mismatch_counts[0, 0],)]


def test_pairs_at_threshold_share_a_band_and_pass_similarity_prefilter():
    minhash, pair_ids = MinHash(), range(2000)
    texts = [
        numbered_words(100 * pair_id, 100 * pair_id + 4 + size * (pair_id % 9 + 1))
        for pair_id in pair_ids
        for size in (3, 4)
    ]
    sizes, _, signatures, bands = minhash.sketch(pa.array(texts, pa.binary()))
    sizes = np.array(sizes)
    signatures = as_matrix(signatures)
    bands = as_matrix(bands)
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    mismatch_counts = np.diag(
        minhash.differing_minima_of_all(signatures[::2], signatures[1::2])
    )
    assert minhash.may_link(mismatch_counts, sizes[::2], sizes[1::2]).all()


def test_deduplication_keeps_one_row_per_group_and_preserves_nulls_and_columns(spark):
    text = numbered_words(0, 90)
    records = [
        ("b", text),
        ("b", text),
        ("c", f"{text} end"),
        (None, text),
        (None, text),
        ("d", None),
        ("e", None),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, records, "doc_id string, text string")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), [records[0], *records[3:]])


def test_handles_empty_input_and_rejects_invalid_minhash_config(spark):
    assert rows_of(duplicate_groups(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="whole 64-bit words"):
        MinHash(hashes=100)
