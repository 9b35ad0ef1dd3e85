"""Test word vectors against hand-computed values, and classifier accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from claimstrata.llm import queries
from claimstrata.llm.network import Network, best_temperature
from claimstrata.llm.quality import QualityClassifier
from claimstrata.llm.random_indexing import RandomIndexing
from claimstrata.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import rows_of

LABELS_SCHEMA = "doc_id long, quality int"


def generate_examples(seed: int, count: int) -> list[str]:
    """Generate `count` texts in which every third text is junk and the rest are prose."""
    rng = random.Random(seed)
    return [
        (prose if index % 3 else junk)(rng, rng.randint(30, 300))
        for index in range(count)
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] * 2 + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, generate_examples(1, 150) + EDGE_CASE_TEXTS)
    )
    return QualityClassifier.fit(
        docs.union(docs),
        with_conflicting_columns(create_literal_df(spark, labels, LABELS_SCHEMA)),
        sample_rows=120,
    )


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    docs = create_documents_df(
        spark, ["the cat sat", "the dog sat", "one stone fell"] * 5
    )
    vectors = RandomIndexing().fit(docs.repartition(4))
    assert np.array_equal(vectors.table, RandomIndexing().fit(docs.coalesce(1)).table)
    context_vectors = vectors.table - RandomIndexing().fit(docs.limit(0)).table
    cat, dog, stone, the, sat = context_vectors[
        vectors.indexing.rows_of(b"cat dog stone the sat")[1]
    ]
    assert (
        cat @ dog == pytest.approx(1, abs=1e-5)
        and the @ sat == pytest.approx(1, abs=1e-5)
        and cat @ stone < 0.6
    )
    assert not vectors.pool(pa.array([b" "])).any()


def test_network_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(int)
    network = Network.fit(inputs[:1000], labels[:1000])
    assert np.mean((network.probabilities(inputs[1000:]) > 0.5) == labels[1000:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_filter_drops_junk_and_keeps_prose_on_unseen_data(spark, classifier):
    docs = with_conflicting_columns(
        create_documents_df(spark, generate_examples(2, 90))
    )
    filtered = classifier.keep_good(docs)
    assert filtered.columns == docs.columns
    assert sorted(rows_of(filtered.select("doc_id"))) == [
        (doc_id,) for doc_id in range(90) if doc_id % 3
    ]


def test_edge_case_and_long_texts_get_valid_probabilities(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, junk(random.Random(3), 300_000)]
    scored = classifier.score(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    scores = [score for _, score in rows_of(scored.select("doc_id", "score"))]
    assert all(0 <= score <= 1 for score in scores) and scores[-1] < 0.3
    assert scores[1:3] == pytest.approx([scores[0]] * 2)
    assert classifier.score(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (0, 1), (1, 0)], 0.25)],
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = create_documents_df(spark, ["a b", "c", None])
    scored = QualityClassifier.fit(
        docs, create_literal_df(spark, labels, LABELS_SCHEMA)
    ).score(docs)
    assert (
        rows_of(scored.select("score", "predicted"))
        == [(pytest.approx(score), int(score >= 0.3))] * 3
    )


def test_per_class_recall_on_held_out_documents(spark, medium_book):
    labels = queries.read_table(spark, medium_book, "labels")
    held_out = (
        queries.quality_scores(spark, medium_book)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    recalls = held_out.groupBy("quality").agg(
        avg((col("predicted") == col("quality")).cast("int"))
    )
    assert [recall > 0.9 for _, recall in rows_of(recalls)] == [True, True]


def test_save_and_load_preserve_scores_and_reject_overwrite(
    spark, classifier, tmp_path
):
    docs = create_documents_df(spark, generate_examples(5, 12) + EDGE_CASE_TEXTS)
    path = str(tmp_path / "models" / "quality.npz")
    classifier.save(spark, path)
    assert rows_of(QualityClassifier.load(spark, path).score(docs)) == rows_of(
        classifier.score(docs)
    )
    with pytest.raises(FileExistsError):
        classifier.save(spark, path)
