"""Test the sharded backoff automaton against a recursive, counter-based reference model."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimstrata.llm import queries
from claimstrata.llm.backoff_automaton import Smoothing
from claimstrata.llm.language_model import NgramModel
from claimstrata.operators.frames import create_literal_df
from claimstrata.session import session_options
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of

END_TOKEN = None


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.vocabulary = len(unigram_counts)

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN)
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + self.vocabulary + 1)
        context_count = self.counts[ngram[:-1]]
        pseudocount = Smoothing().strength * max(context_count, 1) ** Smoothing().growth
        return (self.counts[ngram] + pseudocount * self.probability(ngram[1:])) / (
            context_count + pseudocount
        )

    def row(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        base_score = sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            base_score,
            score,
        )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks_and_lanes(spark, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.randrange(60)) for _ in range(80)),
        "KA ka\x0bka " * 300,
    ] * 2
    texts = [
        *train_texts[::3],
        *(prose(rng, 30, lang) for lang in ("ka", "vo") * 9),
        prose(rng, 30_000),
        "",
        "",
    ]
    reference = ReferenceModel(train_texts, order)
    model = NgramModel.fit(create_documents_df(spark, train_texts), order)
    assert (model.tokens, model.vocabulary) == (reference.tokens, reference.vocabulary)
    actual = model.score(
        create_documents_df(spark, texts).coalesce(2), block_bytes=2000
    )
    assert_same_rows(
        actual,
        [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)],
        1e-9,
    )


def test_scores_match_reference_with_multiple_batches_and_empty_shards(spark):
    rng = random.Random(3)
    train_texts = ["ka ki", "ka"]
    texts = [f"ka ki {prose(rng, 20)}" for _ in range(60)]
    reference = ReferenceModel(train_texts, 2)
    model = NgramModel.fit(create_documents_df(spark, train_texts))
    assert model.counts.count() < model.shards
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = model.score(create_documents_df(spark, texts), block_bytes=100)
        assert_same_rows(
            actual,
            [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)],
            1e-9,
        )


def test_reference_probabilities_sum_to_one_for_each_context():
    reference = ReferenceModel(["a b a c", "b a", "", "c c c"], order=3)
    for context in [
        (),
        (END_TOKEN,),
        (b"a",),
        (END_TOKEN, b"b"),
        (b"b", b"a"),
        (b"new", b"c"),
        (b"a", b"new"),
    ]:
        probabilities = [
            reference.probability((*context, word))
            for word in (b"a", b"b", b"c", END_TOKEN, b"unknown")
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_loaded_model_scores_rows_with_null_and_duplicate_ids(spark, tmp_path):
    records = [("x", "a b"), ("x", "a b"), (None, "b"), ("y", None)]
    docs = with_conflicting_columns(
        create_literal_df(spark, records, "doc_id string, text string")
    )
    reference = ReferenceModel([text for _, text in records], 2)
    NgramModel.fit(docs).save(str(tmp_path / "model"))
    actual = NgramModel.load(spark, str(tmp_path / "model")).score(docs)
    assert_same_rows(
        actual, [(doc_id, *reference.row(text)) for doc_id, text in records], 1e-9
    )


def test_empty_model_scores_zero_and_invalid_order_is_rejected(spark):
    model = NgramModel.fit(create_documents_df(spark, []))
    assert rows_of(model.score(create_documents_df(spark, ["a b"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert rows_of(model.score(create_documents_df(spark, []))) == []
    with pytest.raises(ValueError, match="order"):
        NgramModel.fit(create_documents_df(spark, []), order=8)


def test_bigrams_predict_held_out_documents_better_than_unigrams(spark, medium_book):
    held_out = queries.language_model_scores(spark, medium_book).filter("held_out")
    gain_per_token = held_out.agg(
        F.sum(col("score") - col("base_score")) / F.sum("n_tokens")
    ).first()[0]
    assert gain_per_token > 0.3
