"""Test forward-backward against brute-force enumeration, and language ID accuracy on held-out texts."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from claimstrata.llm import language_id, queries
from claimstrata.llm.crf import forward_backward
from claimstrata.llm.language_id import LanguageIdentifier
from claimstrata.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    prose,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import rows_of

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(1)
    rows = [(lang, prose(rng, 80, lang)) for lang in [*SYLLABLES] * 8 + ["ka"] * 300]
    rows += [(None, prose(rng, 80)), ("ka", None), ("digits", "1 2 3")]
    return LanguageIdentifier.fit(
        with_conflicting_columns(create_literal_df(spark, rows * 2, LABELLED_SCHEMA)),
        rows_per_language=20,
    )


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [2, 0, 5, 1, 5, 3]
    scores = rng.normal(0, 2, (sum(lengths), 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    offset = 0
    for length in filter(None, lengths):
        positions, paths = np.arange(offset, offset + length), list(
            product(range(3), repeat=length)
        )
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
        offset += length
    actual = forward_backward(scores, np.array(lengths), transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_code_switched_text_is_split_into_language_spans(spark, identifier):
    rng = random.Random(2)
    text = f" {prose(rng, 20, 'él')} 42 {prose(rng, 50, 'vo').upper()}.\n{prose(rng, 30, 'ka')}"
    (prediction,) = identifier.identify(create_documents_df(spark, [text])).collect()
    assert identifier.languages == ["ka", "vo", "él"]
    assert (prediction.lang_pred, prediction.score) == (
        "vo",
        pytest.approx(0.5, abs=0.02),
    )
    assert [tuple(span) for span in prediction.spans] == [
        ("él", 0, 19),
        ("vo", 21, 70),
        ("ka", 71, 100),
    ]


def test_long_text_is_not_truncated(spark, identifier):
    rng = random.Random(3)
    docs = create_documents_df(
        spark, [f"{prose(rng, 20_000, 'ka')} {prose(rng, 30_000, 'él')}"]
    )
    assert rows_of(identifier.identify(docs).select("lang_pred", "score")) == [
        ("él", pytest.approx(0.6, abs=0.01))
    ]


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = (
        identifier.identify(
            with_conflicting_columns(
                create_documents_df(spark, EDGE_CASE_TEXTS).coalesce(1)
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score, row.spans) for row in predictions[:4]] == [
        ("und", 0.0, [])
    ] * 4
    assert all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in predictions[4:]
    )
    assert identifier.identify(create_documents_df(spark, [])).collect() == []


def test_language_filter_returns_matching_rows_unchanged(spark, identifier):
    rng = random.Random(4)
    texts = [prose(rng, 30, lang) for lang in SYLLABLES]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*texts, " ".join(texts), None, "7"])
    )
    assert rows_of(identifier.keep(docs)) == rows_of(docs.filter("doc_id < 3"))
    assert rows_of(identifier.keep(docs, ["vo"])) == rows_of(docs.filter("doc_id = 1"))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("ka", "ka")], ("ka", 1.0))]
)
def test_fit_handles_zero_or_one_language(spark, rows, expected):
    identifier = LanguageIdentifier.fit(create_literal_df(spark, rows, LABELLED_SCHEMA))
    assert rows_of(
        identifier.identify(create_documents_df(spark, ["some words"])).select(
            "lang_pred", "score"
        )
    ) == [expected]


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        LanguageIdentifier.fit(
            create_literal_df(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA)
        )


def test_accuracy_on_held_out_documents(spark, medium_book):
    docs = queries.read_table(spark, medium_book, "documents")
    held_out = (
        queries.document_languages(spark, medium_book)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out.agg(avg((col("lang_pred") == col("lang")).cast("int"))).first()[0]
        > 0.99
    )


def test_save_and_load_preserve_predictions_of_fitted_and_empty_models(
    spark, identifier, tmp_path
):
    rng = random.Random(5)
    docs = create_documents_df(
        spark,
        [f"{prose(rng, 9, lang)} {prose(rng, 4)}" for lang in SYLLABLES]
        + EDGE_CASE_TEXTS,
    )
    for name, model in {
        "fitted": identifier,
        "blank": LanguageIdentifier([], None),
    }.items():
        model.save(spark, str(tmp_path / name))
        loaded = LanguageIdentifier.load(spark, str(tmp_path / name))
        assert rows_of(loaded.identify(docs)) == rows_of(model.identify(docs))


def test_tagging_batch_size_is_at_most_one_megabyte(spark, identifier, monkeypatch):
    batch_limits = []
    original_per_text = language_id.per_text
    monkeypatch.setattr(
        language_id,
        "per_text",
        lambda *args: batch_limits.append(args[-1]) or original_per_text(*args),
    )
    docs = create_literal_df(
        spark, [("ka", prose(random.Random(3), 400, "ka"))] * 1000, LABELLED_SCHEMA
    ).coalesce(1)
    assert rows_of(identifier.identify(docs).groupBy("lang_pred").count()) == [
        ("ka", 1000)
    ]
    assert max(batch_limits) <= 2**20
