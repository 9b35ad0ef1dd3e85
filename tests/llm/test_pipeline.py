"""Test the pipeline end to end on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import json
import random

import pytest

import corpus_pipeline
from claimstrata.llm.queries import read_table
from claimstrata.sources.scratch import ScratchDir
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    replace_random_words,
    junk,
    prose,
    with_conflicting_columns,
    write_tables,
)
from tests.support import rows_of

LABELS = "doc_id long, quality int"
ITEMS = "item_id long, text string"
CLEAN, JUNK = range(90), range(100, 140)

# The exact set of document IDs that each filtering stage must drop.
EXPECTED_DROPS_BY_STAGE = {
    "language_id": {200, 201, 202},
    "quality": {*JUNK},
    "near_duplicates": {203, 204},
    "decontamination": {205},
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    rng, languages = random.Random(1), list(SYLLABLES)
    docs = [
        (
            doc_id,
            generate_text(rng, rng.randint(80, 300), languages[doc_id % 3]),
            languages[doc_id % 3],
            "web",
        )
        for generate_text, doc_ids in ((prose, CLEAN), (junk, JUNK))
        for doc_id in doc_ids
    ]
    question = prose(rng, 14)
    texts = [
        None,
        "",
        "1 2 3",
        docs[0][1],
        replace_random_words(rng, docs[3][1], 1),
        f"{prose(rng, 150)} {question}",
    ]
    docs += [(doc_id, text, "ka", "web") for doc_id, text in enumerate(texts, 200)]
    docs += [
        docs[5],
        (None, prose(rng, 150), None, None),
        (300, prose(rng, 150), None, "books"),
    ]
    labels = [(doc_id, 1) for doc_id in CLEAN[:70]] + [
        (doc_id, 0) for doc_id in JUNK[:32]
    ]
    tables = {
        "documents": (DOCUMENTS_SCHEMA, docs),
        "labels": (LABELS, labels),
        "benchmark": (ITEMS, [(1, question)]),
    }
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, corpus):
    docs = with_conflicting_columns(read_table(spark, corpus, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered = ScratchDir(spark).keep(stage(spark, docs, corpus))
        assert filtered.dtypes == docs.dtypes
        assert {
            row[0] for row in set(rows_of(docs)) - set(rows_of(filtered))
        } == EXPECTED_DROPS_BY_STAGE[name]
        docs = filtered
    assert docs.count() == len(CLEAN) + 2


def test_run_returns_mixture_of_retained_documents(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus).orderBy("position").collect()
    assert [row.position for row in mixed] == list(range(len(CLEAN) + 2))
    assert {row.doc_id for row in mixed} < {*CLEAN, None, 300}
    assert sum(row.source == "web" for row in mixed) == pytest.approx(
        len(mixed) * 90**0.5 / (90**0.5 + 2), abs=4
    )


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=(DOCUMENTS_SCHEMA, []),
        labels=(LABELS, []),
        benchmark=(ITEMS, []),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_run_into_resumes_after_last_completed_stage(
    spark, corpus, tmp_path, monkeypatch
):
    def make_filter_stage(limit: int):
        return lambda spark, docs, sf_dir: docs.filter(f"doc_id < {limit}")

    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage(5)), ("second", failing_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_into(spark, corpus, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage(9))],
    )
    output_rows = corpus_pipeline.run_into(spark, corpus, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in output_rows) == list(range(5))
    stages = json.loads((tmp_path / "report.json").read_text())["stages"].values()
    expected_sizes = (5, sum(len(row.text.encode()) for row in output_rows))
    assert [(stage["documents"], stage["text_bytes"]) for stage in stages] == [
        expected_sizes,
        expected_sizes,
    ]
    with pytest.raises(ValueError, match="take a new folder"):
        corpus_pipeline.run_into(spark, f"{corpus}/other", str(tmp_path))
