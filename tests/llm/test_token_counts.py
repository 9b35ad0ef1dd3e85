"""Test token counts against the tokenizer libraries, and check that the cache avoids re-tokenizing texts."""

from __future__ import annotations

import random
import tracemalloc

import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimstrata.llm import queries
from claimstrata.llm.token_counts import TokenCache, TokenCounter, tokenizer_path
from claimstrata.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_of

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    *" " * 6,
    *"\n\t\r  ᠎\x1c\x85aZé9.'_",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "\U0001f600",
    "é",
]


def make_reference_counter(name: str):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize(
    "name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_full_text(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3000)
    ] + [prose(rng, 60_000)]
    assert list(map(TokenCounter(tokenizer_path(name)).count, texts)) == list(
        map(make_reference_counter(name), texts)
    )


def test_texts_without_spaces_are_counted_correctly_and_not_retained_in_memory():
    rng = random.Random(2)
    counter = TokenCounter(tokenizer_path(BYTE_LEVEL_TOKENIZER))
    lines = [
        "".join(rng.choices("山川日月火水木金土", k=200))
        + rng.choice(["。", "。\r", ""])
        for _ in range(1500)
    ]
    texts = [*lines[:300], "\n".join(lines)]
    counter.count("load the tokenizer")
    tracemalloc.start()
    counts = list(map(counter.count, texts))
    retained_bytes, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts == list(map(make_reference_counter(BYTE_LEVEL_TOKENIZER), texts))
    assert retained_bytes < len(texts[-1])


@pytest.mark.parametrize("broadcast", [True, False])
def test_each_distinct_text_is_tokenized_once_across_batches(
    spark, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_fits")
    count_tokens = make_reference_counter(BYTE_LEVEL_TOKENIZER)
    cache = TokenCache(spark, str(tmp_path), tokenizer_path(BYTE_LEVEL_TOKENIZER))
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "no id"), (7, "sent twice")] * 2,
        *enumerate(["hot"] * 30, 8),
    ]
    for batch in (records, records, [*records, (99, "a new text")]):
        docs = with_conflicting_columns(
            create_literal_df(spark, batch, "doc_id long, text string")
        )
        assert_same_rows(
            cache.count(docs),
            [
                (doc_id, len((text or "").encode()), count_tokens(text))
                for doc_id, text in batch
            ],
        )
        assert cache.entries().count() == len({text or "" for _, text in batch})


def test_cache_entries_are_scoped_to_tokenizer(spark, tmp_path):
    docs = create_documents_df(spark, ["Hello,   World"])
    other_tokenizer = "word_bpe_49k.json"
    partition_dir = (
        tmp_path
        / f"tokenizer={TokenCounter(tokenizer_path(BYTE_LEVEL_TOKENIZER)).version}"
    )
    entry = docs.selectExpr("unhex(sha2(text, 256)) AS digest", "999L AS n_tokens")
    entry.union(entry).write.parquet(str(partition_dir))
    caches = [
        TokenCache(spark, str(tmp_path), tokenizer_path(name))
        for name in (BYTE_LEVEL_TOKENIZER, other_tokenizer)
    ]
    counts = [rows_of(cache.count(docs)) for cache in caches]
    assert counts == [
        [(0, 14, 999)],
        [(0, 14, make_reference_counter(other_tokenizer)("Hello,   World"))],
    ]


def test_handles_empty_input_and_rejects_unsupported_tokenizer_format(spark, tmp_path):
    assert (
        rows_of(
            TokenCache(
                spark, str(tmp_path), tokenizer_path(BYTE_LEVEL_TOKENIZER)
            ).count(create_documents_df(spark, []))
        )
        == []
    )
    with pytest.raises(ValueError, match="must end in"):
        TokenCounter("vocabulary.txt")


def test_tokens_are_counted_without_truncation(spark, small_book):
    count_tokens = make_reference_counter(BYTE_LEVEL_TOKENIZER)
    docs = rows_of(queries.read_table(spark, small_book, "documents"))
    expected = [
        (doc_id, len(text.encode()), count_tokens(text), count_tokens(text) > 512)
        for doc_id, text, *_ in docs
    ]
    assert_same_rows(queries.token_counts(spark, small_book), expected)
