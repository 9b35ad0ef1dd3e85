"""Language identification for documents and for spans within multilingual documents."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from claimstrata.llm.crf import Words, WordTagger
from claimstrata.llm.frames import rows_where, expand_struct
from claimstrata.llm.model_files import load_arrays, save_arrays
from claimstrata.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    to_list_array,
    per_text,
    run_starts,
)
from claimstrata.operators.frames import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FIELDS = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, last_word: long>>"


class LanguageIdentifier:
    """Word-level conditional random field (CRF) for language identification. Predictions depend only on the text."""

    def __init__(
        self, languages: list[str], tagger: Broadcast[WordTagger] | None
    ) -> None:
        self.languages, self._tagger = languages, tagger

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rows_per_language: int = 500,
        excerpt_chars: int = 1500,
        text: str = "text",
        lang: str = "lang",
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on up to `rows_per_language` distinct texts per language, using up to `excerpt_chars` of each.

        Texts and excerpts are sampled by text hash, so the sample is independent of IDs and partitioning.
        Rows with a null label or no letters are ignored. If no rows remain, the model always predicts `und`.

        Raises:
            ValueError: There are more than `MAX_LANGUAGES` languages.
        """
        labelled_df = docs.select(
            col(lang).cast("string").alias("lang"), col(text).alias("text")
        )
        sample = _sample(labelled_df, rows_per_language, excerpt_chars, seed)
        words = Words.of(sample["excerpt"].combine_chunks())
        if not len(words.text):
            return cls([], None)
        encoded_labels = (
            sample["lang"].combine_chunks().take(words.text).dictionary_encode()
        )
        tagger = WordTagger.fit(
            words,
            encoded_labels.indices.to_numpy(),
            len(encoded_labels.dictionary),
            seed,
        )
        return cls(
            encoded_labels.dictionary.to_pylist(),
            docs.sparkSession.sparkContext.broadcast(tagger),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageIdentifier:
        """Load a model from a file written by `save`."""
        arrays = load_arrays(spark, path)
        if not arrays:
            return cls([], None)
        lexicons = [
            pa.array(words.split(), pa.string())
            for words in arrays["lexicons"].tolist()
        ]
        tagger = WordTagger(arrays["weights"], arrays["transitions"], lexicons)
        return cls(arrays["languages"].tolist(), spark.sparkContext.broadcast(tagger))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new file so that later applications can use it on unlabelled text."""
        arrays = {}
        if self._tagger is not None:
            tagger = self._tagger.value
            arrays = {
                "languages": self.languages,
                "weights": tagger.weights,
                "transitions": tagger.transitions,
                "lexicons": [
                    " ".join(lexicon.to_pylist()) for lexicon in tagger.lexicons
                ],
            }
        save_arrays(spark, path, **arrays)

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add three prediction columns without a shuffle, replacing existing columns of the same name.

        `lang_pred` is the language with the highest expected fraction of words, with ties broken alphabetically, and
        `score` is that fraction. `spans` lists the single-language spans by the zero-based indices of their first and
        last word. A text that is null or has no letters gets `und`, a score of 0 and no spans.
        """
        return expand_struct(docs, self._prediction(docs, text))

    def keep(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = 0.5,
        text: str = "text",
    ) -> DataFrame:
        """Filter to rows predicted as one of `languages` (default: all trained ones) with at least `min_score`."""
        allowed_languages = list(self.languages if languages is None else languages)

        def passes_filter(prediction: Column) -> Column:
            return prediction["lang_pred"].isin(allowed_languages) & (
                prediction["score"] >= min_score
            )

        return rows_where(docs, self._prediction(docs, text), passes_filter)

    def _prediction(self, docs: DataFrame, text: str) -> Column:
        # A chunk's arrays have one column per language. With four languages, they are about 50x the size of its text.
        chunk_bytes = CHUNK_BYTES // max(len(self.languages), 4)
        predict = partial(_predict, self.languages, self._tagger)
        return per_text(
            docs.sparkSession, make_valid_utf8(text), predict, _FIELDS, chunk_bytes
        )


def _sample(
    labelled_df: DataFrame, rows_per_language: int, excerpt_chars: int, seed: int
) -> pa.Table:
    """Sample the texts with the lowest hashes per language, returning `lang` and `excerpt` sorted by language.

    A first pass estimates the distinct count per language, so that only a small multiple of `rows_per_language`
    reaches the window function.
    """
    hashed_df = labelled_df.filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    ).withColumn("draw", shiftrightunsigned(xxhash64(lit(seed), "text"), 1))
    lang_counts = (
        hashed_df.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    cutoffs = [
        (lang, (2 * rows_per_language + 50) / count * 2.0**63)
        for lang, count in lang_counts
    ]
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = pmod("draw", max_offset + 1).cast("int") + 1
    return (
        hashed_df.join(
            broadcast(
                create_literal_df(
                    labelled_df.sparkSession, cutoffs, "lang string, cutoff double"
                )
            ),
            "lang",
        )
        .filter("draw <= cutoff")
        .select(
            "lang",
            "draw",
            make_valid_utf8(substring("text", start, excerpt_chars)).alias("excerpt"),
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(col("place") <= rows_per_language)
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )


def _predict(
    languages: list[str], tagger: Broadcast[WordTagger] | None, texts: pa.Array
) -> Columns:
    n_texts = len(texts)
    words = Words.of(texts.cast(pa.string()))
    if tagger is None or not len(words.text):
        return [UNDETERMINED] * n_texts, [0.0] * n_texts, [[]] * n_texts
    marginals = tagger.value.marginals(words, n_texts)
    word_counts = np.bincount(words.text, minlength=n_texts)
    scores = np.stack(
        [np.bincount(words.text, column, n_texts) for column in marginals.T]
    ) / np.maximum(word_counts, 1)
    lang_codes = pa.array([*languages, UNDETERMINED])

    labels = marginals.argmax(axis=1)
    starts = run_starts(words.text * len(languages) + labels)
    ends = np.append(starts[1:], len(labels)) - 1
    spans = pa.StructArray.from_arrays(
        [lang_codes.take(labels[starts]), words.place[starts], words.place[ends]],
        ["lang", "first_word", "last_word"],
    )
    return (
        lang_codes.take(
            np.where(word_counts > 0, scores.argmax(axis=0), len(languages))
        ),
        np.minimum(scores.max(axis=0), 1.0),
        to_list_array(spans, np.bincount(words.text[starts], minlength=n_texts)),
    )
