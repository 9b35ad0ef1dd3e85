"""Token counting with a persistent cache, so that each distinct text is encoded only once per tokenizer."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from functools import cached_property, partial
from importlib.metadata import version
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from claimstrata.llm.frames import deduplicate_by_key, shuffle_cleanup
from claimstrata.llm.tasks import Columns, per_text
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.filesystem import Location
from claimstrata.sources.scratch import ScratchDir

# Maps each tokenizer file extension to the library that loads it.
_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}

# Byte-level BPE never merges across a space or newline that follows a non-whitespace character. U+180E is
# whitespace in older Unicode versions.
_WORD_BREAK = re.compile(r"(?=[ \n])(?<=[^\s᠎])")
_CHUNK_PATTERN = re.compile(rf".{{1,262144}}.*?(?:{_WORD_BREAK.pattern}|\Z)", re.DOTALL)

# Limits for each worker's per-word token count cache. Longer words, such as a line of Chinese, rarely repeat.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32


class TokenCounter:
    """Counts tokens exactly as the tokenizer's library does, without added special tokens, truncation or padding.

    Attributes:
        version: A digest of the tokenizer file and library version. It changes whenever token counts could change.
    """

    def __init__(self, path: str | Path) -> None:
        path = Path(path)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"A tokenizer file must end in {' or '.join(_LIBRARIES)}, unlike {path}."
            )
        self._library = _LIBRARIES[path.suffix]
        self._model = path.read_bytes()
        self.version = hashlib.sha256(
            f"{self._library} {version(self._library)}\n".encode() + self._model
        ).hexdigest()

    def count(self, text: str) -> int:
        """Return the total number of tokens in a text."""
        if self._word_counts is None:
            return self._encoded_length(text)
        lookup_word = self._word_counts.__getitem__
        return sum(
            sum(map(lookup_word, _WORD_BREAK.split(chunk[0])))
            for chunk in _CHUNK_PATTERN.finditer(text)
        )

    def _encoded_length(self, text: str) -> int:
        if self._library == "sentencepiece":
            return len(self._tokenizer.encode(text))
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    @cached_property
    def _tokenizer(self) -> Any:
        """The loaded tokenizer. Imports are lazy so that only the library for this file format must be installed."""
        if self._library == "sentencepiece":
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self._model)
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(self._model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_counts(self) -> _Memo | None:
        """The per-word token count cache for a plain byte-level tokenizer, or None for any other tokenizer.

        Counting word by word is faster and bounds memory usage for long texts.
        """
        if self._library != "tokenizers":
            return None
        config = json.loads(self._model)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain_byte_level = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not any(
                token["lstrip"] or token["rstrip"] or re.search(r"\s", token["content"])
                for token in config["added_tokens"]
            )
        )
        return _Memo(self._encoded_length) if is_plain_byte_level else None


class _Memo(dict):
    """Memoises a function for short words. The cache is cleared when it reaches its size limit."""

    def __init__(self, compute: Callable[[str], int]) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, word: str) -> int:
        if len(word) > _MAX_CACHED_WORD_LENGTH:
            return self._compute(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        return self.setdefault(word, self._compute(word))


class TokenCache:
    """Token counts keyed by the text's SHA-256, stored in one Parquet subdirectory of `folder` per tokenizer version.

    The cache is append-only, so a failed run leaves it usable. Duplicate entries are harmless.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tokenizer_file: str | Path
    ) -> None:
        counter = TokenCounter(tokenizer_file)
        self._spark = spark
        self._counter = spark.sparkContext.broadcast(counter)
        self._folder = Location(spark, folder) / f"tokenizer={counter.version}"

    def entries(self) -> DataFrame:
        """Return the cached `digest` and `n_tokens` rows for this tokenizer."""
        paths = [self._folder.path] if self._folder.exists() else []
        return self._spark.read.load(paths, "parquet", "digest binary, n_tokens long")

    def count(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, `n_bytes` and `n_tokens`. Cache misses are encoded once and added to the cache.

        Normalisation never changes a valid text's count: null becomes an empty string, and invalid UTF-8 gets
        replacement characters. Rows with null or duplicate ids are all returned. Other columns are ignored.
        """
        normalised_text = make_valid_utf8(coalesce(text_col, lit("")))
        texts = docs.select(
            col(id_col).alias("id"), normalised_text.alias("text")
        ).withColumns(
            {"digest": unhex(sha2("text", 256)), "witness": xxhash64("id", "text")}
        )
        n_bytes = octet_length("text").cast("long").alias("n_bytes")
        index = ScratchDir(self._spark).keep(
            texts.select("id", n_bytes, "digest", "witness")
        )
        self._add_misses(texts, index)
        counts = (
            self.entries().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
        )
        return lookup_join(index, counts, "digest").select(
            col("id").alias(id_col), "n_bytes", "n_tokens"
        )

    def _add_misses(self, texts: DataFrame, index: DataFrame) -> None:
        """Fill cache misses. Pick one row per uncached digest from the narrow index and fetch only those texts."""
        misses = (
            index.groupBy("digest", "witness")
            .agg(F.count("*").alias("copies"))
            .groupBy("digest")
            .agg(
                F.min("witness").alias("witness"),
                min_by("copies", "witness").alias("copies"),
            )
            .join(self.entries(), "digest", "left_anti")
        )
        counts = per_text(
            self._spark, "text", partial(_count_chunk, self._counter), "n long"
        )
        with shuffle_cleanup(self._spark), ScratchDir(self._spark) as scratch:
            misses, metrics = scratch.keep_measured(
                misses.drop("digest"), misses=F.count("*")
            )
            if metrics["misses"]:
                deduped = deduplicate_by_key(texts.drop("id"), misses, "witness")
                deduped.select("digest", counts["n"].alias("n_tokens")).write.parquet(
                    self._folder.path, mode="append"
                )


def _count_chunk(counter: Broadcast[TokenCounter], texts: pa.Array) -> Columns:
    return [[counter.value.count(text.decode()) for text in texts.to_pylist()]]


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(folder, name)
