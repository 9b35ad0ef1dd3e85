"""Random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000) and document-level pooling.

Every word has a fixed, sparse index vector with a few +1/-1 entries. Its context vector is the sum of its
neighbours' index vectors over the whole corpus. Words are hashed into a fixed number of buckets, so the embedding
table's size is known up front. Word shapes (character classes) are embedded too, to represent rare or unseen words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimstrata.llm.hashing import (
    combine_hashes,
    sorted_distinct,
    window_hashes,
    word_hashes,
)
from claimstrata.llm.tasks import (
    Columns,
    as_matrix,
    reduce_groups,
    map_partitions,
    matrix_rows,
    rebatch,
    utf8,
)

# A word's shape is a bitmask of the character classes it contains.
_CHAR_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"-()",
    b"!?",
)
_OTHER_CHAR_CLASS = 1 << len(_CHAR_CLASSES)
_SHAPES = 2 * _OTHER_CHAR_CLASS
_CHAR_CLASS_BY_BYTE = bytes(
    next(
        (1 << bit for bit, chars in enumerate(_CHAR_CLASSES) if byte in chars),
        0 if bytes([byte]).isspace() else _OTHER_CHAR_CLASS,
    )
    for byte in range(256)
)

_SPREAD_MEASURES = 6
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class RandomIndexing:
    """A random-indexing estimator with a configurable embedding table size and context window.

    Attributes:
        word_rows: Number of hash buckets for words. Must be a multiple of 64.
        signs: Number of non-zero entries in an index vector.
        window: Number of context words on each side of a word.
    """

    word_rows: int = 2**15
    dimensions: int = 32
    signs: int = 4
    window: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.word_rows <= 0 or self.word_rows % _SHAPES:
            raise ValueError(f"word_rows must be a positive multiple of {_SHAPES}.")

    def fit(self, docs: DataFrame, text_col: str = "text") -> WordVectors:
        """Fit word vectors by summing contexts per partition, then merging the partial sums by table slice."""
        ddl = "slice int, sums array<long>"
        partial_sums = map_partitions(
            docs.select(utf8(text_col).alias("text")), self._sum_task, ddl
        )
        slices = reduce_groups(partial_sums, "slice", _sum_slice, ddl).toArrow()
        contexts = np.zeros((self.word_rows // _SHAPES + 1, _SHAPES * self.dimensions))
        if len(slices):
            contexts[slices["slice"].to_numpy()] = as_matrix(slices["sums"])
        index_vecs = np.zeros((self.word_rows + _SHAPES, self.dimensions))
        for dims, signs in zip(*self._index_vectors()):
            index_vecs[np.arange(len(index_vecs)), dims] += signs
        # Add each word's own index vector to distinguish words that occur in the same contexts.
        return WordVectors(
            self,
            (
                _normalize(contexts.reshape(index_vecs.shape)) + _normalize(index_vecs)
            ).astype(np.float32),
        )

    def rows_of(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, word row index and shape row index of each word in a text."""
        hashes = word_hashes(text)
        char_classes = np.frombuffer(
            b"\0" + text.translate(_CHAR_CLASS_BY_BYTE), np.uint8
        )
        word_starts = np.flatnonzero((char_classes[:-1] == 0) & (char_classes[1:] != 0))
        shapes = np.bitwise_or.reduceat(char_classes, word_starts).astype(np.int64)
        return (
            hashes,
            (hashes % np.uint64(self.word_rows)).astype(np.int64),
            self.word_rows + shapes,
        )

    def _index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dimensions and signs of the non-zero entries in each row's index vector."""
        n_entries = self.signs * (self.word_rows + _SHAPES)
        draws = combine_hashes(
            np.full(n_entries, self.seed + 1, np.uint64),
            np.arange(n_entries, dtype=np.uint64),
        )
        draws = (
            (draws % np.uint64(2 * self.dimensions))
            .astype(np.int64)
            .reshape(self.signs, -1)
        )
        return draws // 2, draws % 2 * 2 - 1

    def _sum_task(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index_vecs = list(zip(*self._index_vectors()))
        sums = np.zeros((self.word_rows + _SHAPES) * self.dimensions, np.int64)
        for chunk in rebatch(batches, "text", _CHUNK_BYTES):
            _, word_ids, shape_ids = zip(*map(self.rows_of, chunk["text"].to_pylist()))
            doc_indices = np.repeat(
                np.arange(len(word_ids)), [len(ids) for ids in word_ids]
            )
            word_ids, shape_ids = np.concatenate(word_ids), np.concatenate(shape_ids)
            for distance in range(1, self.window + 1):
                left = np.flatnonzero(doc_indices[distance:] == doc_indices[:-distance])
                for centres, neighbours in (
                    (left, word_ids[left + distance]),
                    (left + distance, word_ids[left]),
                ):
                    row_offsets = [
                        ids[centres] * self.dimensions for ids in (word_ids, shape_ids)
                    ]
                    for dims, signs in index_vecs:
                        neighbour_dims = dims[neighbours]
                        neighbour_signs = signs[neighbours]
                        for offsets in row_offsets:
                            np.add.at(sums, offsets + neighbour_dims, neighbour_signs)
        slices = sums.reshape(-1, _SHAPES * self.dimensions)
        nonzero_indices = np.flatnonzero(slices.any(axis=1))
        yield nonzero_indices, matrix_rows(slices[nonzero_indices])


@dataclass(frozen=True)
class WordVectors:
    """A fitted embedding table with one row per word hash bucket and per word shape."""

    indexing: RandomIndexing
    table: np.ndarray

    @property
    def width(self) -> int:
        """The number of features per document."""
        return 2 * self.indexing.dimensions + _SPREAD_MEASURES

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, mean shape vector, and length and lexical diversity statistics.

        A text with no words gets a zero vector.
        """
        pooled = np.zeros((len(texts), self.width))
        for features, text in zip(pooled, texts.to_pylist()):
            hashes, word_ids, shape_ids = self.indexing.rows_of(text)
            if n_words := len(hashes):
                unique_ids, counts = np.unique(word_ids, return_counts=True)
                word_mean = counts @ self.table[unique_ids] / n_words
                shape_sum = (
                    np.bincount(shape_ids - self.indexing.word_rows, minlength=_SHAPES)
                    @ self.table[-_SHAPES:]
                )
                text_stats = (
                    np.log(n_words),
                    np.log(len(text) / n_words),
                    np.sqrt(word_mean @ word_mean),
                    counts.max() / n_words,
                    len(unique_ids) / n_words,
                    (len(sorted_distinct(window_hashes(hashes, 2))) + 1) / n_words,
                )
                features[:] = np.concatenate(
                    [word_mean, shape_sum / n_words, text_stats]
                )
        return pooled


def _sum_slice(number: int, batches: Iterator[pa.RecordBatch]) -> Columns:
    return [number], [sum(as_matrix(batch["sums"]).sum(axis=0) for batch in batches)]


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
