"""b-bit MinHash signatures of word shingles (Li and König, WWW 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, lit, shiftrightunsigned
from xxhash import xxh3_128_digest

from claimstrata.llm.hashing import (
    combine_hashes,
    sorted_distinct,
    window_hashes,
    word_hashes,
)
from claimstrata.llm.tasks import Columns, to_list_array, matrix_rows

SKETCH_FIELDS = (
    "n_shingles long, digest binary, signature array<long>, bands array<long>"
)

# A pair goes on to exact verification unless its estimate is this many standard deviations below the threshold.
_MARGIN = 5
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """MinHash settings and operations for comparing texts.

    With the defaults, LSH banding and the similarity estimate together miss about 2 in a million pairs exactly at
    the threshold, and far fewer above it. A lower threshold needs fewer `band_rows`.

    Attributes:
        percent: Minimum Jaccard similarity for linking two shingle sets, as a percentage.
        shingle_words: Number of words per shingle.
        hashes: Number of hash functions, each of which produces one minimum.
        bits: Number of low bits of each minimum stored in the signature.
        band_rows: Number of full-width minima per band. Two texts are candidates if they match on an entire band.
    """

    percent: int = 75
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "A signature keeps 1, 2, 4 or 8 bits of each minimum and must fill whole 64-bit words."
            )
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and 0 < self.band_rows <= self.hashes
        ):
            raise ValueError(f"These settings link nothing or everything: {self}")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct shingle hashes. A text shorter than a shingle yields one, or none if it is blank."""
        words = word_hashes(text.lower())
        return sorted_distinct(
            window_hashes(words, max(min(self.shingle_words, len(words)), 1))
        )

    def shingle_lists(self, texts: pa.Array) -> Columns:
        """Return the full shingle set of each text."""
        sets = [self.shingles(text) for text in texts.to_pylist()]
        return [
            to_list_array(
                np.concatenate(sets).view(np.int64),
                [len(shingles) for shingles in sets],
            )
        ]

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute `SKETCH_FIELDS` for each text. Equal shingle sets share a digest, which is null for the empty set."""
        salts = combine_hashes(
            np.full(self.hashes, self.seed + 1, np.uint64),
            np.arange(self.hashes, dtype=np.uint64),
        )
        multipliers = salts.astype(np.uint32) | np.uint32(1)
        minima = np.full((len(texts), self.hashes), 2**32 - 1, np.uint32)
        sizes, digests = [], []
        for text_minima, text in zip(minima, texts.to_pylist()):
            shingles = self.shingles(text)
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles) if len(shingles) else None)
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                        np.uint32
                    )
                    * multipliers
                )
                np.minimum(text_minima, permuted.min(axis=0), out=text_minima)
        # Rehash the minima because the low bits of a product depend on only a few bits of the shingle.
        rehashed = combine_hashes(salts, minima.astype(np.uint64))
        return (
            sizes,
            digests,
            matrix_rows(self._packed(rehashed)),
            matrix_rows(self._band_keys(rehashed)),
        )

    def differing_minima(self, left: Column, right: Column) -> Column:
        """Count the minima that differ between two packed signatures, using XOR and popcount."""
        counts = []
        for word in range(self.hashes * self.bits // 64):
            diff = left[word].bitwiseXOR(right[word])
            shifted = [shiftrightunsigned(diff, bit) for bit in range(self.bits)]
            any_bit = reduce(lambda acc, x: acc.bitwiseOR(x), shifted)
            counts.append(
                bit_count(any_bit.bitwiseAND(lit(self._lowest_bits).cast("long")))
            )
        return reduce(add, counts)

    def differing_minima_of_all(
        self, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Count the differing minima for every pair of rows from two signature matrices."""
        mismatches = np.zeros((len(left), len(right)), np.int32)
        for left_words, right_words in zip(left.T, right.T):
            diff = left_words[:, None] ^ right_words
            any_bit = reduce(or_, [diff >> bit for bit in range(1, self.bits)], diff)
            mismatches += np.bitwise_count(
                (any_bit & self._lowest_bits).view(np.uint64)
            )
        return mismatches

    def estimate(self, mismatches: Column | np.ndarray) -> Column | np.ndarray:
        """Estimate Jaccard similarity, correcting for random collisions in the low bits of the minima."""
        collision_prob = 2.0**-self.bits
        return (1 - mismatches / self.hashes - collision_prob) / (1 - collision_prob)

    def may_link(
        self,
        mismatches: Column | np.ndarray,
        size: Column | np.ndarray,
        other_size: Column | np.ndarray,
    ) -> Column | np.ndarray:
        """Check whether two sets could plausibly meet the threshold, given their sizes and estimated similarity."""
        collision_prob = 2.0**-self.bits
        threshold = self.percent / 100
        match_prob = collision_prob + (1 - collision_prob) * threshold
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        has_similar_size = (100 * size >= self.percent * other_size) & (
            100 * other_size >= self.percent * size
        )
        return has_similar_size & (
            self.estimate(mismatches) >= threshold - _MARGIN * stddev
        )

    def links(
        self, intersection_size: Column | np.ndarray, size_sum: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check the Jaccard threshold using integer arithmetic. The union size is `size_sum - intersection_size`."""
        return (100 + self.percent) * intersection_size >= self.percent * size_sum

    @property
    def _lowest_bits(self) -> int:
        """A signed 64-bit mask that selects the lowest bit of each packed minimum."""
        return (
            -1 if self.bits == 1 else sum(1 << bit for bit in range(0, 64, self.bits))
        )

    def _packed(self, minima: np.ndarray) -> np.ndarray:
        low_bits = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(minima), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        ).view(np.int64)

    def _band_keys(self, minima: np.ndarray) -> np.ndarray:
        banded_hashes = self.hashes - self.hashes % self.band_rows
        return (
            minima[:, :banded_hashes]
            .reshape(len(minima), -1, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
