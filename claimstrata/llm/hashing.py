"""64-bit hashing of words and word n-grams."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh3_64_intdigest

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 2**20
_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % _CHUNK_BYTES, re.DOTALL)


def word_hashes(text: bytes) -> np.ndarray:
    """Split on ASCII whitespace and hash each word. Long texts are processed in chunks."""
    chunks = (
        [text]
        if len(text) <= _CHUNK_BYTES
        else (match[0] for match in _CHUNK_PATTERN.finditer(text))
    )
    return np.concatenate(
        [
            np.fromiter(map(xxh3_64_intdigest, chunk.split()), np.uint64)
            for chunk in chunks
        ]
    )


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next element's hash to get the hash of the extended sequence."""
    mixed = prefix_hashes * _GOLDEN_GAMMA + next_hashes
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_FACTOR
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` elements."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows = combine_hashes(windows, hashes[offset : offset + len(windows)])
    return windows


def sorted_distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct hashes in ascending order. `return_counts` makes NumPy sort, which is much faster here."""
    return np.unique(hashes, return_counts=True)[0]
