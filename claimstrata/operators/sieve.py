"""A Bloom filter stored as a small DataFrame, for prefiltering rows by a key set that is too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    expr,
    shiftrightunsigned,
    when,
    xxhash64,
)

_WORDS_PER_BLOCK = 16
_BITS_PER_KEY = 4

BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


def build_bloom_filter(keys: DataFrame, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter with at most `num_blocks` rows. Each key sets a few bits in one 64-bit word."""
    words = [
        bit_or(when(_word_index() == index, col("_bits")).otherwise(0))
        for index in range(_WORDS_PER_BLOCK)
    ]
    return (
        _with_bloom_position(keys, keys.columns, num_blocks)
        .repartition("_block")
        .withColumn("_bits", _bit_mask())
        .groupBy("_block")
        .agg(array(*words).alias("_words"))
    )


def probe_bloom_filter(
    df: DataFrame,
    columns: Sequence[str],
    bloom_filter: DataFrame,
    num_blocks: int,
    flag_col: str,
) -> DataFrame:
    """Flag rows whose key may be in the filter, without a shuffle. Expect a few false positives but no false negatives.

    The columns must have the same types as the keys used to build the filter.
    """
    might_match = (
        col("_words")[_word_index()].bitwiseAND(_bit_mask()).eqNullSafe(_bit_mask())
    )
    joined = _with_bloom_position(df, columns, num_blocks).join(
        broadcast(bloom_filter), "_block", "left"
    )
    return joined.withColumn(flag_col, might_match).drop(
        "_block", "_key_hash", "_words"
    )


def _with_bloom_position(
    df: DataFrame, columns: Sequence[str], num_blocks: int
) -> DataFrame:
    """Add the key hash and block index. The low 24 hash bits select the mask, the next 4 the word, the rest the block."""
    block_index = shiftrightunsigned("_key_hash", 28) % num_blocks
    return df.withColumn("_key_hash", xxhash64(*columns)).withColumn(
        "_block", block_index
    )


def _word_index() -> Column:
    return (shiftrightunsigned("_key_hash", 24) % _WORDS_PER_BLOCK).cast("int")


def _bit_mask() -> Column:
    bits = [
        expr(f"shiftleft(1L, int(shiftright(_key_hash, {6 * index}) & 63))")
        for index in range(_BITS_PER_KEY)
    ]
    return reduce(lambda left, right: left.bitwiseOR(right), bits)
