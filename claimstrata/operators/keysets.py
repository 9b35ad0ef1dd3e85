"""Filter a large table by a set of changed keys, broadcasting the keys only after checking their size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
)

from claimstrata.operators.joins import find_hot_keys, salted_join, apply_by_key_skew
from claimstrata.operators.merge import has_key
from claimstrata.operators.sieve import (
    BLOCK_BYTES,
    build_bloom_filter,
    probe_bloom_filter,
)
from claimstrata.sources.scratch import ScratchDir

# Maximum size of a broadcast key set, in bytes.
MAX_KEY_BYTES = 64 * 2**20

_BYTES_PER_ROW = 16

# The Bloom filter's false positive rate is 1 in 200 at the default bytes per key, and 1 in 6 at the minimum.
_BLOOM_BYTES_PER_KEY = 2
_MIN_BLOOM_BYTES_PER_KEY = 0.5

_BLOOM_MATCH_COL = "_passes"
_FALSE_POSITIVE_COL = "_mistaken"
_MATCH_COL = "_matches"


def key_size_stats(columns: Sequence[str], where: Column | None = None) -> Column:
    """Build an aggregate of the row count and estimated key bytes for rows that have a non-null key and match `where`."""
    is_counted = has_key(columns) if where is None else has_key(columns) & where
    key_bytes = when(is_counted, octet_length(concat_ws("", *columns)) + _BYTES_PER_ROW)
    return struct(count_if(is_counted), coalesce(F.sum(key_bytes), lit(0)))


class PrefilteredRows(NamedTuple):
    """Rows split by a key set without a shuffle.

    Attributes:
        strangers: Rows known not to match any key.
        candidates: All rows that match a key, possibly with false positives.
    """

    strangers: DataFrame
    candidates: DataFrame


class KeySet:
    """A set of keys backed by a DataFrame. Duplicates are ignored, and a key containing a null never matches.

    The keys should be cheap to re-read. Their `key_size_stats` are computed first, unless passed as `volume`. Up to
    `MAX_KEY_BYTES` they are broadcast and the table is not shuffled. Larger sets broadcast a Bloom filter capped at
    that size, and shuffle only the keys that pass it for the exact join. If there are too many keys for the filter,
    full rows are shuffled, with hot keys salted. All strategies return the same results.

    Input rows may be read more than once. With `scratch`, the filter is materialized instead of rebuilt for each use.
    """

    def __init__(
        self,
        keys: DataFrame,
        volume: Sequence[int] | None = None,
        scratch: ScratchDir | None = None,
    ) -> None:
        self.columns = keys.columns
        self._keys = keys.filter(has_key(self.columns))
        self._count, size_bytes = (
            volume or self._keys.agg(key_size_stats(self.columns)).first()[0]
        )
        self.is_small = size_bytes <= MAX_KEY_BYTES
        self._blocks = (
            min(self._count * _BLOOM_BYTES_PER_KEY, MAX_KEY_BYTES) // BLOCK_BYTES
        )
        self._scratch = scratch

    def is_empty(self) -> bool:
        return self._count == 0

    def screen(self, rows: DataFrame) -> PrefilteredRows:
        """Prefilter rows ahead of an exact join, ruling out as many as possible without a shuffle."""
        if self.is_small:
            return PrefilteredRows(self.without(rows), self.matching(rows))
        if self._can_sift(rows):
            probed = self._sifted(rows)
            might_match = col(_BLOOM_MATCH_COL)
            return PrefilteredRows(
                probed.filter(~might_match).drop(_BLOOM_MATCH_COL),
                probed.filter(might_match).drop(_BLOOM_MATCH_COL),
            )
        return PrefilteredRows(rows.filter(lit(False)), rows)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        if (flagged := self._marked_in_place(rows)) is not None:
            return flagged.filter(col(_MATCH_COL)).select(*rows.columns)
        return self._filter(
            rows if self.is_small else self.screen(rows).candidates, "left_semi"
        )

    def without(self, rows: DataFrame, tasks: int | None = None) -> DataFrame:
        """Return the rows whose key is not in the set (anti join).

        If a shuffle is required and `tasks` is set, all rows except those with hot keys land in partition
        `hash(key) mod tasks`. A writer can rely on this partitioning and skip its own shuffle.
        """
        if (flagged := self._marked_in_place(rows)) is not None:
            return flagged.filter(~col(_MATCH_COL)).select(*rows.columns)
        if self.is_small or tasks is None:
            return self._filter(rows, "left_anti")

        def repartition_and_anti_join(regular_rows: DataFrame) -> DataFrame:
            keys = self._keys.distinct().hint("merge")
            return regular_rows.repartition(tasks, *self.columns).join(
                keys, self.columns, "left_anti"
            )

        return apply_by_key_skew(
            rows, self.columns, repartition_and_anti_join, self.without
        ).select(*rows.columns)

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        if self.is_empty():
            return rows.withColumn(name, lit(False))
        flagged_keys = self._keys.distinct().withColumn(name, lit(True))
        return self._join(rows, flagged_keys, "left").withColumn(name, isnotnull(name))

    def _can_sift(self, rows: DataFrame) -> bool:
        """Return whether the Bloom filter applies. Consistent hashing requires matching types and binary collation."""
        if (
            self.is_small
            or self._blocks * BLOCK_BYTES < self._count * _MIN_BLOOM_BYTES_PER_KEY
        ):
            return False
        key_dtypes = self._keys.dtypes
        return rows.select(*self.columns).dtypes == key_dtypes and not any(
            "collate" in dtype for _, dtype in key_dtypes
        )

    @cached_property
    def _sieve(self) -> DataFrame:
        return self._kept(build_bloom_filter(self._keys, self._blocks))

    def _sifted(self, rows: DataFrame) -> DataFrame:
        probed = probe_bloom_filter(
            rows, self.columns, self._sieve, self._blocks, _BLOOM_MATCH_COL
        )
        return probed.withColumn(
            _BLOOM_MATCH_COL, col(_BLOOM_MATCH_COL) & has_key(self.columns)
        )

    def _marked_in_place(self, rows: DataFrame) -> DataFrame | None:
        """Add an exact match flag using the Bloom filter, or return None if it is unusable or too imprecise.

        Full rows are not shuffled. Only keys are, to identify the filter's few false positives.
        """
        if not self._can_sift(rows):
            return None
        candidate_keys = self.screen(rows.select(*self.columns)).candidates.distinct()
        false_positives = KeySet(
            self._kept(
                candidate_keys.join(
                    self._keys.distinct().hint("merge"), self.columns, "left_anti"
                )
            )
        )
        if not false_positives.is_small:
            return None
        return false_positives.flag(self._sifted(rows), _FALSE_POSITIVE_COL).withColumn(
            _MATCH_COL, col(_BLOOM_MATCH_COL) & ~col(_FALSE_POSITIVE_COL)
        )

    def _kept(self, rows: DataFrame) -> DataFrame:
        return rows if self._scratch is None else self._scratch.keep(rows)

    def _filter(self, rows: DataFrame, how: str) -> DataFrame:
        return self._join(
            rows, self._keys if self.is_small else self._keys.distinct(), how
        ).select(*rows.columns)

    def _join(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        if self.is_small:
            return rows.join(broadcast(keys), self.columns, how)
        return salted_join(
            rows,
            keys.hint("merge"),
            self.columns,
            how,
            find_hot_keys(rows, self.columns),
        )


def filter_by_key_sets(
    rows: DataFrame, key_sets: Mapping[str, KeySet], or_where: Column
) -> DataFrame:
    """Return the rows that match any key set or satisfy `or_where`, with one flag column named after each set."""
    for name, key_set in key_sets.items():
        rows = key_set.flag(rows, name)
    return rows.filter(reduce(or_, map(col, key_sets), or_where))
