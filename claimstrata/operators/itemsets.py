"""Frequent itemset mining for pairs and triples, using Apriori with matrix products instead of pair enumeration.

An item is frequent if it appears in at least p percent of baskets. The number of frequent items is at most 100 / p
times the mean basket size, regardless of the basket count, which bounds all data collected or sent to executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    transform,
)

from claimstrata.operators.frames import create_literal_df, union_by_name
from claimstrata.sources.scratch import ScratchDir

_NO_PREFIX = -1

# Maximum pair counters per task (256 MB). Triples that need more are counted in multiple passes.
MAX_COUNTERS = 2**25


def find_frequent_itemsets(
    basket_items: DataFrame, min_percent: int, min_baskets: int, scratch: ScratchDir
) -> DataFrame:
    """Find the itemsets of size two or three that meet the minimum support, given `basket` and `item` rows.

    Returns the sorted `items`, the number of `baskets` containing them, that fraction as `support`, and the `lift`
    relative to independent items.
    """
    basket_items = scratch.keep(basket_items.select("basket", "item").distinct())
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, -(-basket_count * min_percent // 100))
    frequent_items = sorted(
        basket_items.groupBy("item")
        .count()
        .filter(col("count") >= min_count)
        .take(isqrt(MAX_COUNTERS) + 1)
    )
    if len(frequent_items) ** 2 > MAX_COUNTERS:
        raise ValueError(
            f"More than {isqrt(MAX_COUNTERS):,} items are frequent; ask for a higher support."
        )
    indexed_items = [(item, index) for index, (item, _) in enumerate(frequent_items)]
    item_indices = create_literal_df(
        basket_items.sparkSession, indexed_items, "item string, number int"
    )
    baskets = (
        basket_items.join(item_indices, "item")
        .groupBy("basket")
        .agg(collect_list("number").alias("numbers"))
    )
    baskets = scratch.keep(baskets.filter(size("numbers") > 1).select("numbers"))

    pairs = scratch.keep(
        _count_pairs(
            baskets,
            {_NO_PREFIX: range(len(frequent_items))},
            len(frequent_items),
            min_count,
        )
    )
    prefix_candidates = pairs.groupBy("first").agg(
        sort_array(collect_list("second")).alias("later")
    )
    candidate_batches = _in_passes(
        prefix_candidates.filter(size("later") > 1).collect()
    )
    triples = union_by_name(
        _count_pairs(baskets, candidates, len(frequent_items), min_count)
        for candidates in candidate_batches
    )

    item_names = lit([item for item, _ in frequent_items]).cast("array<string>")
    item_supports = lit([count / basket_count for _, count in frequent_items]).cast(
        "array<double>"
    )
    itemset = array_remove(array("prefix", "first", "second"), _NO_PREFIX)
    support = col("baskets") / basket_count
    return pairs.union(triples).select(
        transform(itemset, lambda index: item_names[index]).alias("items"),
        "baskets",
        support.alias("support"),
        (
            support
            / aggregate(
                itemset, lit(1.0), lambda acc, index: acc * item_supports[index]
            )
        ).alias("lift"),
    )


def _in_passes(
    candidates: Sequence[tuple[int, Sequence[int]]],
) -> Iterator[dict[int, Sequence[int]]]:
    """Yield prefixes and their candidates in batches whose count matrices total at most `MAX_COUNTERS` cells."""
    batch, num_counters = {}, 0
    for prefix, items in candidates:
        if num_counters + len(items) ** 2 > MAX_COUNTERS:
            yield batch
            batch, num_counters = {}, 0
        batch[prefix] = items
        num_counters += len(items) ** 2
    yield batch


def _count_pairs(
    baskets: DataFrame,
    candidates: Mapping[int, Sequence[int]],
    num_items: int,
    min_count: int,
) -> DataFrame:
    """For each prefix item, count the baskets that contain both the prefix and each pair of its candidates.

    Each task encodes its baskets as a binary matrix X, so X'X gives all co-occurrence counts at once.
    """
    candidates = {
        prefix: np.array(items, dtype=np.int32) for prefix, items in candidates.items()
    }
    no_prefix = _NO_PREFIX

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_counts = {
            prefix: np.zeros((len(items), len(items)), np.int64)
            for prefix, items in candidates.items()
        }
        for batch in batches:
            item_lists = batch.column("numbers")
            incidence = np.zeros((len(item_lists), num_items), bool)
            incidence[
                item_lists.value_parent_indices().to_numpy(),
                item_lists.flatten().to_numpy(),
            ] = True
            for prefix, items in candidates.items():
                prefix_baskets = (
                    incidence
                    if prefix == no_prefix
                    else incidence[incidence[:, prefix]]
                )
                matrix = prefix_baskets[:, items].astype(np.float64)
                pair_counts[prefix] += (matrix.T @ matrix).astype(np.int64)
        for prefix, items in candidates.items():
            first, second = np.nonzero(np.triu(pair_counts[prefix], 1))
            columns = [
                np.full(len(first), prefix, np.int32),
                items[first],
                items[second],
            ]
            yield pa.record_batch(
                [*columns, pair_counts[prefix][first, second]],
                ["prefix", "first", "second", "baskets"],
            )

    return (
        baskets.mapInArrow(
            count_cooccurrences, "prefix int, first int, second int, baskets bigint"
        )
        .groupBy("prefix", "first", "second")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_count)
    )
