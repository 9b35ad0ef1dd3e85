"""Exact top-k inner product search with norm-based buckets (Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015).

The vectors with the largest norms give each query an initial lower bound on its k-th score. Each query then probes
only the length (L2 norm) classes that can reach that bound, in tiles with a bounded number of queries and vectors.
Within a tile, vectors are bucketed by descending norm. The bound and a bucket's maximum norm give each query a local
cosine threshold, which determines whether the bucket is skipped, pruned by norm or pruned by coordinates. The
remaining candidates are verified with exact arithmetic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    create_map,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    log,
    map_filter,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from claimstrata.llm.tasks import Columns, as_matrix, map_partitions, map_cogroups
from claimstrata.sources.scratch import ScratchDir

# Approximate ratio of the largest to the smallest norm in a length class. There are at most a few hundred classes.
_CLASS_RATIO = 1.25
_SEED_VECTORS = 1024
_BUCKET_VECTORS = 1024
_QUERY_BATCH_SIZE = 256

# Minimum local cosine threshold at which pruning on a query's largest coordinates is worth its cost.
_COORDINATE_COSINE = 0.8
_FOCUS_COORDINATES = 4

# Bounds are computed in floating point, so relax them by a margin well above the rounding error.
_TOLERANCE = 1e-6
_LONG = np.iinfo(np.int64)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component `x` to `floor(scale * x)`. Null if the vector or any component is null or not finite."""
    is_valid = forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(
        is_valid, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_k_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_rows: int = 8192,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, as `query_id`, `rank`, `vec_id` and `score`.

    Both DataFrames must have integer ids and integer vectors. Ties go to the smaller id, and a query with fewer than
    `k` candidates gets all of them. Rows with a null id, vector or component are dropped, and ids are deduplicated
    by keeping the greatest vector. Vectors with fewer dimensions are zero-padded, and scores are clamped to the
    64-bit range. Other columns are ignored.

    Args:
        exclude_self: Whether to exclude the vector with the same id as the query.
        tile_rows: Approximate number of queries, and of vectors, that a task holds in memory at once.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    spark = vectors.sparkSession
    scratch = ScratchDir(vectors.sparkSession)
    vectors = _valid_vectors(vectors, id_col, vector_col).withColumn(
        "class", floor(log(_CLASS_RATIO, col("length") + 1))
    )
    vectors = scratch.keep(vectors)
    seeds = (
        vectors.orderBy(desc("length"), "id")
        .limit(max(_SEED_VECTORS, k + 1))
        .select("id", "vector")
        .toArrow()
    )
    add_bounds = partial(
        _initial_bounds, spark.sparkContext.broadcast(seeds), k, exclude_self
    )
    queries, metrics = scratch.keep_measured(
        map_partitions(
            _valid_vectors(queries, id_col, vector_col),
            add_bounds,
            "id long, vector array<long>, length double, bound long",
        ),
        queries=F.count("*"),
    )
    num_blocks = max(math.ceil(metrics["queries"] / tile_rows), 1)
    length_classes = _length_classes(vectors, tile_rows)

    def can_reach_bound(_: Column, class_stats: Column) -> Column:
        return col("length") * class_stats["longest"] * (1 + _TOLERANCE) >= col("bound")

    probes = (
        queries.select(
            "*",
            explode(map_filter(length_classes, can_reach_bound)).alias(
                "class", "members"
            ),
        )
        .withColumn("part", _explode_range(col("members.parts")))
        .select(
            "class",
            "part",
            pmod(xxhash64("id"), lit(num_blocks)).alias("block"),
            "id",
            "vector",
            "bound",
        )
    )
    part_id = pmod(xxhash64("id"), length_classes[col("class")]["parts"])
    tiles = vectors.select(
        "class",
        part_id.alias("part"),
        _explode_range(lit(num_blocks)).alias("block"),
        "id",
        "vector",
    )
    search = partial(_search_tile, k, exclude_self)
    tile_top_k = map_cogroups(
        probes,
        tiles,
        ["class", "part", "block"],
        search,
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast("array<long>").alias("vector"),
        )
        .filter(isnotnull("id") & forall("vector", lambda x: x.isNotNull()))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("length", sqrt(squared_norm))
    )


def _length_classes(vectors: DataFrame, tile_rows: int) -> Column:
    """Build a literal map from each length class to its partition count (`parts`) and maximum norm (`longest`)."""
    entries = [
        column
        for class_id, count, max_norm in vectors.groupBy("class")
        .agg(F.count("*"), F.max("length"))
        .collect()
        for column in (
            lit(class_id),
            struct(lit(math.ceil(count / tile_rows)), lit(max_norm)),
        )
    ]
    return create_map(*entries).cast("map<long, struct<parts: long, longest: double>>")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), count.cast("long") - 1))


def _initial_bounds(
    seeds: Broadcast[pa.Table],
    k: int,
    exclude_self: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    buckets = LengthBuckets(
        seeds.value["id"].to_numpy(), as_matrix(seeds.value["vector"])
    )
    for queries in batches:
        bounds = np.full(len(queries), _LONG.min)
        buckets.search(
            as_matrix(queries["vector"]),
            bounds,
            k,
            queries["id"].to_numpy() if exclude_self else None,
        )
        yield *queries.columns, bounds


def _search_tile(
    k: int, exclude_self: bool, queries: pa.Table, vectors: pa.Table
) -> Columns:
    query_ids = queries["id"].to_numpy()
    buckets = LengthBuckets(vectors["id"].to_numpy(), as_matrix(vectors["vector"]))
    bounds = queries["bound"].to_numpy().copy()
    query_indices, vec_ids, scores = buckets.search(
        as_matrix(queries["vector"]), bounds, k, query_ids if exclude_self else None
    )
    return query_ids[query_indices], vec_ids, scores


class LengthBuckets:
    """Search index over the vectors of one tile, bucketed by descending norm."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = norms[order]
        self._directions = self._vectors / np.maximum(self._lengths, 1)[:, None]
        self.verified = 0

    def search(
        self,
        queries: np.ndarray,
        bounds: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None,
    ) -> np.ndarray:
        """Return each query's top `k` matches that meet its bound, as three rows: query index, vector id and score.

        `bounds` is updated in place to the k-th score as soon as a query has `k` matches.
        """
        dim = self._vectors.shape[1]
        queries = np.pad(
            queries[:, :dim], ((0, 0), (0, max(dim - queries.shape[1], 0)))
        )
        results = [np.zeros((3, 0), np.int64)]
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
            top_k = results[0]
            for bucket_start in range(0, len(self._ids), _BUCKET_VECTORS):
                bucket = slice(bucket_start, bucket_start + _BUCKET_VECTORS)
                candidates = self._candidates(queries[batch], bounds[batch], bucket)
                if exclude_ids is not None:
                    candidates &= exclude_ids[batch, None] != self._ids[bucket]
                rows, columns, scores = self._verify(
                    queries[batch], bounds[batch], bucket, candidates
                )
                top_k = _select_top_k(
                    np.hstack(
                        [
                            top_k,
                            [rows + batch_start, self._ids[bucket][columns], scores],
                        ]
                    ),
                    k,
                    bounds,
                )
            results.append(top_k)
        return np.hstack(results)

    def _candidates(
        self, queries: np.ndarray, bounds: np.ndarray, bucket: slice
    ) -> np.ndarray:
        """Return a mask of the bucket's vectors that survive pruning for each query.

        A vector's norm must be large enough to reach the bound. If the local cosine threshold is high, coordinates
        are checked too: a match lies within the threshold angle of the query, so its angle to any axis can differ
        from the query's by at most that much.
        """
        query_norms = np.linalg.norm(queries, axis=1)
        max_scores = query_norms[:, None] * self._lengths[bucket] * (1 + _TOLERANCE)
        candidates = max_scores >= bounds[:, None]
        min_cosines = bounds / np.maximum(max_scores[:, 0], 1)
        prune_rows = np.flatnonzero(
            candidates[:, 0] & (min_cosines >= _COORDINATE_COSINE)
        )
        directions = queries[prune_rows] / query_norms[prune_rows, None]
        max_angles = np.arccos(np.minimum(min_cosines[prune_rows], 1))
        for axes in np.argsort(-np.abs(directions), axis=1)[:, :_FOCUS_COORDINATES].T:
            angles = np.arccos(
                np.clip(directions[np.arange(len(prune_rows)), axes], -1, 1)
            )
            low, high = (
                np.cos(np.clip(angles + sign * max_angles, 0, np.pi))[:, None]
                for sign in (1, -1)
            )
            coordinates = self._directions[bucket][:, axes].T
            candidates[prune_rows] &= (coordinates >= low - _TOLERANCE) & (
                coordinates <= high + _TOLERANCE
            )
        return candidates

    def _verify(
        self,
        queries: np.ndarray,
        bounds: np.ndarray,
        bucket: slice,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices, column indices and exact scores of the candidates that meet their query's bound."""
        num_candidates = int(np.count_nonzero(candidates))
        self.verified += num_candidates
        max_score = np.linalg.norm(queries, axis=1).max() * self._lengths[bucket][0]
        exact_dtype = np.float64 if max_score < 2**52 else object
        query_matrix = queries.astype(exact_dtype)
        bucket_matrix = self._vectors[bucket].astype(exact_dtype)
        # Matrix multiplication is about 30x faster per pair than computing individual dot products.
        if 32 * num_candidates > candidates.size:
            scores = _as_long(query_matrix @ bucket_matrix.T)
            rows, columns = np.nonzero(candidates & (scores >= bounds[:, None]))
            return rows, columns, scores[rows, columns]
        rows, columns = np.nonzero(candidates)
        scores = _as_long((query_matrix[rows] * bucket_matrix[columns]).sum(axis=1))
        meets_bound = scores >= bounds[rows]
        return rows[meets_bound], columns[meets_bound], scores[meets_bound]


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def _select_top_k(matches: np.ndarray, k: int, bounds: np.ndarray) -> np.ndarray:
    """Keep the top `k` matches per query and update `bounds` in place with each query's k-th score."""
    matches = matches[:, np.lexsort((matches[1], ~matches[2], matches[0]))]
    ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
    bounds[matches[0, ranks == k - 1]] = matches[2, ranks == k - 1]
    return matches[:, ranks < k]
