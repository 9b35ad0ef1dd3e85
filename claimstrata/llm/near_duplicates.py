"""Near-duplicate detection using b-bit MinHash, with exact verification on the full shingle sets.

1. Documents are deduplicated by shingle set, so exact duplicates add no further cost.
2. Sets that match on an LSH band share a bucket. Each is compared only with the bucket's most central member, which
   connects a group of near duplicates of any size in a linear number of comparisons.
3. If a bucket still spans several groups, the members outside its largest group are compared with all other members
   in tiles of bounded size: first by signature, then the remaining candidates by full shingle set. A tile emits only
   the links that merge its groups, never the candidate pairs, so no bucket is capped and no link is lost.
4. Boilerplate shared by many documents creates hot buckets of otherwise unrelated texts. Before a hot bucket is
   tiled, an exact count prunes the members that have too many unique shingles to match any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from claimstrata.llm.frames import (
    deduplicate_by_key,
    shuffle_cleanup,
    unwrap_rows,
    wrap_rows,
)
from claimstrata.llm.minhash import SKETCH_FIELDS, MinHash
from claimstrata.llm.tasks import (
    Columns,
    as_matrix,
    reduce_groups,
    map_partitions,
    per_text,
    limit_batch_size,
)
from claimstrata.operators.components import connected_components
from claimstrata.operators.joins import lookup_join
from claimstrata.operators.staging import stage_rows
from claimstrata.sources.scratch import ScratchDir

# Approximate number of members per tile side. A long document counts once per `_SHINGLES_PER_PLACE` shingles.
TILE_SIDE = 512
_SHINGLES_PER_PLACE = 1024

# With more splits than this outside its largest group, tiling a bucket costs more than counting its members' shingles.
_HOT_BUCKET_SPLITS = 4


def duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (smallest connected id) and `kept` (whether it has that id).

    Text is tokenised on ASCII whitespace, with A to Z lowercased. Null or blank texts have no shingles and are never
    linked. Rows with a null id are not linked either, and are kept with a null component. Duplicate rows are returned
    once per occurrence, and an id shared by several texts may be linked through any of them. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(col(doc_id).alias("node"), col(text).alias("text"))
    result_scratch = ScratchDir(spark)
    with shuffle_cleanup(spark), limit_batch_size(spark), ScratchDir(spark) as scratch:
        sketch = per_text(spark, "text", minhash.sketch, SKETCH_FIELDS)
        sketches = result_scratch.keep(
            texts.select("node", sketch.alias("sketch"))
            .select("node", "sketch.*")
            .withColumn("digest", when(isnotnull("node"), col("digest")))
        )
        distinct_sets = scratch.keep(
            sketches.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min(struct("node", "n_shingles", "signature", "bands")).alias("least")
            )
            .select("digest", "least.*")
        )
        roots = _DuplicateLinker(texts, distinct_sets, minhash, scratch).roots()
        groups = result_scratch.keep(
            _with_root(distinct_sets, roots).select("digest", "root")
        )
    component = coalesce("root", "node")
    return lookup_join(
        sketches.select("node", "n_shingles", "digest"), groups, "digest"
    ).select(
        col("node").alias(doc_id),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest id per duplicate group, plus all rows with a null id. Preserves all columns."""
    groups = duplicate_groups(
        docs.select(col(doc_id).alias("doc_id"), col(text).alias("text")), minhash
    )
    kept_ids = (
        groups.groupBy("doc_id")
        .agg(count("*").alias("copies"), bool_or("kept").alias("kept"))
        .filter("kept")
    )
    rows = wrap_rows(docs, doc_id=col(doc_id))
    deduplicated = deduplicate_by_key(
        rows, ScratchDir(docs.sparkSession).keep(kept_ids), "doc_id"
    )
    return unwrap_rows(deduplicated.union(rows.filter("doc_id IS NULL")))


class _DuplicateLinker:
    """Links similar shingle sets. Each distinct set is identified by its smallest document id."""

    def __init__(
        self, texts: DataFrame, sets: DataFrame, minhash: MinHash, scratch: ScratchDir
    ) -> None:
        self._texts = texts
        self._sets = sets
        self._minhash = minhash
        self._scratch = scratch

    def roots(self) -> DataFrame:
        """Map each linked, non-root `node` to its `root`, the smallest id in its connected component."""
        members = self._bucket_members()
        roots = connected_components(
            self._confirmed(self._pairs_with_leaders(members)), self._scratch
        )
        extra_links = self._links_among(
            self._suspects(self._unsettled_members(_with_root(members, roots)))
        )
        return (
            roots
            if extra_links.isEmpty()
            else connected_components(roots.union(extra_links), self._scratch)
        )

    def _bucket_members(self) -> DataFrame:
        """Return each shared bucket's members except its `leader`, the one with the most collisions across buckets."""
        weight = ceil(col("n_shingles") / _SHINGLES_PER_PLACE).alias("places")
        entries = self._sets.select(
            "node", weight, posexplode("bands").alias("band", "bucket")
        )
        sizes = self._scratch.keep(
            entries.groupBy("bucket").count().filter("count > 1")
        )
        collisions = F.sum("count").over(Window.partitionBy("node"))
        members = self._scratch.keep(
            lookup_join(entries, sizes, "bucket", "inner").withColumn(
                "company", collisions
            )
        )
        leaders = members.groupBy("bucket").agg(
            F.max(struct("company", "node"))["node"].alias("leader")
        )
        with_leaders = lookup_join(
            members.select("node", "places", "band", "bucket"),
            leaders,
            "bucket",
            "inner",
        )
        return self._scratch.keep(with_leaders.filter("node != leader"))

    def _pairs_with_leaders(self, members: DataFrame) -> DataFrame:
        pairs = members.select("node", col("leader").alias("other")).distinct()
        with_sketches = _join_pair_columns(
            pairs, self._sets.select("node", "n_shingles", "signature")
        )
        mismatches = self._minhash.differing_minima(
            col("signature"), col("other_signature")
        )
        is_candidate = self._minhash.may_link(
            mismatches, col("n_shingles"), col("other_n_shingles")
        )
        return with_sketches.filter(is_candidate).select("node", "other")

    def _unsettled_members(self, members: DataFrame) -> DataFrame:
        """Return the members of buckets that span several groups, with the columns from `_unresolved_buckets`."""
        is_hot = col("outer_sides") > _HOT_BUCKET_SPLITS
        buckets, metrics = self._scratch.keep_measured(
            _unresolved_buckets(members), crowded=count_if(is_hot)
        )
        unresolved = lookup_join(members, buckets, "bucket", "inner")
        if not metrics["crowded"]:
            return unresolved
        hot_members = unresolved.filter(is_hot)
        hot_members = hot_members.join(
            self._loners(hot_members.select("node")), "node", "left_anti"
        )
        members = self._scratch.keep(
            unresolved.filter(~is_hot).unionByName(hot_members).select(*members.columns)
        )
        return lookup_join(members, _unresolved_buckets(members), "bucket", "inner")

    def _loners(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share too few shingles with all other nodes combined to meet the threshold."""
        sets = self._whole_sets(nodes)
        return (
            sets.select(
                "node",
                size("shingles").cast("long").alias("size"),
                explode("shingles").alias("shingle"),
            )
            .groupBy("shingle")
            .agg(
                count("*").alias("owners"),
                F.min("node").alias("node"),
                F.min("size").alias("size"),
            )
            .filter("owners = 1")
            .groupBy("node", "size")
            .agg(count("*").alias("own"))
            .filter(
                100 * (col("size") - col("own")) < self._minhash.percent * col("size")
            )
            .select("node")
        )

    def _suspects(self, members: DataFrame) -> DataFrame:
        """Return each tile's candidates: members whose signature is similar to one from another group.

        A bucket has one tile per pair of splits (`side`), unless both splits belong to its largest group.
        """
        in_largest = col("root") == col("largest")
        node_hash = xxhash64("node")
        outer = col("outer_sides")
        inner = col("inner_sides")
        num_paired_splits = when(in_largest, outer).otherwise(outer + inner)
        tiles = (
            members.join(self._sets, "node")
            .withColumn(
                "side",
                when(in_largest, outer + pmod(node_hash, inner)).otherwise(
                    pmod(node_hash, outer)
                ),
            )
            .withColumn("facing", explode(sequence(lit(0), num_paired_splits - 1)))
            .withColumns(
                {"low": least("side", "facing"), "high": greatest("side", "facing")}
            )
            .repartition("bucket", "low", "high")
            .groupBy("band", "bucket", "low", "high")
            .agg(
                collect_list(
                    struct("node", "root", "side", "n_shingles", "signature", "bands")
                ).alias("members")
            )
        )
        id_type = members.schema["node"].dataType.simpleString()
        output_schema = f"tile long, node {id_type}, root {id_type}, probes boolean"
        tiles = tiles.withColumn("tile", xxhash64("bucket", "low", "high"))
        return map_partitions(
            tiles, partial(_screen_tiles, self._minhash), output_schema
        )

    def _links_among(self, candidates: DataFrame) -> DataFrame:
        candidates, metrics = self._scratch.keep_measured(candidates, count=count("*"))
        links = candidates.select("node", col("root").alias("other"))
        if not metrics["count"]:
            return links
        with_sets = lookup_join(
            candidates, self._whole_sets(candidates.select("node")), "node", "inner"
        )
        link_tile = partial(_link_tile, self._minhash)
        return self._scratch.keep(
            reduce_groups(with_sets, "tile", link_tile, links.schema.toDDL())
        )

    def _confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs whose exact Jaccard similarity meets the threshold."""
        pairs, metrics = self._scratch.keep_measured(pairs, count=count("*"))
        if not metrics["count"]:
            return pairs
        sets = self._whole_sets(
            pairs.select(explode(array("node", "other")).alias("node"))
        )
        overlap = size(array_intersect("shingles", "other_shingles")).cast("long")
        is_link = self._minhash.links(
            overlap, size("shingles").cast("long") + size("other_shingles")
        )
        return self._scratch.keep(
            _join_pair_columns(pairs, sets).filter(is_link).select("node", "other")
        )

    def _whole_sets(self, nodes: DataFrame) -> DataFrame:
        """Recompute the full `shingles` sets for the given nodes only."""
        texts = (
            stage_rows(self._scratch, nodes.distinct(), ["node"])
            .keys.matching(self._texts)
            .distinct()
        )
        shingles = per_text(
            texts.sparkSession,
            "text",
            self._minhash.shingle_lists,
            "shingles array<long>",
        )
        return self._scratch.keep(
            texts.select("node", shingles["shingles"].alias("shingles"))
        )


def _unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span several groups, with the number of splits for each.

    A large bucket has `inner_sides` splits for its `largest` group and `outer_sides` splits for the other groups.
    A small bucket has a single split.
    """
    total_size = F.sum("places")
    largest_size = F.max("places")
    fits_one_tile = total_size <= TILE_SIDE
    return (
        members.groupBy("bucket", "root")
        .agg(F.sum("places").alias("places"))
        .groupBy("bucket")
        .agg(
            count("*").alias("groups"),
            when(~fits_one_tile, F.max(struct("places", "root"))["root"]).alias(
                "largest"
            ),
            when(fits_one_tile, 1)
            .otherwise(ceil((total_size - largest_size) / TILE_SIDE))
            .alias("outer_sides"),
            when(fits_one_tile, 0)
            .otherwise(ceil(largest_size / TILE_SIDE))
            .alias("inner_sides"),
        )
        .filter("groups > 1")
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _join_pair_columns(pairs: DataFrame, by_node: DataFrame) -> DataFrame:
    """Join `by_node` to each pair on both `node` and `other`, prefixing the latter's columns with `other_`."""
    by_other = by_node.toDF(
        *["other" if name == "node" else f"other_{name}" for name in by_node.columns]
    )
    return lookup_join(
        lookup_join(pairs, by_node, "node", "inner"),
        by_other,
        "other",
        "inner",
        keys_from=pairs,
    )


def _screen_tiles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the members of each tile's candidate pairs. A pair is handled only in the first band it matches on.

    In each pair, the member with the higher degree is flagged in `probes`, to be compared with all the others.
    """
    for tiles in batches:
        members = tiles["members"].values
        groups = members.field("root").dictionary_encode().indices.to_numpy()
        splits, sizes = (
            members.field("side").to_numpy(),
            members.field("n_shingles").to_numpy(),
        )
        signatures = as_matrix(members.field("signature"))
        bands = as_matrix(members.field("bands"))
        degrees = np.zeros(len(members), int)
        is_probe = np.zeros(len(members), bool)
        offsets = tiles["members"].offsets.to_numpy()
        tile_keys = zip(*(tiles[name].to_pylist() for name in ("band", "low", "high")))
        for (band, low, high), (start, stop) in zip(tile_keys, pairwise(offsets)):
            left, right = (
                start + np.flatnonzero(splits[start:stop] == split)
                for split in (low, high)
            )
            mismatches = minhash.differing_minima_of_all(
                signatures[left], signatures[right]
            )
            rows, columns = np.nonzero(
                minhash.may_link(mismatches, sizes[left, None], sizes[right])
            )
            pairs = np.stack([left[rows], right[columns]])
            pairs = pairs[:, groups[pairs[0]] != groups[pairs[1]]]
            if pairs.size:
                for earlier_band in bands.T[:band]:
                    pairs = pairs[:, earlier_band[pairs[0]] != earlier_band[pairs[1]]]
                np.add.at(degrees, pairs, 1)
                is_probe[np.where(degrees[pairs[0]] >= degrees[pairs[1]], *pairs)] = (
                    True
                )
        candidates = np.flatnonzero(degrees)
        tile = tiles["tile"].take(
            np.searchsorted(offsets, candidates, side="right") - 1
        )
        yield tile, members.field("node").take(candidates), members.field("root").take(
            candidates
        ), is_probe[candidates]


def _link_tile(
    minhash: MinHash, _tile: int, batches: Iterator[pa.RecordBatch]
) -> Columns:
    """Return a spanning forest of the links between a tile's groups, verified on the full shingle sets."""
    members = pa.concat_batches(list(batches))
    groups = members["root"].dictionary_encode().indices.to_numpy().copy()
    sizes = pc.list_value_length(members["shingles"]).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    shingles = members["shingles"].flatten().dictionary_encode().indices.to_numpy()
    links = []
    for probe in np.flatnonzero(members["probes"].to_numpy(zero_copy_only=False)):
        in_probe = np.zeros(len(shingles), bool)
        in_probe[shingles[starts[probe] : starts[probe] + sizes[probe]]] = True
        overlaps = np.add.reduceat(in_probe[shingles], starts, dtype=np.int64)
        for other in np.flatnonzero(
            minhash.links(overlaps, sizes + sizes[probe]) & (groups != groups[probe])
        ):
            if groups[other] != groups[probe]:
                groups[groups == groups[other]] = groups[probe]
                links.append((probe, other))
    return [
        members["node"].take(endpoints)
        for endpoints in np.array(links, np.int64).reshape(-1, 2).T
    ]
