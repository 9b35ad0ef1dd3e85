"""Score text with a distributed n-gram model that is trained on a full corpus and is too large for a single machine.

Counts are range-partitioned into shards by n-gram hash. For scoring, texts are batched into blocks. Each block
requests the counts of its distinct n-grams from the shards, builds the reachable part of the backoff automaton,
and traverses it. Each n-gram is shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    monotonically_increasing_id,
    octet_length,
)

from claimstrata.llm.backoff_automaton import (
    END_TOKEN,
    MAX_ORDER,
    BackoffAutomaton,
    Smoothing,
    ngram_counts,
    ngram_length,
)
from claimstrata.llm.frames import shuffle_cleanup
from claimstrata.llm.hashing import word_hashes
from claimstrata.llm.tasks import (
    Columns,
    equal_runs,
    reduce_groups,
    map_partitions,
    map_cogroups,
    rebatch,
    run_starts,
    limit_batch_size,
    utf8,
)
from claimstrata.session import get_shuffle_partitions
from claimstrata.sources.filesystem import Document
from claimstrata.sources.scratch import ScratchDir

# Target bytes of text per block, and of training text per model shard.
BLOCK_BYTES = 8 * 2**20

_SIZES_FILE = "_model.json"


@dataclass(frozen=True)
class NgramModel:
    """An n-gram language model holding the unpruned counts of a corpus.

    Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. N-grams are
    identified by 61-bit hashes.

    Attributes:
        counts: One row per shard, with its packed keys and counts.
        tokens, vocabulary: The total and distinct numbers of training tokens.
    """

    counts: DataFrame
    order: int
    shards: int
    tokens: int
    vocabulary: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 2, text: str = "text") -> NgramModel:
        """Count the n-grams in all texts. Null text is treated as empty, and rows are not deduplicated."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}, not {order}.")
        spark = docs.sparkSession
        texts = docs.select(utf8(text).alias("text"))
        total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        shards = max(
            math.ceil(total_bytes * max(order - 1, 1) / BLOCK_BYTES),
            get_shuffle_partitions(spark),
        )
        partial_counts = map_partitions(
            texts,
            partial(_count_blocks, order, shards),
            "shard int, keys binary, counts binary",
        )
        shard_counts = reduce_groups(
            partial_counts,
            "shard",
            _sum_shard,
            "shard int, keys binary, counts binary, tokens long, vocabulary long",
        )
        with shuffle_cleanup(spark):
            counts, metrics = ScratchDir(spark).keep_measured(
                shard_counts, tokens=F.sum("tokens"), vocabulary=F.sum("vocabulary")
            )
        counts = counts.select("shard", "keys", "counts")
        return cls(
            counts, order, shards, metrics["tokens"] or 0, metrics["vocabulary"] or 0
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a model from a directory written by `save`."""
        return cls(
            spark.read.parquet(folder),
            **Document(spark, f"{folder}/{_SIZES_FILE}").read(),
        )

    def save(self, folder: str) -> None:
        """Save the model to a new directory so that later applications can score other corpora with it."""
        self.counts.write.parquet(folder)
        metadata = {
            name: value for name, value in vars(self).items() if name != "counts"
        }
        Document(self.counts.sparkSession, f"{folder}/{_SIZES_FILE}").write(metadata)

    def score(
        self,
        docs: DataFrame,
        smoothing: Smoothing = Smoothing(),
        doc_id: str = "doc_id",
        text: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Score every row of `docs`, including rows with duplicate or null IDs. Only the ID and text are read.

        The result contains the ID, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` (log10 probability under
        a unigram model with add-one smoothing) and `score` (log10 probability under the full model). A null or empty
        text has only the end token. A model trained on an empty corpus has no vocabulary and scores every text as 0.
        """
        spark = docs.sparkSession
        texts = docs.select(col(doc_id).alias("id"), utf8(text).alias("text"))
        id_type = texts.schema["id"].dataType.simpleString()
        encoded = map_partitions(
            texts,
            partial(_encode_blocks, block_bytes),
            f"ids array<{id_type}>, words binary, stream binary",
        )
        scratch = ScratchDir(spark)
        with shuffle_cleanup(spark), limit_batch_size(spark):
            blocks = scratch.keep(
                encoded.withColumn("block", monotonically_increasing_id())
            )
            request_counts = partial(_request_counts, self.order, self.shards)
            requests = map_partitions(
                blocks.drop("ids"), request_counts, "shard int, block long, keys binary"
            )
            by_shard = requests.unionByName(
                self.counts, allowMissingColumns=True
            ).repartition("shard")
            counts_first = by_shard.sortWithinPartitions(
                "shard", asc_nulls_first("block")
            )
            responses = scratch.keep(
                map_partitions(
                    counts_first, _lookup_counts, "block long, shard int, counts binary"
                )
            )
        score_block = partial(
            _score_block, self.order, self.tokens + self.vocabulary + 1, smoothing
        )
        schema = f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
        return map_cogroups(
            blocks, responses, ["block"], score_block, schema
        ).withColumnRenamed("id", doc_id)


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by position lets leading zeros compress away."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(
        zstandard.decompress(packed.as_buffer()), np.uint8
    ).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view("<u8").ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(_unpack(packed))


def _token_stream(block: pa.Table) -> np.ndarray:
    end_token = np.array([END_TOKEN])
    texts = block["text"].to_pylist()
    return np.concatenate(
        [
            end_token,
            *(
                tokens
                for text in texts
                for tokens in (word_hashes(text.lower()), end_token)
            ),
        ]
    )


def _decode_block(block: pa.Table | pa.RecordBatch, row_index: int) -> np.ndarray:
    return _unpack_sorted(block["words"][row_index])[
        _unpack(block["stream"][row_index])
    ]


def _split_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, list[slice]]:
    """Range-partition sorted keys, returning the IDs of the non-empty shards and each one's slice of `keys`."""
    shard_ids = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(
        np.int32
    )
    return shard_ids[run_starts(shard_ids)], list(equal_runs(shard_ids))


def _count_blocks(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in rebatch(batches, "text", BLOCK_BYTES):
        keys, counts = ngram_counts(_token_stream(block), order)
        shard_ids, slices = _split_by_shard(keys, shards)
        yield shard_ids, [_pack_sorted(keys[s]) for s in slices], [
            _pack(counts[s]) for s in slices
        ]


def _sum_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> Columns:
    keys = counts = np.zeros(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, *map(_unpack_sorted, batch["keys"])])
        counts = np.concatenate([counts, *map(_unpack, batch["counts"])])
        sort_indices = np.argsort(keys)
        keys = keys[sort_indices]
        starts = run_starts(keys)
        keys = keys[starts]
        counts = np.add.reduceat(counts[sort_indices], starts)
    unigram_counts = counts[ngram_length(keys) == 1]
    return (
        [shard],
        [_pack_sorted(keys)],
        [_pack(counts)],
        [int(unigram_counts.sum())],
        [len(unigram_counts)],
    )


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Dictionary-encode each block as its distinct word hashes and a stream of indices into them."""
    for block in rebatch(batches, "text", block_bytes):
        words, indices = np.unique(_token_stream(block), return_inverse=True)
        yield [block["id"].to_pylist()], [_pack_sorted(words)], [_pack(indices)]


def _request_counts(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            keys, _ = ngram_counts(_decode_block(batch, row_index), order)
            shard_ids, slices = _split_by_shard(keys, shards)
            yield shard_ids, [block_id] * len(slices), [
                _pack_sorted(keys[s]) for s in slices
            ]


def _lookup_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Look up n-gram counts and yield them in request order, so the keys need not be sent back.

    Each shard's counts row (null `block`) precedes its requests. Requests can therefore be streamed batch by batch,
    no matter how many blocks request a frequent word.
    """
    zero, current_shard = np.zeros(1, np.uint64), None
    for batch in batches:
        responses = []
        for row_index, (shard, block_id) in enumerate(
            zip(batch["shard"].to_pylist(), batch["block"].to_pylist())
        ):
            if shard != current_shard:
                current_shard, keys, counts = shard, zero, zero
            row_keys = _unpack_sorted(batch["keys"][row_index])
            if block_id is None:
                keys = np.append(zero, row_keys)
                counts = np.append(zero, _unpack(batch["counts"][row_index]))
            else:
                indices = np.searchsorted(keys, row_keys, side="right") - 1
                responses.append(
                    (
                        block_id,
                        shard,
                        _pack(
                            np.where(keys[indices] == row_keys, counts[indices], zero)
                        ),
                    )
                )
        if responses:
            yield list(zip(*responses))


def _score_block(
    order: int, total: int, smoothing: Smoothing, block: pa.Table, answers: pa.Table
) -> Columns:
    stream = _decode_block(block, 0)
    counts = np.concatenate(
        [_unpack(packed) for packed in answers.sort_by("shard")["counts"]]
    )
    automaton = BackoffAutomaton(
        stream, ngram_counts(stream, order)[0], counts, order, total, smoothing
    )
    end_indices = np.flatnonzero(stream == END_TOKEN)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, end_indices[:-1] + 1)

    return (
        block["ids"][0].values,
        np.diff(end_indices),
        sum_per_text((automaton.token_counts > 0).astype(np.int64)),
        sum_per_text(np.log10((automaton.token_counts + 1) / total)),
        sum_per_text(automaton.traverse()),
    )
