"""Interleave sources at target weights using proportionate-fair scheduling (Baruah et al., Algorithmica 1996).

For a source with weight w, block j (zero-based) is released at slot floor(j / w) and must be scheduled before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. After any number of slots,
every source is therefore less than one block away from its target share.

With integer weights, the schedule repeats with a period equal to their sum, which is usually far longer than the
mixture. The schedule depends only on the weights, and long schedules are computed in parallel segments. Each source's
documents are numbered and joined to their slots using only built-in Spark functions.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    call_function,
    col,
    concat,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from claimstrata.llm.frames import array_literal, literal_rows, unwrap_rows, wrap_rows
from claimstrata.operators.ordered import compute_block_offsets
from claimstrata.operators.staging import stage_rows
from claimstrata.session import get_shuffle_partitions
from claimstrata.sources.scratch import ScratchDir

MAX_SOURCES = 100_000

# The longest period that can be multiplied by a block index without overflowing Spark decimals. A share that needs a
# longer period has a rounding error of about 1e-24, or 1e-12 blocks per trillion.
MAX_TOTAL_WEIGHT = 10**24

# Schedules up to this many slots are query literals. Longer ones are materialized as a table, with the same order.
MAX_LISTED_SLOTS = 100_000

# Up to this many rows with the same id, or a null id, are numbered by a single task and stay adjacent.
MAX_ADJACENT_ROWS = 10_000

_RANGES_PER_PARTITION = 8
_SLOTS_PER_CHUNK = 256
_MAX_START_COUNTS = 1_000_000
_INTEGER_WEIGHT_TYPE = "decimal(25, 0)"
_SOURCE_PLAN = f"""struct<
    name: string, number: int, size: long, parts: {_INTEGER_WEIGHT_TYPE}, target_weight: double, quota: long, ranges: long>"""

Weights = Mapping[str | None, float]


def source_sizes(docs: DataFrame, source: str = "source") -> dict[str | None, int]:
    """Count rows per source, treating null as a separate source.

    Raises:
        ValueError: There are more than `MAX_SOURCES` sources.
    """
    sizes = (
        docs.groupBy(col(source).cast("string").alias("name"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mixture may have {MAX_SOURCES:,} sources; group the values of {source} first."
        )
    return dict(sizes)


def temperature_weights(
    docs: DataFrame, temperature: float = 2.0, source: str = "source"
) -> Weights:
    """Weight each source by `size ** (1 / temperature)`: proportional to size at 1, and more uniform above 1."""
    return {
        name: size ** (1 / temperature)
        for name, size in source_sizes(docs, source).items()
    }


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale positive weights to the smallest proportional integers, rounding if their sum exceeds `MAX_TOTAL_WEIGHT`."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    period = min(math.lcm(*(share.denominator for share in shares)), MAX_TOTAL_WEIGHT)
    return [max(round(share * period), 1) for share in shares]


def period_slots(parts: Sequence[int], length: int | None = None) -> list[list[int]]:
    """Return the slots assigned to each source in one period, or in the first `length` slots."""
    slots = [[] for _ in parts]
    for slot, index in enumerate(
        _schedule_sources(
            parts, [0] * len(parts), sum(parts) if length is None else length
        )
    ):
        slots[index].append(slot)
    return slots


def count_blocks_before(
    parts: Sequence[int], slots: Sequence[int]
) -> Iterator[list[int]]:
    """Yield the number of blocks scheduled per source before each of `slots`, which must be ascending.

    Only each source's first block that is not yet due is undetermined. Blocks released before all of those are
    scheduled ahead of them and fill the same slots in any order, so the schedule is only simulated from the earliest
    release of an undetermined block.
    """
    period = sum(parts)
    block_counts = [0] * len(parts)
    for slot in slots:
        earliest_release = min(
            (slot * weight // period * period // weight for weight in parts), default=0
        )
        if earliest_release > sum(block_counts):
            block_counts = [-(-earliest_release * weight // period) for weight in parts]
        for source_index in _schedule_sources(parts, tuple(block_counts), slot):
            block_counts[source_index] += 1
        yield list(block_counts)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_rows: int | None = None,
    block_rows: int = 1,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Build a weighted mixture of `total_rows` documents and assign each row its position.

    `total_rows` defaults to the combined row count of the weighted sources. Each source's documents are ordered by
    a hash of their ids and split into blocks of `block_rows`. A source larger than its share is truncated, and a
    smaller one is repeated with an incremented `epoch`. Input columns are preserved, and `position` (zero-based and
    contiguous), `slot`, `source_block`, `release`, `deadline`, `epoch` and `target_weight` are added, replacing
    columns of the same name.

    Weights need not sum to 1. Sources without a positive weight are excluded, and the weight of an empty source is
    redistributed among the others. The key None sets the weight for rows with a null source. Rows with duplicate or
    null ids are not dropped: they stay adjacent in their source's order, or are spread across it by salting if there
    are more than `MAX_ADJACENT_ROWS` of them. Only then does the order depend on input partitioning. Document text
    is not used.
    """
    if block_rows < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "A block needs at least one row, and weights must be finite and not negative."
        )
    spark = docs.sparkSession
    sizes = {
        name: size
        for name, size in source_sizes(docs, source).items()
        if weights.get(name, 0) > 0
    }
    names = sorted(sizes, key=lambda name: (name is None, name))
    int_weights = to_integer_weights([weights[name] for name in names])
    period = max(sum(int_weights), 1)
    available_rows = sum(sizes.values())
    total_rows = (
        available_rows if total_rows is None or not names else max(total_rows, 0)
    )
    quotas = _quotas(int_weights, total_rows, block_rows)
    num_ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(spark)
    plan = [
        {
            "name": name,
            "number": source_index,
            "size": sizes[name],
            "parts": int_weights[source_index],
            "target_weight": int_weights[source_index] / period,
            "quota": quotas[source_index],
            "ranges": math.ceil(num_ranges * sizes[name] / available_rows),
        }
        for source_index, name in enumerate(names)
    ]
    sources_df = literal_rows(spark, plan, _SOURCE_PLAN).select("value.*")
    schedule_df = _slot_assignments(
        spark, int_weights, min(-(-total_rows // block_rows), period)
    )

    rows = _salt_hot_keys(
        wrap_rows(
            docs, origin=col(source).cast("string"), draw=xxhash64(lit(seed), doc_id)
        )
    )
    rows = _with_source_position(
        rows.join(broadcast(sources_df), col("origin").eqNullSafe(col("name")))
    )
    block = col("source_block")
    source_weight = col("parts")
    total_weight = lit(Decimal(period))
    mixed_df = (
        rows.filter("place < quota")
        .withColumn("place", explode(sequence("place", col("quota") - 1, "size")))
        .withColumns(
            {
                "epoch": _div("place", col("size")),
                "source_block": _div("place", lit(block_rows)),
            }
        )
        .withColumn("turn", (block % source_weight).cast("long"))
        .join(schedule_df, ["number", "turn"])
        .withColumn(
            "slot",
            (_div(block, source_weight) * total_weight).cast("long") + col("offset"),
        )
        .withColumn("position", col("slot") * block_rows + col("place") % block_rows)
        .withColumns(_window(block, source_weight, total_weight))
    )
    return unwrap_rows(
        mixed_df,
        "position",
        "slot",
        "source_block",
        "release",
        "deadline",
        "epoch",
        "target_weight",
    )


def _schedule_sources(
    parts: Sequence[int], block_counts: Sequence[int], stop: int
) -> Iterator[int]:
    """Yield the source index for each slot before `stop`, resuming from the per-source `block_counts`.

    Uses earliest-deadline-first scheduling, with ties broken by the lowest source index.
    """
    period, ready_heap = sum(parts), []
    pending_heap = sorted(
        (block * period // parts[index], index, block)
        for index, block in enumerate(block_counts)
    )
    for slot in range(sum(block_counts), stop):
        while pending_heap and pending_heap[0][0] <= slot:
            _, index, block = heapq.heappop(pending_heap)
            heapq.heappush(
                ready_heap, (-(-(block + 1) * period // parts[index]), index, block)
            )
        _, index, block = heapq.heappop(ready_heap)
        heapq.heappush(
            pending_heap, ((block + 1) * period // parts[index], index, block + 1)
        )
        yield index


def _quotas(parts: Sequence[int], total_rows: int, block_rows: int) -> list[int]:
    """Return each source's row count within the first `total_rows` rows. The last block may be partial."""
    full_blocks, remainder = divmod(total_rows, block_rows)
    counts = count_blocks_before(parts, [full_blocks, full_blocks + bool(remainder)])
    return [
        full * block_rows + (started - full) * remainder
        for full, started in zip(*counts, strict=True)
    ]


def _window(
    block: Column, source_weight: Column, total_weight: Column
) -> dict[str, Column]:
    """Return the `deadline` and `release` slots that bound a block's scheduling window."""
    deadline = _div((block + 1) * total_weight + source_weight - 1, source_weight)
    return {"deadline": deadline, "release": _div(block * total_weight, source_weight)}


def _slot_assignments(
    spark: SparkSession, parts: Sequence[int], length: int
) -> DataFrame:
    """Map each slot `offset` below `length` to a source index (`number`) and that source's block index (`turn`)."""
    if length <= MAX_LISTED_SLOTS:
        slots_df = literal_rows(spark, period_slots(parts, length), "array<long>")
        return broadcast(
            slots_df.select("number", posexplode("value").alias("turn", "offset"))
        )
    return ScratchDir(spark).keep(_distributed_slot_assignments(spark, parts, length))


def _distributed_slot_assignments(
    spark: SparkSession, parts: Sequence[int], length: int
) -> DataFrame:
    """Compute a long schedule in parallel. Each task simulates one segment from its exact initial block counts."""
    num_tasks = min(
        get_shuffle_partitions(spark), _MAX_START_COUNTS // len(parts), length
    )
    bounds = [length * task // num_tasks for task in range(num_tasks + 1)]
    first = array_literal(bounds, "long")[col("id")]
    last = array_literal(bounds, "long")[col("id") + 1] - 1
    start_counts = array_literal(
        list(count_blocks_before(parts, bounds[:-1])), "array<long>"
    )[col("id")]
    entry_type = "struct<number: int, turn: long, offset: long>"

    def build_block(block: Column, source_index: Column) -> Column:
        window = _window(
            block,
            array_literal(parts, _INTEGER_WEIGHT_TYPE)[source_index],
            lit(Decimal(sum(parts))),
        )
        return _struct(
            deadline=window["deadline"],
            number=source_index,
            release=window["release"],
            turn=block,
        )

    def assign_slot(state: Column, slot: Column) -> Column:
        def schedule_block(block: Column) -> Column:
            new_head = build_block(block["turn"] + 1, block["number"])
            heads = transform(
                state["heads"],
                lambda head, i: when(i == block["number"], new_head).otherwise(head),
            )
            entry = _struct(number=block["number"], turn=block["turn"], offset=slot)
            return _struct(heads=heads, turns=concat(state["turns"], array(entry)))

        next_block = array_min(
            F.filter(state["heads"], lambda head: head["release"] <= slot)
        )
        return transform(array(next_block), schedule_block)[0]

    # Appending copies the array, so accumulate assignments in small chunks.
    def assign_chunk(state: Column, start: Column) -> Column:
        return aggregate(
            sequence(start, least(start + _SLOTS_PER_CHUNK - 1, last)),
            _struct(heads=state["heads"], turns=array_literal([], entry_type)),
            assign_slot,
            lambda chunk: _struct(
                heads=chunk["heads"],
                pieces=concat(state["pieces"], array(chunk["turns"])),
            ),
        )

    init_state = _struct(
        heads=transform(start_counts, build_block),
        pieces=array_literal([], f"array<{entry_type}>"),
    )
    chunks = aggregate(
        sequence(first, last, lit(_SLOTS_PER_CHUNK)), init_state, assign_chunk
    )["pieces"]
    return (
        spark.range(0, num_tasks, 1, num_tasks)
        .select(explode(chunks).alias("piece"))
        .select(inline("piece"))
    )


def _salt_hot_keys(rows: DataFrame) -> DataFrame:
    """Salt hot `draw` keys per row. Salted rows are materialized so that task retries see the same values."""
    scratch = ScratchDir(rows.sparkSession)
    hot_keys = stage_rows(
        scratch,
        rows.groupBy("draw").count().filter(col("count") > MAX_ADJACENT_ROWS),
        ["draw"],
    ).keys
    if hot_keys.is_empty():
        return rows
    salted_df = hot_keys.matching(rows).withColumn(
        "draw", xxhash64("draw", monotonically_increasing_id())
    )
    return hot_keys.without(rows).union(scratch.keep(salted_df))


def _with_source_position(rows: DataFrame) -> DataFrame:
    """Add `place`, each row's zero-based position within its source when ordered by the `draw` hash.

    Each source is split into hash ranges in proportion to its size, so a large source is sorted by many tasks. There
    are only a few ranges per partition and source, regardless of row count. Ranges beyond the quota are filtered out
    before the shuffle.
    """
    rows = rows.withColumn(
        "range", shiftright((shiftright("draw", 33) + 2**30) * col("ranges"), 31)
    )
    offsets_df = compute_block_offsets(
        rows, ["number"], "range", {"rows": lit(1)}
    ).select("number", "range", "rows_before")
    range_window = Window.partitionBy("number", "range").orderBy("draw")
    return (
        rows.join(broadcast(offsets_df), ["number", "range"])
        .filter("rows_before < quota")
        .withColumn("place", col("rows_before") + row_number().over(range_window) - 1)
    )


def _struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _div(dividend: Column | str, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
