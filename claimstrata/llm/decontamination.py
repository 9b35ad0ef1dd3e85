"""Detect evaluation benchmark contamination in training text using an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from functools import cached_property, partial
from typing import Any

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    get,
    octet_length,
    sort_array,
    struct,
    zip_with,
)

from claimstrata.llm.frames import ROW, rows_where, unwrap_rows, wrap_rows
from claimstrata.llm.tasks import Columns, per_text, utf8
from claimstrata.sources.scratch import ScratchDir

# Maximum bytes of benchmark text per automaton. A task needs about 80 times this much memory.
MAX_BENCHMARK_BYTES = 8 * 2**20

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMAL_BYTES = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_BYTES_PER_ITEM = 16

# Match results per text, as ascending arrays: the item IDs, and each matched word's index, start and end offset.
_FINDING_COLUMNS = ("item_ids", "places", "starts", "ends")


class Benchmark:
    """A set of evaluation items that must not appear in training text.

    Items and texts are compared word by word, after lowercasing A-Z and removing ASCII punctuation. Each item is
    split into sliding windows of `window` words. A shorter item forms a single window, and an item with no words
    has none. Items with a null ID still match but are omitted from `item_ids`. Duplicate items count once.

    Args:
        texts: The columns to build windows from, such as a question and its answer.
        max_bytes: Maximum bytes of text per automaton. A larger benchmark is split into shards of this size, and
            the documents are scanned once per shard. This does not affect the results.

    Raises:
        ValueError: A single item exceeds `max_bytes`.
    """

    def __init__(
        self,
        items: DataFrame,
        window: int = 10,
        item_id: str = "item_id",
        texts: Sequence[str] = ("text",),
        max_bytes: int = MAX_BENCHMARK_BYTES,
    ) -> None:
        if window < 1:
            raise ValueError("A window needs at least one word.")
        items = items.select(
            col(item_id).alias("id"), explode(array(*map(utf8, texts))).alias("text")
        )
        items = items.withColumn("size", octet_length("text") + _BYTES_PER_ITEM)
        max_item_bytes = items.agg(F.max("size")).first()[0] or 0
        if max_item_bytes > max_bytes:
            raise ValueError(
                f"An item takes {max_item_bytes:,} bytes, and one automaton may hold {max_bytes:,}."
            )
        self._items = items.distinct()
        self._window = window
        self._max_bytes = max_bytes

    def scan(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add four contamination columns without a shuffle, replacing existing columns of the same name.

        `n_words` is the word count and `n_hit` is the number of words covered by a matching window. `item_ids` holds
        the sorted IDs of the matching items. `spans` holds the ranges of consecutive matched words, as zero-based
        `start` and exclusive `end` character offsets into the original text. A null text has zero words.
        """
        findings_df = self._in_passes(
            wrap_rows(docs), col(f"{ROW}.{text}"), _with_findings
        )
        findings_df = findings_df.withColumns(
            {"n_hit": F.size("places").cast("long"), "spans": _spans()}
        )
        return unwrap_rows(findings_df, "n_words", "n_hit", "item_ids", "spans")

    def drop_contaminated(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Drop rows whose text contains a benchmark window, leaving the other rows unchanged."""
        return self._in_passes(
            docs,
            text,
            partial(rows_where, condition=lambda result: F.size(result["places"]) == 0),
        )

    def _in_passes(
        self,
        rows: DataFrame,
        text: Column | str,
        apply_findings: Callable[[DataFrame, Column], DataFrame],
    ) -> DataFrame:
        """Apply each shard's findings, materializing rows between passes so a task holds only one automaton."""
        spark = rows.sparkSession
        id_type = self._items.schema["id"].dataType.simpleString()
        schema = f"n_words long, item_ids array<{id_type}>, places array<int>, starts array<int>, ends array<int>"
        previous_scratch, matcher = nullcontext(), None
        for shard in self._parts():
            if matcher is not None:
                current_scratch = ScratchDir(spark)
                with previous_scratch:
                    rows = current_scratch.keep(rows)
                previous_scratch = current_scratch
                matcher.destroy()
            matcher = spark.sparkContext.broadcast(_Matcher(shard, self._window))
            rows = apply_findings(
                rows, per_text(spark, text, partial(_scan_chunk, matcher), schema)
            )
        return rows

    def _parts(self) -> Iterator[list[tuple[Any, bytes]]]:
        """Yield the items in one or more shards of at most `max_bytes`, fetching one partition at a time."""
        shard, remaining_bytes = [], self._max_bytes
        for item_id, text, size in self._items.toLocalIterator():
            if size > remaining_bytes:
                yield shard
                shard, remaining_bytes = [], self._max_bytes
            shard.append((item_id, text))
            remaining_bytes -= size
        yield shard


def _with_findings(rows: DataFrame, findings: Column) -> DataFrame:
    """Add the findings to the wrapped rows as columns, merging them with findings from earlier passes."""
    arrays = {name: col("found")[name] for name in _FINDING_COLUMNS}
    if "places" in rows.columns:
        arrays = {
            name: sort_array(array_union(name, column))
            for name, column in arrays.items()
        }
    aliased_columns = [column.alias(name) for name, column in arrays.items()]
    return rows.withColumn("found", findings).select(
        ROW, "found.n_words", *aliased_columns
    )


def _spans() -> Column:
    """Build an expression that merges consecutive matched words into character spans."""
    word_indices = col("places")

    def filter_boundaries(offset_col: str, step: int) -> Column:
        return F.filter(
            offset_col,
            lambda _, i: ~get(word_indices, i + step).eqNullSafe(
                word_indices[i] + step
            ),
        )

    return zip_with(
        filter_boundaries("starts", -1),
        filter_boundaries("ends", 1),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _scan_chunk(matcher: Broadcast[_Matcher], texts: pa.Array) -> Columns:
    return list(zip(*map(matcher.value.scan, texts.to_pylist())))


class _Matcher:
    """Aho-Corasick matcher whose automaton is built once per worker process.

    Indexing every window would store each word `window` times, so the automaton indexes non-overlapping segments
    of half a window instead. Every window contains a complete segment, so an exact lookup of the candidate windows
    around each segment match finds all matching windows.
    """

    def __init__(self, items: list[tuple[Any, bytes]], window: int) -> None:
        self._items, self._window = items, window

    def scan(
        self, text: bytes
    ) -> tuple[int, list[Any], list[int], list[int], list[int]]:
        """Return the word count, followed by one list for each of `_FINDING_COLUMNS`."""
        words = _split_words(text)
        hit_indices: set[int] = set()
        item_ids: set[Any] = set()
        for start, stop in set(self._possible_windows(words)):
            if matched_ids := self._owners.get(b" ".join(words[start:stop])):
                hit_indices.update(range(start, stop))
                item_ids.update(matched_ids)
        return (
            len(words),
            sorted(item_ids - {None}),
            sorted(hit_indices),
            *_character_offsets(text, hit_indices),
        )

    def _possible_windows(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Yield candidate word ranges: each matched segment (possibly a short item) and every window containing it."""
        if not self._owners:
            return
        line, offset, stop = _join_words(words), 0, 0
        for match_end, size in self._automaton.iter(line):
            stop = stop + line.count(" ", offset, match_end)
            offset = match_end
            yield stop - size, stop
            for start in range(
                max(stop - self._window, 0),
                min(stop - size, len(words) - self._window) + 1,
            ):
                yield start, start + self._window

    @cached_property
    def _owners(self) -> dict[bytes, list[Any]]:
        """Inverted index from each window to the IDs of the items that contain it."""
        ids_by_window = defaultdict(list)
        for item_id, text in self._items:
            words = _split_words(text)
            size = min(self._window, len(words)) or 1
            for window in {
                b" ".join(words[start : start + size])
                for start in range(len(words) - size + 1)
            }:
                ids_by_window[window].append(item_id)
        return ids_by_window

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for _, text in self._items:
            words = _split_words(text)
            size = (
                (self._window + 1) // 2
                if len(words) >= self._window
                else len(words) or 1
            )
            for start in range(0, len(words) - size + 1, size):
                automaton.add_word(_join_words(words[start : start + size]), size)
        automaton.make_automaton()
        return automaton


def _split_words(text: bytes) -> list[bytes]:
    return bytes(text).translate(_NORMAL_BYTES).split()


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with single spaces so only whole words match, decoding each byte as one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _character_offsets(
    text: bytes, word_indices: set[int]
) -> tuple[list[int], list[int]]:
    """Return the start and end character offsets in the original text of the words at `word_indices`."""
    words = _WORD.finditer(text.decode(errors="replace")) if word_indices else ()
    matched_words = [word for index, word in enumerate(words) if index in word_indices]
    return [word.start() for word in matched_words], [
        word.end() for word in matched_words
    ]
