"""Write web pages as deduplicated WARC archives, and recover records from potentially corrupt archives.

Tasks stream files through Arrow file systems, so the directory must be on storage that Arrow can access: a shared
mount, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import io
import logging
import string
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from claimstrata.llm.frames import shuffle_cleanup
from claimstrata.llm.tasks import CHUNK_BYTES, Columns, map_partitions, rebatch, utf8
from claimstrata.llm.warc_format import (
    MAX_RECORD_BYTES,
    encode_record,
    find_split_bounds,
    salvage,
    sha1_label,
    split_http,
)
from claimstrata.operators.frames import create_literal_df
from claimstrata.operators.joins import lookup_join
from claimstrata.sources.filesystem import Location
from claimstrata.sources.scratch import ScratchDir

log = logging.getLogger(__name__)

# WARC extension fields that link a record to its page.
PAGE_ID_FIELD = "Page-ID"
ORIGINAL_ID_FIELD = "Refers-To-Page-ID"

# Minimum size of an input split.
MIN_SPLIT_BYTES = 64 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_FIELDS = (
    "path string, offset long, length long, damage string, record_type string, "
    "headers map<string, string>, http_headers map<string, string>, payload binary"
)
_SPLIT_FIELDS = "path string, start long, stop long"
_BUFFER_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> int:
    """Write one record per row to a new or empty directory, one file per task, and return the record count.

    The payload is the UTF-8 encoded page, or empty if the page is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id is written as a response record, and the
    others as revisit records that refer to it. Duplicate rows each produce a record. A page without an id is always
    a response, a missing URL becomes `about:blank`, and whitespace in a URL is percent-encoded. Other columns are
    ignored.

    Each file is renamed to its final name only once complete, and a retried task overwrites its own file.

    Raises:
        FileExistsError: The directory is not empty.
    """
    spark = pages.sparkSession
    target = Location(pages.sparkSession, folder)
    if any(target.names()):
        raise FileExistsError(f"{folder} is not empty.")
    target.file_system.mkdirs(target.hadoop_path)
    payloads = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        utf8(html_col).alias("payload"),
    )
    can_deduplicate = isnotnull("id") & (octet_length("payload") >= min_revisit_bytes)
    payloads = payloads.withColumn(
        "digest", when(can_deduplicate, unhex(sha2("payload", 256)))
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with shuffle_cleanup(spark), ScratchDir(spark) as scratch:
        digest_index = scratch.keep(payloads.drop("payload"))
        originals = scratch.keep(
            digest_index.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.min(struct("id", "url")).alias("original"), count("*").alias("copies")
            )
            .filter("copies > 1")
            .drop("copies")
        )
        records = lookup_join(
            payloads, originals, "digest", keys_from=digest_index
        ).drop("digest")
        record_counts = map_partitions(
            records, partial(_write_file, target.uri, date, compress), "records long"
        )
        return record_counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    min_piece_bytes: int = MIN_SPLIT_BYTES,
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under a directory, with one row per valid record or corrupt range (gap).

    Every row has the `path`, `offset` and `length` of its byte range. A gap has its error message in `damage` and is
    also logged. A record has its `record_type`, its `headers` and `http_headers` keyed by lowercase name, and its
    `payload`. A record is valid if its gzip checksum, version line, mandatory fields, length and block digest pass
    validation and it does not exceed `max_record_bytes`. A file gzipped as a whole may be any size; if it is
    truncated, the records before that point are validated by their block digests. Empty files and directories
    produce no rows.

    A file larger than twice the per-core share of the total bytes is divided into splits that are read in parallel.
    Finding the split boundaries takes an extra pass over that file, and the result matches a single-task read.
    """
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    splits = files.selectExpr(
        "_metadata.file_path AS path", "0L AS start", "length AS stop"
    )
    total_bytes, max_file_bytes = (
        splits.agg(F.sum("stop"), F.max("stop")).fillna(0).first()
    )
    piece_bytes = max(
        total_bytes // spark.sparkContext.defaultParallelism + 1, min_piece_bytes
    )
    if max_file_bytes > 2 * piece_bytes:
        is_large = col("stop") > 2 * piece_bytes
        file_sizes = dict(splits.filter(is_large).select("path", "stop").collect())
        large_file_splits = list(
            _plan_splits(spark, file_sizes, piece_bytes, max_record_bytes)
        )
        splits = splits.filter(~is_large).union(
            create_literal_df(spark, large_file_splits, _SPLIT_FIELDS)
        )
    return map_partitions(
        splits, partial(_read_splits, max_record_bytes), _ENTRY_FIELDS
    )


def salvage_archives(
    spark: SparkSession, folder: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the valid records and the log of quarantined gaps to a new directory in one pass, and return both."""
    entries = read_archives(spark, folder).withColumn(
        "kind", expr("IF(damage IS NULL, 'record', 'gap')")
    )
    entries.write.partitionBy("kind").parquet(output_path)
    stored_entries = spark.read.schema(entries.schema).parquet(output_path)
    gaps = stored_entries.filter("kind = 'gap'").select(
        "path", "offset", "length", "damage"
    )
    return stored_entries.filter("kind = 'record'").drop("kind", "damage"), gaps


def _file_system(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_file(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    pages = (
        page
        for batch in rebatch(batches, "payload", CHUNK_BYTES)
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task, (file_system, path) = TaskContext.get(), _file_system(folder)
    file_name = f"part-{task.partitionId():05d}.warc{'.gz' if compress else ''}"
    temp_path = f"{path}/_{file_name}.{task.taskAttemptId()}"
    num_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_page_record(page, date, compress))
            num_records += 1
    file_system.move(temp_path, f"{path}/{file_name}")
    yield [[num_records]]


def _page_record(page: dict[str, Any], date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = sha1_label(page["payload"])
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: _escape_field_value(page["id"]),
    }
    if original is None or original["id"] == page["id"]:
        return encode_record(fields, http_header + payload, compress)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        ORIGINAL_ID_FIELD: _escape_field_value(original["id"]),
    }
    return encode_record(fields | revisit_fields, http_header, compress)


def _record_id(page: dict[str, Any], digest: str, date: str) -> str:
    """Build a deterministic record id, so a revisit can refer to an original written by any task."""
    name = f"{page['id']} {_target_uri(page)} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict[str, Any]) -> str:
    return _escape_field_value(page["url"]) or "about:blank"


def _escape_field_value(value: object) -> str | None:
    """Percent-encode anything that could end the header line or be mistaken for the start of a record."""
    return (
        None
        if value is None
        else quote(str(value), safe=string.punctuation).replace("WARC/1.", "WARC/1%2E")
    )


def _open(uri: str) -> BinaryIO:
    file_system, path = _file_system(uri)
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _plan_splits(
    spark: SparkSession,
    file_sizes: Mapping[str, int],
    piece_bytes: int,
    max_record_bytes: int,
) -> Iterator[tuple[str, int, int]]:
    """Yield splits that cover the files, a few per core, aligned to the record boundaries of a sequential read.

    Each task scans forward from the first record in its range. That record may be nested in another's payload, so a
    split is used only if the previous split ends at its start. End offsets at which no split starts are scanned in
    another round.
    """
    find_bounds = partial(_find_bounds, piece_bytes, max_record_bytes)
    pending_starts = {
        (uri, start)
        for uri, size in file_sizes.items()
        for start in range(0, size, piece_bytes)
    }
    stops: dict[tuple[str, int], int] = {}
    while pending_starts:
        bounds = map_partitions(
            create_literal_df(spark, sorted(pending_starts), "path string, start long"),
            find_bounds,
            _SPLIT_FIELDS,
        )
        new_stops = {(uri, start): stop for uri, start, stop in bounds.collect()}
        stops |= new_stops
        pending_starts = {
            (uri, stop)
            for (uri, _), stop in new_stops.items()
            if stop < file_sizes[uri]
        } - stops.keys()
    for uri, size in file_sizes.items():
        start = 0
        while start < size:
            yield uri, start, stops[uri, start]
            start = stops[uri, start]


def _find_bounds(
    piece_bytes: int, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for uri, start in (row.values() for batch in batches for row in batch.to_pylist()):
        with _open(uri) as stream:
            bounds = find_split_bounds(
                stream,
                start,
                (start // piece_bytes + 1) * piece_bytes,
                max_record_bytes,
            )
        if bounds:
            yield [[value] for value in (uri, *bounds)]


def _read_splits(
    max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri, start, stop in (
        split.values() for batch in batches for split in batch.to_pylist()
    ):
        for row, row_bytes in _read_split_rows(uri, start, stop, max_record_bytes):
            rows.append(row)
            buffered_bytes += row_bytes
            if buffered_bytes >= CHUNK_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _read_split_rows(
    uri: str, start: int, stop: int, max_record_bytes: int
) -> Iterator[tuple[tuple[Any, ...], int]]:
    """Yield each entry of a file split as a row, along with its approximate size in memory."""
    with _open(uri) as stream:
        for offset, length, fields, block, error in salvage(
            stream, max_record_bytes, start=start, stop=stop
        ):
            if error:
                log.warning(
                    "Quarantined %d bytes at offset %d of %s: %s",
                    length,
                    offset,
                    uri,
                    error,
                )
                yield (uri, offset, length, error, None, None, None, None), len(uri)
            else:
                row = (
                    uri,
                    offset,
                    length,
                    None,
                    fields["warc-type"],
                    fields,
                    *split_http(fields, block),
                )
                yield row, len(block) + sum(map(len, fields.values()))
