"""Round-trip and corruption recovery tests for WARC archives. All pages and file corruption are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from itertools import accumulate

import pytest

from claimstrata.llm import gzip_members, queries
from claimstrata.llm.warc import read_archives, salvage_archives, write_archives
from claimstrata.llm.warc_format import encode_record, salvage
from claimstrata.operators.frames import create_literal_df
from tests.llm.corpora import with_conflicting_columns, write_tables
from tests.support import assert_same_rows, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2031-01-01T00:00:00Z",
}
BLOCKS = [
    random.Random(seed).randbytes(size)
    for seed, size in enumerate([300, 40_000, 1, 500, 700])
]


def read(content: bytes, **options) -> tuple[list[bytes], list[tuple]]:
    """Return the valid blocks and the gaps (corrupt byte ranges), asserting that together they cover the file."""
    entries = list(salvage(io.BytesIO(content), **options))
    byte_ranges = sorted({entry[:2] for entry in entries})
    assert [0, *accumulate(length for _, length in byte_ranges)] == [
        *(offset for offset, _ in byte_ranges),
        len(content),
    ]
    gaps = [
        (entry.offset, entry.length, entry.damage) for entry in entries if entry.damage
    ]
    return [entry.block for entry in entries if not entry.damage], gaps


@pytest.mark.parametrize("compress", [True, False])
def test_corruption_drops_only_the_affected_record(compress):
    rng = random.Random(5)
    for _ in range(200):
        records = [encode_record(HEADER_FIELDS, block, compress) for block in BLOCKS]
        bad_idx = rng.choice([0, 1, 3, 4])
        record = records[bad_idx]
        offset = rng.randrange(len(records[bad_idx]) - 250, len(records[bad_idx]) - 20)
        flipped = (
            record[:offset] + bytes([record[offset] ^ 0x55]) + record[offset + 1 :]
        )
        truncated = record[: rng.randrange(1, len(record) - 4)]
        missing_prefix = record[rng.randrange(30, 200) :]
        records[bad_idx] = rng.choice(
            [
                flipped,
                truncated,
                missing_prefix,
                record[:offset] + b"\x1f\x8b\x08" + record[offset:],
            ]
        )
        blocks, gaps = read(b"".join(records))
        assert blocks == BLOCKS[:bad_idx] + BLOCKS[bad_idx + 1 :]
        assert [gap[:2] for gap in gaps] == [
            (sum(map(len, records[:bad_idx])), len(records[bad_idx]))
        ]


@pytest.mark.parametrize(
    ("length", "damage"),
    [
        (b"900", "block does not end at its length"),
        (b"9" * 12, "block is cut off"),
        (b"-1", "length is not a number"),
    ],
)
def test_invalid_content_length_does_not_drop_later_records(length, damage):
    first, *others = (
        encode_record(HEADER_FIELDS, block, compress=False) for block in BLOCKS
    )
    first = first.replace(b"Content-Length: 300", b"Content-Length: " + length)
    assert read(b"".join([first, *others])) == (BLOCKS[1:], [(0, len(first), damage)])


def test_reads_nested_records_as_payload_and_supports_multi_record_gzip_members():
    uncompressed = b"".join(
        encode_record(HEADER_FIELDS, block, compress=False) for block in BLOCKS
    )
    assert read(encode_record(HEADER_FIELDS, uncompressed, compress=False)) == (
        [uncompressed],
        [],
    )
    assert read(gzip.compress(uncompressed)) == (BLOCKS, [])
    assert read(b"") == ([], [])


def make_single_member_gzip(count: int, level: int = 6) -> tuple[list[bytes], bytes]:
    """Return random blocks and a single gzip member containing their WARC records."""
    blocks = [
        random.Random(seed).randbytes(500).hex().encode() for seed in range(count)
    ]
    return blocks, gzip.compress(
        b"".join(
            encode_record(HEADER_FIELDS, block, compress=False) for block in blocks
        ),
        level,
    )


def test_single_member_gzip_is_read_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(gzip_members, "PAGE_BYTES", 500_000)
    blocks, content = make_single_member_gzip(8000)
    assert read(content, max_bytes=2000) == (blocks, [])
    tracemalloc.start()
    assert sum(1 for _ in salvage(io.BytesIO(content))) == len(blocks)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < sum(map(len, blocks)) / 3


@pytest.mark.parametrize("page_bytes", [1, gzip_members.PAGE_BYTES])
@pytest.mark.parametrize("level", [0, 6])
def test_truncated_gzip_member_yields_earlier_records_once(
    monkeypatch, page_bytes, level
):
    monkeypatch.setattr(gzip_members, "PAGE_BYTES", page_bytes)
    (blocks, content), rng = make_single_member_gzip(300, level), random.Random(level)
    recovered, gaps = read(content[:-100])
    assert recovered == blocks[:-1] and [gap[2] for gap in gaps] == [
        "gzip member is cut off"
    ]
    for cutoff in rng.sample(range(len(content) // 2, len(content) - 100), 20):
        (*recovered, last), gaps = read(
            content[:cutoff] + encode_record(HEADER_FIELDS, b"next")
        )
        assert (
            recovered == blocks[: len(recovered)]
            and len(recovered) > 100
            and last == b"next"
            and len(gaps) == 1
        )


def test_truncated_gzip_member_drops_records_without_digest():
    uncompressed = b"".join(
        encode_record(HEADER_FIELDS, b"x" * 50, compress=False) for _ in range(9)
    )
    content = gzip.compress(uncompressed.replace(b"WARC-Block-Digest", b"Remark"))[:-10]
    assert read(content) == ([], [(0, len(content), "gzip member is cut off")])


@pytest.mark.parametrize("bare", [0, 2])
def test_missing_digest_in_truncated_gzip_member_does_not_drop_other_records(bare):
    records = [encode_record(HEADER_FIELDS, block, compress=False) for block in BLOCKS]
    records[bare] = records[bare].replace(b"WARC-Block-Digest", b"Remark")
    recovered, gaps = read(gzip.compress(b"".join(records))[:-100])
    assert recovered == BLOCKS[:bare] + BLOCKS[bare + 1 : -1]
    assert [gap[2] for gap in gaps] == [
        "record of a damaged gzip member has no digest",
        "gzip member is cut off",
    ]


@pytest.mark.parametrize("page_bytes", [1, gzip_members.PAGE_BYTES])
def test_corrupt_gzip_member_yields_all_records_with_valid_digest(
    monkeypatch, page_bytes
):
    monkeypatch.setattr(gzip_members, "PAGE_BYTES", page_bytes)
    blocks, intact = make_single_member_gzip(300)
    corrupted = gzip.compress(
        gzip.decompress(intact).replace(blocks[7], blocks[7][::-1])
    )
    recovered, gaps = read(
        corrupted[:-8] + intact[-8:] + encode_record(HEADER_FIELDS, b"next")
    )
    assert recovered == [*blocks[:7], *blocks[8:], b"next"]
    assert [gap[2] for gap in gaps] == [
        "block digest differs",
        "gzip member is corrupt",
    ]


def test_records_after_truncated_gzip_member_are_recovered_once():
    blocks, content = make_single_member_gzip(20, level=0)
    trailing_records = [
        encode_record(HEADER_FIELDS, b"x" * 99 * size, compress=size % 2 == 1)
        for size in range(1, 5)
    ]
    recovered, _ = read(b"".join([content[:3000], *trailing_records]))
    assert recovered == blocks[:2] + [b"x" * 99 * size for size in range(1, 5)]


def test_decompression_bomb_is_quarantined():
    gzip_bomb = encode_record(HEADER_FIELDS, bytes(10**6))
    actual = read(gzip_bomb + encode_record(HEADER_FIELDS, b"x"), max_bytes=1000)
    assert actual == ([b"x"], [(0, len(gzip_bomb), "gzip member is too large")])


@pytest.mark.parametrize("broadcast", [True, False])
def test_pages_round_trip_with_duplicate_payloads_as_revisits(
    spark, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_fits")
    htmls = [
        "<p>é</p>",
        None,
        "",
        "\r\n\r\nWARC/1.1\r\n",
        "x" * 5_000_000,
        *["<p>hot</p>"] * 40,
        "<p>é</p>",
    ]
    urls = [
        None,
        "",
        "http://a.example/ü b\r\nWARC-Type: x",
        "http://a.example/WARC/1.1",
    ]
    pages = [(100 - i, urls[i % 4], html) for i, html in enumerate(htmls)]
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in pages
            if (other_html or "").encode() == payload
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    assert_same_rows(
        queries.archived_pages(
            spark, write_tables(spark, tmp_path, pages=(PAGES_SCHEMA, pages))
        ),
        expected,
    )


def test_duplicate_rows_and_null_ids_are_responses_and_revisits_reference_originals(
    spark, tmp_path
):
    archive_dir = str(tmp_path / "an archive")
    pages = with_conflicting_columns(
        create_literal_df(
            spark,
            [(1, "u", "a"), (1, "u", "a"), (None, "v", "a"), (2, "w", "a")],
            PAGES_SCHEMA,
        )
    )
    assert write_archives(pages, archive_dir) == 4
    records = read_archives(spark, archive_dir)
    actual = records.selectExpr("headers['page-id']", "record_type", "payload")
    assert_same_rows(
        actual,
        [("1", "response", b"a")] * 2
        + [(None, "response", b"a"), ("2", "revisit", b"")],
    )
    referenced_ids = records.filter("record_type = 'revisit'").selectExpr(
        "headers['warc-refers-to']"
    )
    original_ids = records.filter("headers['page-id'] = 1").selectExpr(
        "headers['warc-record-id']"
    )
    assert rows_of(referenced_ids) * 2 == rows_of(original_ids)
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir)


def test_empty_input_writes_no_files(spark, tmp_path):
    assert (
        write_archives(create_literal_df(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    )
    assert read_archives(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("seed", range(4))
def test_split_read_of_large_file_matches_unsplit_read(spark, tmp_path, seed):
    rng = random.Random(seed)

    def make_record() -> bytes:
        return encode_record(
            HEADER_FIELDS,
            rng.randbytes(rng.randrange(900)),
            compress=rng.random() < 0.5,
        )

    def make_segment() -> bytes:
        nested = encode_record(
            HEADER_FIELDS, b"".join(make_record() for _ in range(12)), compress=False
        )
        return rng.choice(
            [
                make_record(),
                make_record()[:-30],
                rng.randbytes(2000),
                nested,
                make_single_member_gzip(4, level=0)[1],
            ]
        )

    (tmp_path / "large.warc").write_bytes(b"".join(make_segment() for _ in range(60)))
    (tmp_path / "small.warc").write_bytes(make_record())
    split_df = read_archives(spark, str(tmp_path), min_piece_bytes=1)
    unsplit_df = read_archives(spark, str(tmp_path))
    assert rows_of(split_df) == rows_of(unsplit_df)
    num_partitions = split_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions >= min(spark.sparkContext.defaultParallelism // 2, 4)


def test_large_file_without_split_points_is_read_whole(spark, tmp_path):
    blocks, content = make_single_member_gzip(200, level=0)
    (tmp_path / "one member.warc.gz").write_bytes(content)
    (tmp_path / "junk.warc").write_bytes(bytes(len(content)))
    actual = read_archives(spark, str(tmp_path), min_piece_bytes=1).select(
        "offset", "length", "payload"
    )
    assert_same_rows(actual, [(0, len(content), block) for block in [*blocks, None]])


def test_salvage_stores_records_and_logs_gaps(spark, tmp_path):
    pages = create_literal_df(
        spark, [(page_id, "u", "small") for page_id in range(5)], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(
        pages, str(tmp_path / "archives"), min_revisit_bytes=6, compress=False
    )
    (file,) = (tmp_path / "archives").iterdir()
    file.write_bytes(file.read_bytes().replace(b"small", b"smell", 1))
    records, gaps = salvage_archives(
        spark, str(file.parent), str(tmp_path / "salvaged")
    )
    assert (
        rows_of(records.select("record_type", "payload"))
        == [("response", b"small")] * 4
    )
    assert rows_of(gaps.drop("path")) == [
        (0, file.stat().st_size // 5, "block digest differs")
    ]
