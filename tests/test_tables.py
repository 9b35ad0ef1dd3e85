"""Tests for partitioned tables, the month manifest and scratch directories."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from claimstrata.operators.frames import create_literal_df
from claimstrata.operators.keysets import KeySet
from claimstrata.operators.partitions import in_partitions
from claimstrata.session import session_options
from claimstrata.sources.manifest import MonthManifest
from claimstrata.sources.scratch import ScratchDir, get_checkpoint_dir
from claimstrata.sources.table import Table
from tests.support import assert_same_rows, list_data_files, plan_of, rows_of

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
SCHEMA = "id string, claim_month date, amount int"
EXISTING_ROWS = [("a", JANUARY, 1), ("b", FEBRUARY, 2), ("c", None, 3)]


@pytest.fixture
def rows(spark):
    return lambda *records: create_literal_df(spark, records, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    seeded_table = Table(spark, str(tmp_path / "table"))
    seeded_table.overwrite(rows(*EXISTING_ROWS))
    return seeded_table


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_round_trip_preserves_rows_and_column_order(spark, tmp_path, rows, file_format):
    table = Table(spark, str(tmp_path), file_format=file_format)
    assert not table.exists()
    table.overwrite(rows(*EXISTING_ROWS))
    assert table.exists() and table.read().dtypes == rows().dtypes
    assert_same_rows(table.read(), EXISTING_ROWS)
    assert_same_rows(
        table.read([JANUARY, MARCH, None]), [EXISTING_ROWS[0], EXISTING_ROWS[2]]
    )
    assert rows_of(table.read([])) == []


def test_overwrite_replaces_all_rows_and_schema(spark, table):
    table.overwrite(
        create_literal_df(spark, [(MARCH, True)], "claim_month date, flag boolean")
    )
    assert rows_of(table.read()) == [(MARCH, True)]
    assert rows_of(spark.read.parquet(table.path)) == [(True, MARCH)]


def test_save_modes(table, rows):
    table.write(rows(("x", MARCH, 0)), "ignore")
    table.write(rows(("d", JANUARY, 4)), "append")
    with pytest.raises(FileExistsError):
        table.write(rows(), "error")
    assert_same_rows(table.read(), [*EXISTING_ROWS, ("d", JANUARY, 4)])


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    table, rows
):
    february_files = list_data_files(f"{table.path}/claim_month=2025-02-01")
    table.replace_partitions(rows(("d", MARCH, 4)), [JANUARY, MARCH, None])
    assert_same_rows(table.read(), [EXISTING_ROWS[1], ("d", MARCH, 4)])
    assert list_data_files(f"{table.path}/claim_month=2025-02-01") == february_files


def test_cleared_partition_is_not_listed_or_rewritten_until_repopulated(table, rows):
    table.replace_partitions(rows(), [JANUARY])
    assert table.partitions() == ["2025-02-01", None]
    january_files = list_data_files(f"{table.path}/claim_month=2025-01-01")
    table.overwrite(rows(*EXISTING_ROWS[1:]))
    assert list_data_files(f"{table.path}/claim_month=2025-01-01") == january_files
    table.write(rows(EXISTING_ROWS[0]), "append")
    assert table.partitions() == ["2025-01-01", "2025-02-01", None]


def test_unpartitioned_table_applies_writer_options_and_rejects_delete(
    spark, tmp_path, rows
):
    table = Table(
        spark,
        str(tmp_path),
        (),
        options={"compression": "gzip", "maxRecordsPerFile": 1},
    )
    for _ in range(2):
        table.overwrite(rows(*EXISTING_ROWS))
    assert [
        name.endswith(".gz.parquet") and "/" not in name
        for name in list_data_files(tmp_path)
    ] == [True] * 3
    assert_same_rows(table.read(), EXISTING_ROWS)
    with pytest.raises(ValueError, match="needs partitions or buckets"):
        table.delete(KeySet(rows(EXISTING_ROWS[0]).select("id")))


def test_bucketing_is_enabled_and_persisted_for_large_source(
    spark, tmp_path, table, monkeypatch
):
    monkeypatch.setattr("claimstrata.sources.table.SOURCE_BYTES_PER_BUCKET", 500)
    writer, reader = (
        Table(spark, str(tmp_path / "large"), bucket_by=["id"]) for _ in range(2)
    )
    writer.size_for(table.read())
    writer.overwrite(table.read())
    assert (
        all("/key_bucket=" in folder for folder in reader.folders())
        and len(reader.folders()) == 3
    )
    assert_same_rows(reader.read(), EXISTING_ROWS)


def test_delete_without_broadcast_shuffles_unchanged_rows_once(
    spark, nothing_fits, tmp_path, monkeypatch
):
    existing_df = spark.range(4000).selectExpr(
        "string(id) AS id", "DATE '2025-01-01' AS claim_month", "1 AS wide"
    )
    table = Table(spark, str(tmp_path), bucket_by=["id"], buckets=8)
    deletes_df = existing_df.filter("id % 10 = 0")
    table.overwrite(existing_df)
    plans, save = [], Table._save
    monkeypatch.setattr(
        Table,
        "_save",
        lambda self, df, mode: (plans.append(plan_of(df)), save(self, df, mode)),
    )
    table.delete(KeySet(deletes_df.select("id")))
    (plan,) = plans
    assert len(re.findall(r"\) Exchange\nInput.*wide", plan)) == 1
    assert len(list_data_files(tmp_path)) == 8 and table.read().count() == 3600


@pytest.mark.parametrize(
    ("months", "message"), [([], "at least one"), ([JANUARY], "outside")]
)
def test_replace_partitions_rejects_empty_target_list_or_rows_outside_targets(
    table, rows, months, message
):
    with pytest.raises(ValueError, match=message):
        table.replace_partitions(
            rows(("d", JANUARY, 4), ("e", FEBRUARY, 5)).repartition(2), months
        )
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.overwrite(
            table.read().withColumn(
                "amount", expr("IF(id = 'b', raise_error('lost'), 0)")
            )
        )
    assert_same_rows(table.read(), EXISTING_ROWS)


def test_merge_moves_row_across_partitions_and_is_idempotent(table, rows):
    february_files = list_data_files(f"{table.path}/claim_month=2025-02-01")
    updates_df = rows(("a", MARCH, 7))
    for _ in range(2):
        table.merge(updates_df, KeySet(updates_df.select("id")))
        assert_same_rows(table.read(), [("a", MARCH, 7), *EXISTING_ROWS[1:]])
    assert list_data_files(f"{table.path}/claim_month=2025-02-01") == february_files


def test_interrupted_commit_blocks_reads_and_writes_until_partition_is_restored(
    table, rows
):
    january_dir = Path(table.path, "claim_month=2025-01-01")
    staging_dir = Path(table.path, ".spark-staging-1")
    staging_dir.mkdir()
    staged_partition = january_dir.rename(staging_dir / january_dir.name)
    df = rows(("d", JANUARY, 4))
    for operation in (
        table.read,
        lambda: table.write(df, "append"),
        lambda: table.merge(df, KeySet(df.select("id"))),
    ):
        with pytest.raises(OSError, match="Move claim_month=2025-01-01 back"):
            operation()
    staged_partition.rename(january_dir)
    table.merge(df, KeySet(df.select("id")))
    assert_same_rows(table.read(), [*EXISTING_ROWS, ("d", JANUARY, 4)])


def test_partial_write_rejects_schema_change(table, rows):
    with pytest.raises(ValueError, match="has the columns"):
        table.replace_partitions(rows(EXISTING_ROWS[0]).drop("amount"), [JANUARY])


def test_append_batch_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.append_batch(rows(*EXISTING_ROWS), batch_id)
    assert_same_rows(table.read(), EXISTING_ROWS * 2)


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).overwrite(rows(*EXISTING_ROWS))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_reading_missing_table_raises_actionable_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run the job"):
        Table(spark, str(tmp_path / "missing")).read()


@pytest.mark.parametrize(
    ("kind", "wanted", "other"),
    [
        ("date", JANUARY, MARCH),
        ("timestamp_ntz", datetime(2025, 1, 1, 6), datetime(2025, 1, 1)),
        ("string", "it's", "it"),
    ],
)
def test_partition_predicate_accepts_typed_values(spark, kind, wanted, other):
    df = create_literal_df(spark, [(wanted,), (other,), (None,)], f"value {kind}")
    assert rows_of(df.filter(in_partitions("value", [wanted, wanted]))) == [(wanted,)]
    assert rows_of(df.filter(~in_partitions("value", [wanted, None]))) == [(other,)]


def test_manifest_sorts_deduplicates_and_preserves_existing_months(spark, tmp_path):
    manifest = MonthManifest(spark, str(tmp_path / "months.json"))
    assert manifest.read() == []
    manifest.add([FEBRUARY])
    manifest.add([None, "2025-02-01", JANUARY])
    assert manifest.read() == ["2025-01-01", "2025-02-01", None]
    assert manifest.months() == ["2025-01-01", "2025-02-01"]
    manifest.clear([JANUARY, None])
    assert manifest.read() == ["2025-02-01"]
    manifest.clear()
    assert manifest.read() == []


def test_scratch_dir_is_under_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    other_scratch = ScratchDir(spark)
    with ScratchDir(spark) as scratch:
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        materialized_df = scratch.keep(spark.range(3))
        assert materialized_df.count() == 3
        scratch.release(materialized_df)
        assert not list_data_files(scratch.path)
    assert not Path(scratch.path).exists() and Path(other_scratch.path).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_parquet_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, tmp_path, table, rows
):
    assert {name.split(".")[-2] for name in list_data_files(table.path)} == {"zstd"}
    with session_options(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        Table(spark, str(tmp_path / "own")).overwrite(rows(*EXISTING_ROWS))
    assert {name.split(".")[-2] for name in list_data_files(tmp_path / "own")} == {
        "snappy"
    }
