"""Test that output table writes are atomic and never lose or duplicate rows."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, lit

from riskloom.sources import files, tables
from riskloom.sources.readers import read_table
from riskloom.sources.tables import Table
from tests.support import assert_rows, create_df


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, "k string, v int")


def test_reader_keeps_snapshot_when_table_is_replaced(table, rows):
    snapshot_df = table.replace(rows(("a", 1))).read()
    assert_rows(table.replace(rows(("b", 2))).read(), [("b", 2)])
    assert_rows(snapshot_df, [("a", 1)])
    assert len(table.superseded()) == 1


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows(("a", 1)))
    failing_df = spark.range(8).select(
        lit("b").alias("k"), expr("int(1 / (id - 5))").alias("v")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df)
    assert_rows(table.read(), [("a", 1)])
    assert_rows(table.append(rows(("c", 3))).read(), [("a", 1), ("c", 3)])


def test_uncommitted_data_is_not_visible(table, rows, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr("riskloom.sources.files.write_text", lambda *_: None)
        table.replace(rows(("a", 1)))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(FileNotFoundError):
        read_table(table.spark, table.path, rows().schema)


def test_rejects_incompatible_write_modes(table, rows):
    table.upsert(rows(("a", 1)), ["k"])
    with pytest.raises(ValueError, match="last written by upsert"):
        table.append(rows(("a", 2)))
    assert_rows(table.replace(rows(("b", 3))).read(), [("b", 3)])


def test_append_is_idempotent_per_batch_id(table, rows):
    table.append(rows(("a", 1)), batch=0).append(rows(("a", 1)), batch=0).append(
        rows(("b", 2)), batch=1
    )
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_upsert_handles_inserts_updates_deletes_and_null_keys(table, rows):
    table.replace(rows(("a", 1), ("b", 1), (None, 1)))
    table.upsert(rows(("a", 2), ("c", 2), (None, 2)), ["k"])
    table.upsert(rows(("a", 3), ("b", 0), ("c", 0)), ["k"], drop=col("v") == 0)
    assert_rows(table.read(), [("a", 3), (None, 2)])


def test_ordered_upsert_keeps_highest_ordering_value_across_compactions(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "UPSERTS_PER_COMPACTION", 2)
    for value in (5, 9, 1, 2, 3):
        table.upsert(rows(("a", value), (f"k{value}", value)), ["k"], order=["v"])
    assert_rows(
        table.read(), [("a", 9), *((f"k{value}", value) for value in (5, 9, 1, 2, 3))]
    )
    assert len(table.superseded()) == 3


def test_small_upserts_do_not_compact_large_table(spark, table, rows, monkeypatch):
    monkeypatch.setattr(tables, "UPSERTS_PER_COMPACTION", 1)
    table.replace(spark.range(50_000).selectExpr("string(id) AS k", "int(id) AS v"))
    for value in range(3):
        table.upsert(rows(("7", value)), ["k"])
    assert table.superseded() == []
    assert_rows(table.read().filter("k IN ('7', '8')"), [("7", 2), ("8", 8)])


def test_empty_write_preserves_schema(table, rows):
    assert table.replace_partitions(rows(), "k").read().dtypes == [
        ("k", "string"),
        ("v", "int"),
    ]


def test_rejects_write_to_plain_parquet_directory(table, rows):
    rows(("a", 1)).write.parquet(table.path)
    paths_before = sorted(Path(table.path).iterdir())
    with pytest.raises(FileExistsError):
        table.replace(rows(("b", 2)))
    assert sorted(Path(table.path).iterdir()) == paths_before


def test_plain_path_contains_current_rows_for_every_write_mode(spark, tmp_path, rows):
    appended, upserted, partitioned = (
        Table(spark, str(tmp_path / name)) for name in "aup"
    )
    appended.replace(rows(("old", 0))).replace(rows(("a", 1))).append(rows(("b", 2)))
    upserted.replace(rows(("a", 1), ("b", 0)), bucket_by="k").upsert(
        rows(("b", 2)), ["k"]
    )
    partitioned.replace_partitions(rows(("a", 1), ("b", 0)), "k").replace_partitions(
        rows(("b", 2)), "k"
    )
    for table in (appended, upserted, partitioned):
        assert_rows(spark.read.parquet(table.plain_path()), [("a", 1), ("b", 2)])


def test_commit_overhead_stays_low_as_history_grows(table, rows, monkeypatch):
    table.append(rows(("a", 1)), batch=0)
    first_manifest = Path(table.path, "_commits/00000001").read_text()
    call_counts = {}
    for num_commits in (50, 5000):
        for commit_number in range(2, num_commits):
            manifest_path = Path(table.path, f"_commits/{commit_number:08d}")
            if not manifest_path.exists():
                manifest_path.write_text(
                    first_manifest.replace('"number": 1', f'"number": {commit_number}')
                )
        with monkeypatch.context() as patch:
            patch.setattr(files, "_matches", listing_spy := Mock(wraps=files._matches))
            patch.setattr(files, "exists", exists_spy := Mock(wraps=files.exists))
            table.append(rows(("b", num_commits)), batch=num_commits)
        call_counts[num_commits] = listing_spy.call_count, exists_spy.call_count
    assert call_counts[50][0] == call_counts[5000][0] == 0 and call_counts[5000][1] < 40
    assert (
        Path(table.path, "_commits/00005000").stat().st_size < len(first_manifest) + 30
    )
