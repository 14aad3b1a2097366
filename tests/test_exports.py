"""Tests for strict parsing, idempotent ingestion and merging of CSV exports. Malformed lines are synthetic."""

import csv
import gzip
import io
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from riskloom import schemas
from riskloom.functions import csv_fields
from riskloom.jobs import ledger as jobs
from riskloom.operators import customers, exports
from riskloom.sources.readers import read_export_lines, read_transactions
from riskloom.sources.tables import Table
from tests.support import (
    assert_rows,
    create_df,
    session_settings,
    stop_before_commit,
    write_parquet,
)

HEADER = "TransactionId,CustomerId,Amount,TransactionStartTime,FraudResult"


def write_export_file(directory: Path, file_name: str, *lines: str) -> str:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_text("\n".join((HEADER, *lines)) + "\n")
    return str(directory)


def evaluate(spark, function, texts) -> list:
    df = create_df(spark, enumerate(texts), "no int, text string").select(
        "no", function(col("text"))
    )
    return [value for _, value in sorted(df.collect())]


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(
        st.lists(st.text(" ,\"\\'aé余\t"), min_size=1, max_size=6),
        min_size=40,
        max_size=40,
    )
)
def test_split_line_round_trips_csv_writer_output(spark, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        assert (
            evaluate(spark, csv_fields.split_line, buffer.getvalue().split("\r\n")[:-1])
            == records
        )


def test_split_line_returns_null_for_malformed_quoting(spark):
    lines = ['a,"b', 'a,b"', 'a,"b"c', 'a, "b"', 'a,"b" ', '"""', 'a""b']
    assert evaluate(spark, csv_fields.split_line, lines) == [None] * len(lines)


def test_split_line_does_not_truncate_long_lines(spark):
    line = '"' + 'x""' * 200_000 + '"' + ",y" * 100_000
    assert evaluate(spark, csv_fields.split_line, [line]) == [
        ['x"' * 200_000] + ["y"] * 100_000
    ]


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            csv_fields.finite_number,
            {"+5": 5.0, "-1E3": -1000.0, ".5": 0.5, "7.": 7.0, "1e-999": 0.0},
            [
                "inf",
                "Infinity",
                "1e999",
                " 1",
                "1 ",
                "1d",
                "1f",
                "0x10",
                "1_0",
                "1,5",
                "--1",
                ".",
                "e5",
                "١",
            ],
        ),
        (
            csv_fields.integer,
            {"-2147483648": -(2**31), "007": 7},
            ["2147483648", "2.0", "1e1", " 1", "two"],
        ),
        (
            csv_fields.utc_time,
            {
                "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
                "2024-02-29T23:00:00-05:30": datetime(2024, 3, 1, 4, 30),
                "2024-01-01T00:00:00-00:30": datetime(2024, 1, 1, 0, 30),
                "2024-01-01T00:00:00+23:59": datetime(2023, 12, 31, 0, 1),
            },
            [
                "2023-02-29T00:00:00Z",
                "2024-01-01T24:00:00Z",
                "2024-01-01T23:59:60Z",
                "2024-01-01T00:00:00",
                "2024-01-01 00:00:00Z",
                "2024-01-01T00:00:00.5Z",
                "2024-01-01T00:00:00+0300",
                "2024-1-1T00:00:00Z",
            ],
        ),
    ],
)
def test_field_parsers_accept_only_strict_formats(
    spark, function, readable, unreadable
):
    assert evaluate(spark, function, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_rejected_line_reports_first_matching_reason(spark):
    cases = [
        (HEADER + ",Amount", ",c,x,x", "bad_header"),
        ('"' + HEADER, "t,c,1,,0", "bad_header"),
        (HEADER.lower(), "t,c,1,,0", "bad_header"),
        (HEADER, ",c,x,x", "bad_fields"),
        (HEADER, " ", "bad_fields"),
        (HEADER, '"None",c,x,x,0', "missing_id"),
        (HEADER, "t,c,1,x,0.0", "bad_number"),
        (HEADER, "t,c,1,x,0", "bad_time"),
        (HEADER, " ,,N/A,nan,NULL", None),
    ]
    lines = [
        (str(i), line_no, text)
        for i, case in enumerate(cases)
        for line_no, text in enumerate(case[:2], start=1)
    ]
    validated_df = exports.validate_export_lines(
        create_df(spark, lines, "file_name string, line_no bigint, line_text string")
    )
    assert_rows(
        validated_df.filter("line_no = 2").select("file_name", "rejection.reason"),
        [(str(i), case[2]) for i, case in enumerate(cases)],
    )


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    lines = [
        HEADER,
        *("" if i % 7 == 0 else f"t{i}," + "é" * (i % 90) for i in range(400)),
    ]
    (tmp_path / "big file+1.csv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    (tmp_path / "notes.txt").write_text("not an export")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = read_export_lines(spark, str(tmp_path))
    expected = [
        ("big file+1.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    for partition_bytes in ("3000", "5000"):
        with session_settings(
            spark, {"spark.sql.files.maxPartitionBytes": partition_bytes}
        ):
            assert_rows(
                lines_df.select("*"),
                [*expected, ("small.csv.gz", 1, "one"), ("small.csv.gz", 2, "two")],
            )


def test_ingestion_is_idempotent(spark, tmp_path, either_size):
    input_dir = write_export_file(tmp_path / "in", "1.csv", "t1,c,1,,0", "t2,c,lots,,0")
    output_dir = str(tmp_path / "out")
    jobs.ingest_exports(spark, input_dir, output_dir)
    write_export_file(tmp_path / "in", "2.csv", "t1,c,2,,0")
    for _ in range(2):
        ingested_df = jobs.ingest_exports(spark, input_dir, output_dir)
        assert_rows(
            ingested_df.select("file_name", "line_no", "amount"),
            [("1.csv", 2, 1.0), ("2.csv", 2, 2.0)],
        )
    assert_rows(
        Table(spark, output_dir).quarantine(),
        [("1.csv", 3, "bad_number", "t2,c,lots,,0")],
    )
    assert_rows(
        customers.rfm(read_transactions(spark, output_dir)), [("c", None, 2, 3.0)]
    )


def test_rerun_does_not_read_already_ingested_files(spark, tmp_path):
    input_dir = write_export_file(tmp_path / "in box", "0.csv")
    output_dir = str(tmp_path / "out")
    ingested_file = Path(input_dir, "a+b 100%.csv.gz")
    ingested_file.write_bytes(gzip.compress(f"{HEADER}\nt1,c,1,,0\n".encode()))
    jobs.ingest_exports(spark, input_dir, output_dir)
    ingested_file.write_bytes(b"opening this would fail the job")
    write_export_file(Path(input_dir), "new [2].csv", "t2,c,2,,0")
    ingested_df = jobs.ingest_exports(spark, input_dir, output_dir)
    assert_rows(
        ingested_df.select("file_name", "amount"),
        [(ingested_file.name, 1.0), ("new [2].csv", 2.0)],
    )


@pytest.fixture
def stored(tmp_path) -> str:
    rows = [
        ("t1", "ann", 1.0),
        ("t1", "ann", 1.0),
        ("t2", "bo", 2.0),
        ("t3", "ann", float("nan")),
    ]
    records = [
        dict(zip(("transaction_id", "customer_id", "amount"), row)) for row in rows
    ]
    return write_parquet(tmp_path / "ledger.parquet", records, schemas.TRANSACTIONS)


def test_merge_recovers_from_interruption_and_is_idempotent(spark, tmp_path, stored):
    input_dir = write_export_file(
        tmp_path / "in",
        "1.csv",
        "t2,bo,7,,",
        "t2,bo,8,,",
        "t3,ann,,,",
        "t4,cy,4,,",
        "t1,ann",
    )
    job_args = (spark, stored, input_dir, str(tmp_path / "out"))
    ledger = Table(spark, str(tmp_path / "out/ledger"))
    with stop_before_commit("ledger/_commits/00000002"):
        jobs.merge_exports(*job_args)
    assert_rows(
        ledger.read().select("transaction_id", "amount"),
        [("t1", 1.0), ("t2", 2.0), ("t3", None)],
    )

    merged_df = jobs.merge_exports(*job_args)
    assert_rows(
        merged_df.select("transaction_id", "amount", "change_type"),
        [
            ("t1", 1.0, "unchanged"),
            ("t2", 8.0, "updated"),
            ("t3", None, "unchanged"),
            ("t4", 4.0, "inserted"),
        ],
    )
    assert_rows(
        jobs.merge_exports(*job_args),
        merged_df.withColumn("change_type", lit("unchanged")),
    )
    assert_rows(ledger.read(), merged_df.drop("change_type"))
    assert_rows(
        Table(spark, str(tmp_path / "out/quarantine")).read(),
        [("1.csv", 6, "bad_fields", "t1,ann")],
    )


def test_incremental_aggregates_match_full_rebuild_after_interruption(
    spark, tmp_path, stored
):
    output_dir = str(tmp_path / "out")
    input_dir = write_export_file(tmp_path / "first", "1.csv", "t2,cy,2,,", "t1,,1,,")
    with stop_before_commit("entries/_commits/00000002"):
        jobs.update_aggregates(spark, stored, input_dir, output_dir)
    columns = ("customer_id", "total_transactions", "amount_max", "added_transactions")
    updated_df = jobs.update_aggregates(spark, stored, input_dir, output_dir)
    assert_rows(updated_df.select(*columns), [("ann", 1, 0.0, -1), ("cy", 1, 2.0, 1)])

    write_export_file(tmp_path / "first", "2.csv", "t9,bo,9,,")
    updated_df = jobs.update_aggregates(spark, stored, input_dir, output_dir)
    assert_rows(
        updated_df.select(*columns),
        [("ann", 1, 0.0, 0), ("bo", 1, 9.0, 1), ("cy", 1, 2.0, 0)],
    )
    rebuilt_df = customers.customer_aggregates(
        Table(spark, f"{output_dir}/entries").read()
    )
    assert_rows(Table(spark, f"{output_dir}/summary").read(), rebuilt_df)
