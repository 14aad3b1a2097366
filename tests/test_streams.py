"""Test that streaming output is independent of micro-batch boundaries, arrival order and restarts."""

import os
import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom import schemas
from riskloom.runtime import get_checkpoint_dir
from riskloom.sources.data_folder import get_table_path
from riskloom.sources.tables import Table
from riskloom.streaming import ledger, monitoring, requests
from riskloom.streaming.streams import STATE_STORE_SETTINGS, TriggerConfig
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    get_reference_sql,
    stop_before_commit,
    write_parquet,
)

# Query name -> (streaming job, input tables, whether the job takes a registry path).
STREAMS = {
    "stream_score_requests": (requests.stream_answers, ["score_requests"], True),
    "stream_loan_decisions": (requests.stream_loan_decisions, ["loan_requests"], True),
    "stream_ingest_exports": (ledger.stream_exports, ["txn_export_lines"], False),
    "stream_customer_rfm": (ledger.stream_rfm, ["wallet_txns"], False),
    "stream_daily_category_totals": (
        ledger.stream_daily_totals,
        ["wallet_txns"],
        False,
    ),
    "stream_service_metrics": (
        monitoring.stream_service_metrics,
        ["prediction_log"],
        False,
    ),
    "stream_feedback_matches": (
        monitoring.stream_feedback_matches,
        ["prediction_log", "outcome_feedback"],
        False,
    ),
}


def make_batch_writer(
    data_dir: str, table: str, input_dir: Path
) -> Callable[[int], None]:
    """Return a function that writes one of three input batches. Exports are written as CSV files, out of order."""
    arrow_table = pq.read_table(get_table_path(data_dir, table))
    shuffled_indices = random.Random(5).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    input_dir.mkdir()

    def write_parquet_batch(batch_index: int) -> None:
        path = input_dir / f"{batch_index}.parquet"
        pq.write_table(arrow_table.take(shuffled_indices[batch_index::3]), path)
        if batch_index == 2:
            os.utime(path, (1e9, 1e9))

    def write_csv_batch(batch_index: int) -> None:
        exports = list(
            arrow_table.to_pandas().sort_values("line_no").groupby("file_name")
        )
        for file_name, lines_pdf in (exports[1:2], exports[2:], exports[:1])[
            batch_index
        ]:
            header_padding = "\n" * (lines_pdf.line_no.min() - 1)
            (input_dir / file_name).write_text(
                header_padding + "\n".join(lines_pdf.line_text) + "\n"
            )

    return write_csv_batch if table == "txn_export_lines" else write_parquet_batch


def simulate_crash_before_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch's tables were written."""
    latest_commit = max(
        (output / "_progress/commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    for path in latest_commit.parent.glob(f"*{latest_commit.name}*"):
        path.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restarts_and_replays(
    spark, odd, tmp_path, name
):
    job, tables, takes_registry = STREAMS[name]
    batch_writers = [
        make_batch_writer(odd, table, tmp_path / table) for table in tables
    ]
    output = tmp_path / "out"
    paths = [
        *(str(tmp_path / table) for table in tables),
        *[odd] * takes_registry,
        str(output),
    ]

    def write_and_process_batch(batch_index: int):
        for write_batch in batch_writers:
            write_batch(batch_index)
        return job(spark, *paths, pace=TriggerConfig(files_per_batch=2))

    write_and_process_batch(0)
    simulate_crash_before_commit(output)
    write_and_process_batch(1)
    with stop_before_commit(str(output)):
        write_and_process_batch(2)
    result_df = job(spark, *paths)

    reference_sql = get_reference_sql(name)
    columns = [
        column for column, *_ in connect_duckdb(odd).execute(reference_sql).description
    ]
    assert_matches_sql(result_df.select(*columns), reference_sql, odd)
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )
    if (output / "quarantine").exists():
        quarantine_df = Table(spark, str(output / "quarantine")).read()
        assert 0 < quarantine_df.count() == quarantine_df.distinct().count()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_fails_on_missing_input_dir_and_returns_no_rows_on_empty_dir(
    spark, odd, tmp_path, name
):
    job, tables, takes_registry = STREAMS[name]
    paths = [
        *[str(tmp_path / "inbox")] * len(tables),
        *[odd] * takes_registry,
        str(tmp_path / "out"),
    ]
    with pytest.raises(FileNotFoundError, match="inbox"):
        job(spark, *paths)
    (tmp_path / "inbox").mkdir()
    assert job(spark, *paths).isEmpty()


def test_running_stream_updates_recency_of_inactive_customers_each_batch(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    input_dir.mkdir()

    def write_transaction(customer_id: str, day: int) -> None:
        record = {
            "customer_id": customer_id,
            "transaction_start_time": datetime(2024, 1, day),
        }
        os.rename(
            write_parquet(tmp_path / "draft", [record], schemas.TRANSACTIONS),
            input_dir / f"{day}.parquet",
        )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ledger.stream_rfm,
            spark,
            str(input_dir),
            output,
            TriggerConfig(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for customer_id, day, expected in (
                ("ann", 1, [("ann", 0)]),
                ("bo", 9, [("ann", 8), ("bo", 0)]),
            ):
                write_transaction(customer_id, day)
                while sum(
                    progress.numInputRows for progress in query.recentProgress
                ) < len(expected):
                    query.processAllAvailable()
                assert_rows(
                    ledger.read_current_rfm(spark, output).select(
                        "customer_id", "recency"
                    ),
                    expected,
                )
        finally:
            query.stop()


def test_stream_cleans_up_per_batch_checkpoints(spark, odd, tmp_path):
    write_batch = make_batch_writer(odd, "txn_export_lines", tmp_path / "inbox")
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    write_batch(0)
    write_batch(2)
    paths_before = {*checkpoint_dir.glob("*"), *checkpoint_dir.glob("*/*")}
    assert ledger.stream_exports(
        spark,
        str(tmp_path / "inbox"),
        str(tmp_path / "out"),
        TriggerConfig(files_per_batch=1),
    ).count()
    assert {*checkpoint_dir.glob("*"), *checkpoint_dir.glob("*/*")} <= paths_before
