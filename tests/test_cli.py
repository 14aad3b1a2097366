"""Tests for the CLI and runtime helpers."""

import logging
import math
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom import cli, runtime
from riskloom.sources.data_folder import get_table_path
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import load_model
from riskloom.sources.tables import Table
from tests.support import QUERIES, assert_rows


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    yield
    runtime.log.setLevel(logging.NOTSET)


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_command_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert "options:" in capsys.readouterr().out


def test_job_writes_tables_and_logs_sample_rows(spark, tiny, tmp_path, caplog):
    args = [
        "--transactions",
        get_table_path(tiny, "wallet_txns"),
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["inspect-financial-services", *args]) == 0
    sample_df = Table(spark, str(tmp_path / "sample")).read()
    assert_rows(sample_df.groupBy("side").count(), [("loan", 5), ("repayment", 5)])
    assert sample_df.first()["transaction_id"] in caplog.text


def test_runs_streaming_job_and_named_query(spark, tiny, tmp_path):
    args = [
        "--transactions",
        get_table_path(tiny, "wallet_txns"),
        "--output",
        str(tmp_path),
        "--files-per-batch",
        "1",
    ]
    assert cli.main(["stream-rfm", *args]) == 0
    assert (
        cli.main(
            [
                "query",
                "--name",
                "customer_rfm",
                "--data",
                tiny,
                "--output",
                str(tmp_path / "rfm"),
            ]
        )
        == 0
    )
    assert_rows(
        Table(spark, str(tmp_path / "rfm")).read(), QUERIES["customer_rfm"](spark, tiny)
    )


def test_training_options_propagate_to_models_and_run_log(spark, tiny, tmp_path):
    args = [
        "--transactions",
        get_table_path(tiny, "wallet_txns"),
        "--output",
        str(tmp_path),
    ]
    assert (
        cli.main(
            [
                "train-risk-models",
                *args,
                "--clusters",
                "4",
                "--test-share",
                "0.5",
                "--trees",
                "3",
            ]
        )
        == 0
    )
    assert len(load_model(spark, f"{tmp_path}/models", "random_forest").trees) == 3
    assert len(load_model(spark, f"{tmp_path}/models", "segments").centroids) == 4
    logged = dict(
        Registry(spark, f"{tmp_path}/registry")
        .run_log()
        .select("entry_key", "entry_value")
        .collect()
    )
    assert (logged["test_size"], logged["test_samples"]) == (
        0.5,
        math.ceil(logged["n_customers"] / 2),
    )


def test_missing_input_prints_single_line_error(tmp_path, capsys):
    assert (
        cli.main(
            [
                "inspect-transactions",
                "--transactions",
                "/no/such/ledger",
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == "riskloom: Input path does not exist: /no/such/ledger\n"
    )


def test_work_dir_is_created_under_checkpoint_dir(spark):
    assert runtime.create_work_dir(spark).startswith(
        f"file:{spark.conf.get('spark.checkpoint.dir')}/"
    )


def test_checkpoint_dir_falls_back_to_warehouse_dir(spark, tmp_path):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    settings = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        sparkContext=context, conf=settings, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert runtime.get_checkpoint_dir(session).startswith(f"file:{tmp_path}/")


def test_reported_path_is_readable_as_plain_parquet_after_rerun(
    spark, tiny, tmp_path, caplog, capsys
):
    for _ in range(2):
        cli.main(
            [
                "build-aggregates",
                "--transactions",
                get_table_path(tiny, "wallet_txns"),
                "--output",
                str(tmp_path),
            ]
        )
    reported_path = caplog.messages[-1].rpartition(" ")[2]
    assert_rows(
        spark.read.parquet(reported_path),
        QUERIES["build_customer_aggregates"](spark, tiny),
    )
    assert cli.main(["locate", "--table", str(tmp_path)]) == 0
    assert capsys.readouterr().out == f"{reported_path}\n"
    with pytest.raises(pa.ArrowInvalid, match="VERSIONED_TABLE"):
        pq.read_table(tmp_path)
