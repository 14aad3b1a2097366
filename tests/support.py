"""Test helpers for building small inputs and comparing results."""

import importlib
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.plans.catalog import named_queries
from riskloom.runtime import create_local_dataframe
from riskloom.sources import files

QUERIES = named_queries()

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a named query, or None if it has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def write_parquet(path: Path, records: Iterable[dict], schema: StructType) -> str:
    """Write records to a single Parquet file, filling missing columns with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), path)
    return str(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings. On exit they revert to their defaults, not their previous values."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs: many partitions, no broadcast joins, multi-pass search."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr("riskloom.operators.keyed.BROADCAST_BYTES", -1)
        patch.setattr("riskloom.operators.exports.LINES_PER_BLOCK", 7)
        patch.setattr("riskloom.operators.split.BITS_PER_PASS", 2)
        patch.setattr("riskloom.operators.split.ROWS_TO_COLLECT", 10)
        yield


@contextmanager
def stop_before_commit(folder: str) -> Iterator[None]:
    """Inject a failure between write and commit for paths containing ``folder``, and expect the block to raise."""
    original_write_text = files.write_text

    def failing_write_text(spark: SparkSession, path: str, text: str) -> None:
        if folder in path:
            raise RuntimeError("stopped by the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "write_text", failing_write_text)
        yield


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row)) for row in rows], schema
    )


def _is_close(actual, expected) -> bool:
    if isinstance(expected, list | tuple):
        return (
            actual is not None
            and len(actual) == len(expected)
            and all(map(_is_close, actual, expected))
        )
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _sort_key(row: Sequence) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = connect_duckdb(data_dir).execute(sql)

    def to_spark_type(name: str) -> str:
        return (
            f"array<{to_spark_type(name[:-2])}>"
            if name.endswith("[]")
            else _SQL_TYPES.get(name, name.lower())
        )

    assert result_df.dtypes == [
        (name, to_spark_type(str(sql_type)))
        for name, sql_type, *_ in expected.description
    ]
    assert_rows(result_df, expected.fetchall())


def compute_pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC-AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores, labels = np.asarray(scores, dtype=float), np.asarray(labels)
    negatives = scores[labels == 0]
    return float(
        np.mean(
            [
                np.mean((score > negatives) + (score == negatives) / 2)
                for score in scores[labels == 1]
            ]
        )
    )
