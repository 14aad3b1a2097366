"""Execution helpers: durable intermediate results, bounded collects and concurrent Spark actions."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.sources import files

MAX_LOGGED_ROWS = 20

log = logging.getLogger("riskloom")
_scratch_stack: ContextVar[ExitStack | None] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate results that every executor can reach: ``spark.checkpoint.dir``.

    A session that names none gets a folder in its warehouse, which executors must reach as well.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            configured_dir
            or files.create_temp_dir(spark, spark.conf.get("spark.sql.warehouse.dir"))[
                0
            ]
        )
    return configured_dir or sc.getCheckpointDir()


def create_work_dir(spark: SparkSession) -> str:
    """Create an empty checkpoint subdirectory, deleted when the application or enclosing ``scratch`` block exits."""
    work_dir, cleanup = files.create_temp_dir(spark, get_checkpoint_dir(spark))
    if stack := _scratch_stack.get():
        stack.callback(cleanup)
    return work_dir


@contextmanager
def scratch() -> Iterator[None]:
    """Delete the block's intermediate results on exit. Streaming jobs must do this after every micro-batch."""
    with ExitStack() as stack:
        stack.callback(_scratch_stack.reset, _scratch_stack.set(stack))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage to avoid recomputation if an executor is lost."""
    if _scratch_stack.get():
        return materialise_to_parquet(rows)
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as Parquet, which costs more up front than ``checkpoint`` but allows column pruning."""
    path = f"{create_work_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` as defaults, without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def pinned(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint and cache ``rows`` for repeated reads, then unpersist on exit."""
    cached_df = checkpoint(rows).persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all of ``rows``. Raise ``ValueError`` instead of truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"There are more than {limit:,} {description}")
    return collected


def collect_timestamp_literal(rows: DataFrame, aggregate: Column) -> Column:
    """Eagerly evaluate a timestamp aggregate to a literal, collected as a string to avoid time zone conversion."""
    [timestamp_str] = rows.agg(aggregate.cast("string")).first()
    return lit(timestamp_str).cast("timestamp_ntz")


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow so that reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def log_table(title: str, rows: DataFrame) -> None:
    """Log the first rows of a small table. Nothing is computed unless INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s:\n%s",
            title,
            rows.limit(MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )
