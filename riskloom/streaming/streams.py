"""Shared streaming utilities: file sources, exact deduplication and writing micro-batches to tables."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from riskloom import schemas
from riskloom.runtime import create_local_dataframe, preferring, scratch
from riskloom.sources import files
from riskloom.sources.readers import (
    nullify_corrupt_records,
    detect_format,
    configure_json_request_reader,
    require_columns,
    infer_file_schema,
    with_fail_fast,
)
from riskloom.sources.tables import Table

# State is never evicted, so it must be stored on disk rather than on the heap. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query. By default it processes all available files in one batch and stops.

    Set ``every`` to an interval, such as "1 minute", to keep it running. ``files_per_batch`` limits the batch size.
    """

    every: str | None = None
    files_per_batch: int | None = None


def open_file_stream(
    spark: SparkSession,
    path: str,
    reader: DataStreamReader,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream new files from a directory. If ``path`` is a single file, stream only that file."""
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    if files.is_file(spark, path):
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{files.escape(parent_dir)}{separator}{{{files.escape(file_name)}}}"
    # By default Spark ignores a new file whose modification time is a week behind the newest.
    return reader.option("maxFileAge", "36500d").load(path)


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    required_columns: Sequence[str],
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream the files at ``path`` with an explicit schema. Existing files must contain ``required_columns``."""
    if Table(spark, path).was_started():
        raise ValueError(
            f"{path} is a table that a job wrote; a stream needs a folder of plain files"
        )
    file_format = detect_format(spark, path)
    require_columns(
        (infer_file_schema(spark, path, file_format) or schema).names,
        required_columns,
        path,
    )
    return open_file_stream(
        spark,
        path,
        with_fail_fast(spark.readStream.format(file_format).schema(schema)),
        trigger_config,
    )


def read_request_stream(
    spark: SparkSession, path: str, schema: StructType, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream scoring or loan requests. A malformed JSON line becomes a request that is rejected."""
    if detect_format(spark, path) == "json":
        return nullify_corrupt_records(
            open_file_stream(
                spark,
                path,
                configure_json_request_reader(spark.readStream, schema),
                trigger_config,
            )
        )
    return read_stream(
        spark, path, schema, schemas.get_required_columns(schema), trigger_config
    )


def deduplicate_stream(stream_df: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate on ``key_columns``, however late a duplicate arrives. A watermark would evict keys, so none is used.

    Spark's streaming deduplication shuffles every row. Deduplicating within each Arrow batch first
    prevents a heavily duplicated key from skewing the shuffle towards a single task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(range(len(batch)), pa.int64())
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream_df.mapInArrow(
        deduplicate_within_batches, stream_df.schema
    ).dropDuplicates(list(key_columns))


def run(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> None:
    """Run a streaming query that passes each micro-batch to ``write_batch``, which must be idempotent.

    The checkpoint is stored in ``output_dir`` alongside the tables, so a restart resumes where the last run stopped.
    If no batch has been committed, an empty batch creates the tables. Intermediate results are released after each batch.
    """

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with scratch():
            write_batch(batch_df, batch_id)

    spark = stream_df.sparkSession
    checkpoint_dir = f"{output_dir}/_progress"
    trigger = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(write_and_clean_up)
        .trigger(**trigger)
    )
    # A query copies the session config on startup, so these settings only need to apply during start().
    with preferring(spark, STATE_STORE_SETTINGS):
        query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.holds(spark, checkpoint_dir, "commits/*"):
        write_and_clean_up(create_local_dataframe(spark, [], stream_df.schema), 0)
