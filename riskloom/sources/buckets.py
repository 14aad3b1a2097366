"""Bucketed Parquet I/O. Spark keeps bucketing metadata only in its catalog, so tables are registered temporarily."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.values import quoted
from riskloom.sources import files


def count(spark: SparkSession) -> int:
    """Return a bucket count equal to the shuffle partition count, so shuffling by key gives one file per bucket."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write(df: DataFrame, path: str, bucket_key: str, num_buckets: int) -> None:
    """Write ``df`` to a new Parquet directory, bucketed and sorted by ``bucket_key``."""
    with _temporary_table_name(df.sparkSession) as table_name:
        writer = (
            df.write.format("parquet")
            .bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        writer.saveAsTable(table_name, path=files.qualify_path(df.sparkSession, path))


def read(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_key: str,
    num_buckets: int,
) -> DataFrame:
    """Read a bucketed Parquet directory so that it can be joined on ``bucket_key`` without being shuffled."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    location = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        storage_ddl = f"CLUSTERED BY ({quoted(bucket_key)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {storage_ddl}"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    table_name = f"riskloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
