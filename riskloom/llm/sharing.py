"""Helpers for sharing data with Python workers: Arrow batch sizing, broadcasts and filesystem access."""

import pickle
import re
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size for the rest of the session, unless it is already configured.

    Several copies of each batch are held off-heap, and Spark's default allows 64 MB per batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


class _CloudpickleWrapper:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, along with its classes, using cloudpickle.

    Each worker deserialises it once and caches it across tasks.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark directory path (an absolute path or a URI) to an Arrow filesystem and path."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))
