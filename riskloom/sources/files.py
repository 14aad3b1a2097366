"""Hadoop file system operations that Spark's reader and writer don't provide."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_glob_pattern(parent: str, paths: Sequence[str]) -> str:
    """Combine paths under ``parent`` into one glob pattern. A single path is returned unchanged."""
    relative_paths = ",".join(path.removeprefix(f"{parent}/") for path in paths)
    return paths[0] if len(paths) == 1 else f"{escape(parent)}/{{{relative_paths}}}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_first_missing_index(
    spark: SparkSession, path_of: Callable[[int], str], start: int
) -> int:
    """Find the first index from ``start`` whose path is missing, without listing files. Indices must be contiguous."""
    low, high = start, start
    while exists(spark, path_of(high)):
        low, high = high + 1, 2 * high - start + 1
    return bisect_left(
        range(high), True, low, key=lambda index: not exists(spark, path_of(index))
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def require_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileNotFoundError`` if an input path does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input path does not exist: {path}")


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in ``folder`` that match a glob pattern."""
    return sorted(
        status.getPath().getName() for status in _matches(spark, folder, pattern)
    )


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in ``folder`` matches a glob pattern."""
    return len(_matches(spark, folder, pattern)) > 0


def _matches(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escape(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Could not move {source} to {target}")


def create_temp_dir(spark: SparkSession, parent: str) -> tuple[str, Callable[[], None]]:
    """Create a unique directory in ``parent``. Only that directory is deleted, by the returned callback or on JVM exit."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, qualify_path(spark, f"{parent}/riskloom-{uuid.uuid4().hex}")
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return hadoop_path.toString(), cleanup
