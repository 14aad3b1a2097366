"""Versioned Parquet output tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so an interrupted job loses the
data. Here each write goes to a new directory and becomes visible once a numbered manifest references it::

    customers/_data/00000001/part-....parquet
    customers/_commits/00000001

The latest manifest is found by binary search and stores ranges of directory IDs, so writes never list the
table's history. Files are never deleted. A table supports one writer at a time and any number of readers.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from riskloom.operators.keyed import join_null_safe, latest
from riskloom.operators.screening import (
    ACCEPTED,
    REJECTED,
    REJECTION,
    STATUS,
    has_validation_columns,
)
from riskloom.runtime import create_local_dataframe, log, run_concurrently
from riskloom.sources import buckets, files

# Marker file that makes a plain Parquet read of the table root fail instead of returning an empty table.
NOTICE = "VERSIONED_TABLE.txt"
_NOTICE_TEXT = "For a path with the current rows as plain Parquet, run: riskloom locate --table <this folder>\n"

# Compact after this many upserts, provided they total at least this fraction of the base data size. This
# avoids rewriting a large table for small changes.
UPSERTS_PER_COMPACTION = 32
SHARE_WORTH_COMPACTING = 0.2


class Table:
    """A versioned Parquet table at ``path``.

    Validated rows are partitioned by status in a single write, which keeps accepted and rejected rows
    consistent. ``read`` returns the accepted rows and ``quarantine`` returns the rejected ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return files.exists(self.spark, self._manifest_path(1))

    def was_started(self) -> bool:
        """Return whether any write has started, to distinguish an uncommitted table from an empty directory."""
        return files.exists(self.spark, f"{self.path}/_data")

    def is_plain(self) -> bool:
        """Return whether the path contains unversioned Parquet data, which is treated as read-only."""
        return files.is_file(self.spark, self.path) or files.holds(
            self.spark, self.path, "{*.parquet,part-*,*=*}"
        )

    def replace(self, rows: DataFrame, bucket_by: str | None = None) -> "Table":
        """Overwrite the table with ``rows``. Set ``bucket_by`` to avoid shuffling them in joins on that column."""
        return self._commit(
            rows,
            "replace",
            bucketed=bucket_by and (bucket_by, buckets.count(self.spark)),
        )

    def append(self, rows: DataFrame, batch: int | None = None) -> "Table":
        """Append ``rows``. Retrying a micro-batch with the same ``batch`` ID replaces the previous attempt."""
        return self._commit(rows, "append", batch=batch)

    def replace_partitions(self, rows: DataFrame, column: str) -> "Table":
        """Overwrite only the ``column`` partitions present in ``rows`` (dynamic partition overwrite)."""
        return self._commit(rows, "partitions", column=column)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = (),
        drop: Column | None = None,
    ) -> "Table":
        """Upsert ``rows``, which must be unique on ``key``. Only these rows are written, as a delta.

        With ``order``, the row with the highest values in those columns is kept, regardless of write order.
        Rows matching ``drop`` are tombstones that delete their key from the table.
        """
        if self.exists() and self._is_worth_compacting():
            self._compact()
        flagged_df = rows.withColumn("_dropped", lit(False) if drop is None else drop)
        return self._commit(flagged_df, "upsert", key=list(key), order=list(order))

    def read(self) -> DataFrame:
        """Return the current snapshot, which remains valid and unchanged after later writes."""
        manifest = self._manifest()
        schema = StructType.fromJson(manifest["schema"])
        if manifest["kind"] == "upsert":
            return self._merged(manifest, schema)
        if manifest["kind"] == "replace" and manifest["bucketed"]:
            return buckets.read(
                self.spark, *self._live(manifest), schema, *manifest["bucketed"]
            )
        return (
            self._scan(manifest).drop(STATUS, REJECTION)
            if has_validation_columns(schema)
            else self._scan(manifest)
        )

    def with_status(self, status: str) -> DataFrame:
        """Return the rows with the given validation status, scanning only that partition."""
        return self._scan(self._manifest(), status).drop(STATUS)

    def quarantine(self) -> DataFrame:
        """Return the rejected input rows with their rejection reasons."""
        return self.with_status(REJECTED).select(f"{REJECTION}.*")

    def plain_path(self) -> str:
        """Return a directory or glob for reading the current snapshot as plain Parquet. Compacts upserts first."""
        if self._manifest()["kind"] == "upsert":
            self._compact()
        return files.build_glob_pattern(
            f"{self.path}/_data", self._folders(self._manifest())
        )

    def superseded(self) -> list[str]:
        """List the data directories the current snapshot doesn't reference, which a retention policy may expire."""
        manifest = self._manifest()
        return sorted(
            set(map(self._folder, range(1, manifest["live"][-1][1])))
            - set(self._live(manifest))
        )

    def _commit(self, rows: DataFrame, kind: str, **options) -> "Table":
        previous = (
            self._manifest()
            if self.exists()
            else {"number": 0, "kind": kind, "live": [[1, 1]]}
        )
        if not previous["number"] and self.is_plain():
            raise FileExistsError(
                f"{self.path} holds plain Parquet data; choose another output path"
            )
        if kind not in ("replace", previous["kind"]) and (
            previous["kind"] != "replace" or kind == "partitions"
        ):
            raise ValueError(
                f"{self.path} was last written by {previous['kind']}, which {kind} can't build on"
            )
        *live_ranges, (start, stop) = previous["live"]
        dir_id = files.find_first_missing_index(self.spark, self._folder, stop)
        if options.get("batch") is not None and options["batch"] == previous.get(
            "batch"
        ):
            stop -= 1
        live_ranges += (
            [(start, dir_id + 1)]
            if stop == dir_id
            else [(start, stop), (dir_id, dir_id + 1)]
        )
        manifest = {
            "bucketed": previous.get("bucketed"),
            **options,
            "number": previous["number"] + 1,
            "kind": kind,
        }
        rows = rows.withColumn("_commit", lit(dir_id)) if kind == "upsert" else rows
        manifest |= {
            "live": [(dir_id, dir_id + 1)] if kind == "replace" else live_ranges,
            "schema": rows.schema.jsonValue(),
        }

        if options.get("bucketed"):
            buckets.write(rows, self._folder(dir_id), *options["bucketed"])
        elif kind == "partitions":
            rows.withColumn("part", col(options["column"])).write.parquet(
                self._folder(dir_id), partitionBy="part"
            )
        else:
            rows.write.parquet(
                self._folder(dir_id),
                partitionBy=STATUS if has_validation_columns(rows.schema) else None,
            )
        files.write_text(
            self.spark, self._manifest_path(manifest["number"]), json.dumps(manifest)
        )
        if not previous["number"]:
            files.write_text(self.spark, f"{self.path}/{NOTICE}", _NOTICE_TEXT)
        if (
            kind != "upsert"
            and options.get("batch") is None
            and log.isEnabledFor(logging.INFO)
        ):
            log.info("The rows of %s are now in %s", self.path, self.plain_path())
        return self

    def _compact(self) -> None:
        bucket_col, _ = self._manifest()["bucketed"] or (None, 0)
        self.replace(
            self.read().repartition(bucket_col) if bucket_col else self.read(),
            bucket_col,
        )

    def _is_worth_compacting(self) -> bool:
        live_dirs = self._live(self._manifest())
        if len(live_dirs) <= 1 or (len(live_dirs) - 1) % UPSERTS_PER_COMPACTION:
            return False
        base_size, *delta_sizes = (
            files.size(self.spark, data_dir) for data_dir in live_dirs
        )
        return sum(delta_sizes) >= SHARE_WORTH_COMPACTING * base_size

    def _folder(self, dir_id: int) -> str:
        return f"{self.path}/_data/{dir_id:08d}"

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:08d}"

    def _manifest(self) -> dict:
        if not (
            number := files.find_first_missing_index(self.spark, self._manifest_path, 1)
            - 1
        ):
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return json.loads(files.read_text(self.spark, self._manifest_path(number)))

    def _live(self, manifest: dict) -> list[str]:
        return [
            self._folder(dir_id)
            for start, stop in manifest["live"]
            for dir_id in range(start, stop)
        ]

    def _folders(self, manifest: dict, status: str = ACCEPTED) -> list[str]:
        """List the snapshot's leaf directories, narrowed to one status or each partition's latest where applicable."""
        live_dirs = self._live(manifest)
        if manifest["kind"] == "partitions":
            partitions = [
                (name, data_dir)
                for data_dir in live_dirs
                for name in files.names(self.spark, data_dir, "part=*")
            ]
            return [f"{data_dir}/{name}" for name, data_dir in dict(partitions).items()]
        if has_validation_columns(StructType.fromJson(manifest["schema"])):
            return [
                status_dir
                for data_dir in live_dirs
                if files.exists(
                    self.spark, status_dir := f"{data_dir}/{STATUS}={status}"
                )
            ]
        return live_dirs

    def _scan(self, manifest: dict, status: str = ACCEPTED) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = self._folders(manifest, status)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def _merged(self, manifest: dict, schema: StructType) -> DataFrame:
        """Merge upserts on read and return the latest row for each key.

        Without ordering columns the merge is last-write-wins, so the large base data needs no shuffle.
        """
        (base_dir, *delta_dirs), key, bucket_spec = (
            self._live(manifest),
            manifest["key"],
            manifest["bucketed"],
        )
        read_parquet = self.spark.read.schema(schema).parquet
        if not delta_dirs:
            merged_df = read_parquet(base_dir)
        elif manifest["order"]:
            merged_df = latest(
                read_parquet(base_dir, *delta_dirs),
                key,
                [*manifest["order"], "_commit"],
            )
        else:
            changed_keys = read_parquet(*delta_dirs).select(*key)
            if bucket_spec:
                unchanged_df = buckets.read(
                    self.spark, base_dir, schema, *bucket_spec
                ).join(changed_keys, key, "left_anti")
            else:
                unchanged_df = join_null_safe(
                    read_parquet(base_dir), changed_keys, key, "left_anti"
                )
            merged_df = unchanged_df.unionByName(
                latest(read_parquet(*delta_dirs), key, ["_commit"])
            )
        return merged_df.filter("_dropped IS NOT TRUE").drop("_dropped", "_commit")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the committed snapshot."""
    return Table(rows.sparkSession, path).replace(rows).read()


def publish_report(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Publish several tables concurrently, each under its name in ``output_dir``."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(publish, df, f"{output_dir}/{name}") for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))
