"""Skew-resistant joins and latest-record deduplication."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from riskloom.runtime import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, as ordered by the ``order_by`` columns.

    Partial aggregation keeps one candidate per key before the shuffle, so hot keys do not cause skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return latest_df.select(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns from ``left``."""
    right_aliases = {name: f"_right_{name}" for name in keys}
    condition = reduce(
        operator.and_,
        (col(old).eqNullSafe(col(new)) for old, new in right_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df``, which should be materialised, is within the broadcast limit."""
    row_bytes = octet_length(struct(*df.columns).cast("string")) + _ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def join_group_attributes(
    df: DataFrame, attributes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join one row of attributes per group onto ``df``, broadcasting them to avoid skew if they are small."""
    return join_null_safe(df, broadcast_if_small(checkpoint(attributes_df)), keys)


def join_skew_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that tolerates skewed keys in ``left``.

    Broadcasts ``right`` if it is small enough; otherwise counts rows per key and uses ``salted_join``.
    Both inputs should be cheap to re-read.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(keys), how)
    return salted_join(
        left, right, checkpoint(left.groupBy(*keys).agg(count("*").alias("_rows"))), how
    )


def salted_join(
    left: DataFrame, right: DataFrame, key_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting the hot keys of ``left``.

    ``key_counts`` holds the join keys followed by each key's approximate row count in ``left``. It should be
    materialised and may omit rare keys.

    A key with more rows than the average partition is split into as many salt buckets as it needs, and its
    ``right`` rows are replicated to each bucket. There are always fewer hot keys than partitions, which
    bounds the size of the broadcast hot-key table.
    """
    *keys, count_col = key_counts.columns
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows, max_key_rows = key_counts.agg(
        F.sum(count_col), F.max(count_col)
    ).first()
    rows_per_partition = max(1, (total_rows or 0) / num_partitions)
    if (max_key_rows or 0) <= rows_per_partition:
        return left.join(right, keys, how)
    hot_keys = key_counts.filter(col(count_col) > rows_per_partition).groupBy(
        xxhash64(*keys).alias("_key")
    )
    hot_keys = broadcast(
        hot_keys.agg(ceil(F.sum(count_col) / rows_per_partition).alias("_parts"))
    )

    def with_bucket_counts(df: DataFrame) -> DataFrame:
        return df.withColumn("_key", xxhash64(*keys)).join(hot_keys, "_key", "left")

    num_buckets = coalesce("_parts", lit(1))
    salted = with_bucket_counts(left).select(
        *left.columns, pmod(xxhash64(*left.columns), num_buckets).alias("_salt")
    )
    replicated = with_bucket_counts(right).select(
        *right.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
