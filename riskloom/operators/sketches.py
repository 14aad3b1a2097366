"""Approximate profiling with mergeable sketches, using a single scan and shuffling one sketch per task.

A large scan has so many tasks that merging all their sketches in a single reducer would be the bottleneck.
They are therefore merged in two stages: first within ``MERGE_GROUPS`` groups of tasks, then across groups.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    col,
    count,
    date_format,
    explode,
    get,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from riskloom.functions.times import month_start
from riskloom.functions.values import array_literal
from riskloom.operators.distribution import (
    SERIES_COLUMN,
    text_series,
    numeric_series,
    append_null_row,
)

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
MERGE_GROUPS = 512

# The KLL sketch is exact up to this many values; beyond that, 99% of ranks have an error below 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
# Retain 2^14 hashes: exact up to that many distinct values, with a standard error of 0.8% beyond that.
THETA_BITS = 14
# This many counters keeps the count error below 0.04% of the row count.
FREQUENT_COUNTERS = 10_000


def _build_partial_sketches(
    rows: DataFrame,
    series: Mapping[str, Column],
    sketch_agg: Callable[[Column], Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the non-null count ``n`` and a partial ``sketch`` per key, series and task group."""
    values_df = rows.select(
        *keys, *(value.alias(name) for name, value in series.items())
    )
    agg_exprs = [
        struct(count(name).alias("n"), sketch_agg(col(name)).alias("sketch")).alias(
            name
        )
        for name in series
    ]
    grouped_df = values_df.groupBy(*keys, spark_partition_id() % MERGE_GROUPS).agg(
        *agg_exprs
    )
    return grouped_df.unpivot(
        list(keys), list(series), SERIES_COLUMN, "partial"
    ).select(*keys, SERIES_COLUMN, "partial.*")


def estimate_quantiles(
    rows: DataFrame,
    series: Mapping[str, Column],
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the exact count ``n`` and approximate quantiles per key and series. Quantiles are null if ``n`` is 0."""
    partials = _build_partial_sketches(
        rows,
        series,
        lambda value: kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE),
        keys,
    )
    merged = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged, array_literal(probabilities, "array<double>")
    )
    return partials.groupBy(*keys, SERIES_COLUMN).agg(
        F.sum("n").alias("n"), when(F.sum("n") > 0, estimates).alias("quantiles")
    )


def quantiles(
    rows: DataFrame, columns: Sequence[str], percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles for each column. Each estimate is an observed value with a rank error within 0.1%."""
    quantiles_df = estimate_quantiles(
        rows, numeric_series(columns), [percentile / 100 for percentile in percentiles]
    )
    return quantiles_df.select(
        "*", posexplode("quantiles").alias("position", "estimate")
    ).select(
        col(SERIES_COLUMN).alias("column_name"),
        get(array_literal(percentiles, "array<int>"), "position").alias("percent_no"),
        col("n").alias("value_count"),
        "estimate",
    )


def estimate_distinct_counts(
    rows: DataFrame, columns: Sequence[str], time_column: str
) -> DataFrame:
    """Estimate each column's distinct count per month of ``time_column`` and overall (period ``all``).

    The overall estimate comes from the union of the monthly sketches. A theta sketch retains the smallest
    hashes, so duplicates and row order do not affect the estimate. Values are hashed first because the
    sketch would otherwise ignore empty strings.
    """
    with_month_df = append_null_row(
        rows.select(month_start(time_column).alias("month"), *columns)
    )
    hashes = {name: when(isnotnull(name), xxhash64(name)) for name in columns}
    partials = _build_partial_sketches(
        with_month_df,
        hashes,
        lambda value: theta_sketch_agg(value, THETA_BITS),
        ["month"],
    )
    periods = array_compact(array(lit("all"), date_format("month", "yyyy-MM")))
    estimate = theta_sketch_estimate(theta_union_agg("sketch", THETA_BITS))
    return (
        partials.withColumn("period_name", explode(periods))
        .groupBy("period_name", col(SERIES_COLUMN).alias("column_name"))
        .agg(F.sum("n").alias("value_count"), estimate.alias("distinct_estimate"))
    )


def find_frequent_values(
    rows: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find values in at least ``share`` of each column's non-null rows. Values below ``share / 2`` are excluded."""
    # At most 2 / share values can each have a frequency of share / 2; reserve one extra slot for null.
    top_k = int(2 / share) + 1
    num_counters = lit(max(FREQUENT_COUNTERS, 50 * top_k))
    partials = _build_partial_sketches(
        rows,
        text_series(columns),
        lambda value: call_function("approx_top_k_accumulate", value, num_counters),
    )
    merged = call_function("approx_top_k_combine", "sketch", num_counters)
    return (
        partials.groupBy(SERIES_COLUMN)
        .agg(
            F.sum("n").alias("n"),
            call_function("approx_top_k_estimate", merged, lit(top_k)).alias("top"),
        )
        .select(SERIES_COLUMN, "n", inline("top"))
        .filter(col("item").isNotNull() & (col("count") >= 0.75 * share * col("n")))
        .select(SERIES_COLUMN, "item", "n", "count")
        .toDF("column_name", "column_value", "value_count", "count_estimate")
    )
