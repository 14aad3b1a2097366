"""Exact distributions of numeric values: quantiles, summaries, box plots, histograms and densities.

All are derived from ``value_counts``, with one row per group and distinct value, so the input is scanned once
and a frequent value costs no more than a rare one. Spark's exact ``percentile`` would buffer a group's
values in a single task's memory; here, ranks come from running totals distributed across tasks.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from riskloom.functions.values import bin_index, number, null_to_zero
from riskloom.operators.keyed import join_group_attributes
from riskloom.operators.ordered import OrderedGroups
from riskloom.runtime import checkpoint
from riskloom.settings import HISTOGRAM_BINS

SERIES_COLUMN = "series"
WHISKER_IQR_MULTIPLIER = 1.5
DENSITY_POINTS = 200
MIN_DENSITY = 1e-9

# Beyond this many bandwidths a Gaussian kernel is below 1e-42 of its peak and can't change a reported sum.
_KERNEL_CUTOFF = 14


def stack(
    df: DataFrame, series: Mapping[str, Column], *id_columns: Column | str
) -> DataFrame:
    """Unpivot named expressions into one (series, value) row per expression and input row, keeping ``id_columns``."""
    wide_df = df.select(
        *id_columns, *(expr.alias(name) for name, expr in series.items())
    )
    return wide_df.unpivot(
        wide_df.columns[: len(id_columns)], list(series), SERIES_COLUMN, "value"
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that every series appears even for empty input. Statistics ignore the row."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )


def numeric_series(columns: Sequence[str]) -> dict[str, Column]:
    """Build series for ``stack`` from numeric columns, treating NaN as null."""
    return {name: number(name) for name in columns}


def text_series(columns: Sequence[str]) -> dict[str, Column]:
    """Build series for ``stack`` by casting columns of any type to string."""
    return {name: col(name).cast("string") for name in columns}


def value_counts(df: DataFrame, keys: Sequence[str] = (SERIES_COLUMN,)) -> DataFrame:
    """Count rows per group and ``value`` as ``n``. Nulls get a count of 0, so all-null groups are preserved."""
    return df.groupBy(*keys, "value").agg(F.count("value").alias("n"))


def quantile(probability: float) -> Column:
    """Return the linearly interpolated value at position ``probability * (n - 1)``, for ``Distribution.aggregate``."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("n_before") <= position, col("value")))

    position = probability * (col("n_total") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def outlier_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences, beyond which a value is an outlier."""
    return q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (
        q3 - q1
    )


class Distribution:
    """Ranked ``value_counts``, materialised for reuse across multiple statistics."""

    def __init__(self, counts: DataFrame, keys: Sequence[str] = (SERIES_COLUMN,)):
        self.keys = tuple(keys)
        self._ordered = OrderedGroups.of(counts, keys, "value")
        self.counts = self._ordered.rows.select(*counts.columns)

    @classmethod
    def of(
        cls, df: DataFrame, series: Mapping[str, Column], group_by: Sequence[str] = ()
    ) -> "Distribution":
        """Build the distribution of each named expression, grouped by the ``group_by`` columns."""
        keys = (*group_by, SERIES_COLUMN)
        return cls(value_counts(stack(df, series, *group_by), keys), keys)

    def aggregate(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate per group. Expressions can use the counts, ``n_before``, ``n_total`` and the group's ``mean``."""
        weighted = self._ordered.with_columns({"mass": col("n") * col("value")})
        ranked = weighted.running_totals("n", "mass").withColumn(
            "mean", try_divide("mass_total", "n_total")
        )
        return ranked.groupBy(*self.keys).agg(*agg_exprs)

    def summary(self) -> DataFrame:
        """Compute count, mean, sample std, min, p25, p50, p75 and max per group; null where undefined."""
        count = F.sum("n")
        low = F.min("value")
        high = F.max("value")
        sum_of_squares = when(
            low < high, F.sum(F.expr("n * (value - mean) * (value - mean)"))
        ).otherwise(0.0)
        return self.aggregate(
            count.alias("count"),
            when(low < high, F.max("mean")).otherwise(low).alias("mean"),
            when(count > 1, sqrt(sum_of_squares / (count - 1))).alias("std"),
            low.alias("min"),
            *(quantile(percent / 100).alias(f"p{percent}") for percent in (25, 50, 75)),
            high.alias("max"),
        )


def box_plots(
    counts: DataFrame, summary: DataFrame, keys: Sequence[str] = (SERIES_COLUMN,)
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group.

    Each whisker is the most extreme value within its fence, clamped so that it never falls inside the box.
    """
    quartiles = summary.select(
        *keys, col("p25").alias("q1"), col("p50").alias("q2"), col("p75").alias("q3")
    )
    value, (low_fence, high_fence) = col("value"), outlier_bounds(col("q1"), col("q3"))
    min_inlier = F.min(when(value >= low_fence, value))
    max_inlier = F.max(when(value <= high_fence, value))
    return (
        join_group_attributes(counts, quartiles, keys)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("count"),
            *(F.max(quartile).alias(quartile) for quartile in ("q1", "q2", "q3")),
            least(min_inlier, F.max("q1")).alias("low_whisker"),
            greatest(max_inlier, F.max("q3")).alias("high_whisker"),
            null_to_zero(F.sum(when(value < low_fence, col("n")))).alias(
                "low_outliers"
            ),
            null_to_zero(F.sum(when(value > high_fence, col("n")))).alias(
                "high_outliers"
            ),
        )
    )


def compute_histograms(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Compute ``histograms`` of named expressions in two scans, shuffling only summary statistics and bin counts."""
    long_df = stack(df, series)
    return histograms(
        long_df.withColumn("n", isnotnull("value").cast("int")),
        _compute_series_statistics(long_df),
    )


def compute_density_curves(df: DataFrame, series: Mapping[str, Column]) -> DataFrame:
    """Compute ``density_curves`` of named expressions. Ranks aren't needed, so no ``Distribution`` is built."""
    long_df = stack(df, series)
    return density_curves(value_counts(long_df), _compute_series_statistics(long_df))


def _compute_series_statistics(df: DataFrame) -> DataFrame:
    statistics = {"count": F.count, "std": stddev_samp, "min": F.min, "max": F.max}
    return checkpoint(
        df.groupBy(SERIES_COLUMN).agg(
            *(agg_fn("value").alias(name) for name, agg_fn in statistics.items())
        )
    )


def _join_series_statistics(
    counts: DataFrame, series_statistics: DataFrame
) -> DataFrame:
    """Broadcast-join statistics to non-zero counts. Series are defined in code, so the broadcast size is bounded."""
    return counts.filter(col("n") > 0).join(broadcast(series_statistics), SERIES_COLUMN)


def _explode_indices(df: DataFrame, index_column: str, size: int) -> DataFrame:
    return df.withColumn(index_column, explode(sequence(lit(0), lit(size - 1))))


def histograms(
    counts: DataFrame, summary: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Return equal-width bins (bin_no, bin_start, bin_end, n) from min to max per series, including empty bins."""
    low = col("min")
    high = col("max")
    bin_no = col("bin_no")
    ranges = summary.select(SERIES_COLUMN, low, high)
    bin_counts = (
        _join_series_statistics(counts, ranges)
        .groupBy(
            SERIES_COLUMN, bin_index(col("value"), low, high, num_bins).alias("bin_no")
        )
        .agg(F.sum("n").alias("n"))
    )
    return (
        _explode_indices(ranges, "bin_no", num_bins)
        .join(bin_counts, [SERIES_COLUMN, "bin_no"], "left")
        .select(
            SERIES_COLUMN,
            bin_no,
            (low + bin_no * (high - low) / num_bins).alias("bin_start"),
            (low + (bin_no + 1) * (high - low) / num_bins).alias("bin_end"),
            null_to_zero("n").alias("n"),
        )
    )


def density_curves(
    counts: DataFrame,
    summary: DataFrame,
    num_points: int = DENSITY_POINTS,
    num_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per series with Scott's bandwidth, scaled to overlay its histogram.

    Each distinct value is exploded only to the grid points within the kernel cutoff. Series with fewer
    than two distinct values are omitted.
    """
    low = col("min")
    high = col("max")
    bandwidth = col("bandwidth")
    kernel_params = summary.filter(low < high).select(
        SERIES_COLUMN, low, high, (col("std") * F.pow("count", -0.2)).alias("bandwidth")
    )
    step = (high - low) / (num_points - 1)
    x = low + col("point_no") * (high - low) / (num_points - 1)
    grid_position = (col("value") - low) / step
    radius = _KERNEL_CUTOFF * bandwidth / step
    first_point = greatest(floor(grid_position - radius), lit(0)).cast("int")
    last_point = least(ceil(grid_position + radius), lit(num_points - 1)).cast("int")
    distance = (x - col("value")) / bandwidth
    kernel_sums = (
        _join_series_statistics(counts, kernel_params)
        .withColumn("point_no", explode(sequence(first_point, last_point)))
        .groupBy(SERIES_COLUMN, "point_no")
        .agg(F.sum(col("n") * exp(-distance * distance / 2)).alias("height"))
    )
    scaled_count = (
        col("height") / (bandwidth * math.sqrt(2 * math.pi)) * (high - low) / num_bins
    )
    return (
        _explode_indices(kernel_params, "point_no", num_points)
        .join(kernel_sums, [SERIES_COLUMN, "point_no"], "left")
        .select(
            SERIES_COLUMN,
            "point_no",
            x.alias("x"),
            when(scaled_count >= MIN_DENSITY, scaled_count)
            .otherwise(0.0)
            .alias("scaled_count"),
        )
    )
