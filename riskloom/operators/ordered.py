"""Running totals over ordered groups of any size.

``Window.partitionBy(group).orderBy(value)`` processes a whole group in a single task. This module
range-partitions the rows into evenly sized slices instead. Window functions run within each slice, and only
one summary row per group and slice is shuffled to compute the starting offsets of later slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
)

from riskloom.functions.values import null_to_zero
from riskloom.operators.keyed import join_group_attributes
from riskloom.runtime import checkpoint

_SLICE = "_slice"


@dataclass(frozen=True)
class OrderedGroups:
    """Checkpointed rows, grouped by ``keys`` and range-partitioned into slices on the sort column ``by``."""

    rows: DataFrame
    keys: tuple[str, ...]
    by: str
    descending: bool
    slices: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: str, descending: bool = False
    ) -> "OrderedGroups":
        """Range-partition ``df``. ``order_by`` must be unique within each group, as it is in value counts.

        Single-partition input becomes one slice. Range boundaries are sampled, so the result is checkpointed
        to ensure that every consumer sees the same slices.
        """
        df = checkpoint(df)
        if df.rdd.getNumPartitions() <= 1:
            return cls(df, tuple(keys), order_by, descending, 1)
        sort_order = desc(order_by) if descending else asc(order_by)
        partitioned = checkpoint(
            df.repartitionByRange(*keys, sort_order).withColumn(
                _SLICE, spark_partition_id()
            )
        )
        return cls(
            partitioned,
            tuple(keys),
            order_by,
            descending,
            partitioned.rdd.getNumPartitions(),
        )

    def with_columns(self, columns: Mapping[str, Column]) -> "OrderedGroups":
        """Add columns computed row by row."""
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def with_neighbours(self, name: str, value: Column) -> "OrderedGroups":
        """Add the lag and lead of ``value``, which must be non-null, as ``<name>_previous`` and ``<name>_next``."""
        slice_window = self._within_slice()
        cross_slice_window = self._across_slices()
        lag_value = lag(value).over(slice_window)
        lead_value = lead(value).over(slice_window)
        if self.slices <= 1:
            return self.with_columns(
                {f"{name}_previous": lag_value, f"{name}_next": lead_value}
            )
        first_by, last_by = (max_by, min_by) if self.descending else (min_by, max_by)
        boundaries = self._per_slice(
            first_by(value, self.by).alias("_head"),
            last_by(value, self.by).alias("_tail"),
        )
        adjacent_boundaries = boundaries.withColumns(
            {
                "_tail": lag("_tail").over(cross_slice_window),
                "_head": lead("_head").over(cross_slice_window),
            }
        )
        df = self._joined(adjacent_boundaries).withColumns(
            {
                f"{name}_previous": coalesce(lag_value, "_tail"),
                f"{name}_next": coalesce(lead_value, "_head"),
            }
        )
        return replace(self, rows=df.drop("_head", "_tail"))

    def with_highest_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add column ``name`` with the maximum of ``value`` over the group's preceding rows."""
        local_max = F.max(value).over(_preceding_rows_frame(self._within_slice()))
        if self.slices <= 1:
            return self.with_columns({name: local_max})
        slice_maxima = self._per_slice(F.max(value).alias("_peak"))
        prior_maxima = slice_maxima.withColumn(
            "_peak", F.max("_peak").over(_preceding_rows_frame(self._across_slices()))
        )
        return replace(
            self,
            rows=self._joined(prior_maxima)
            .withColumn(name, greatest(local_max, "_peak"))
            .drop("_peak"),
        )

    def running_totals(self, *columns: str) -> DataFrame:
        """Return the rows with each column's exclusive running sum (``<name>_before``) and ``<name>_total`` per group."""
        if self.slices <= 1:
            return self.rows.withColumns(
                _build_window_totals(columns, self._within_slice())
            ).drop(_SLICE)
        slice_totals = self._per_slice(*(F.sum(name).alias(name) for name in columns))
        slice_offsets = slice_totals.withColumns(
            _build_window_totals(columns, self._across_slices())
        ).drop(*columns)
        slice_window = self._within_slice()
        running_sums = {
            f"{name}_before": col(f"{name}_before") + _sum_preceding(name, slice_window)
            for name in columns
        }
        return self._joined(slice_offsets).withColumns(running_sums).drop(_SLICE)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self.rows.groupBy(*self.keys, _SLICE).agg(*aggregates)

    def _joined(self, slice_summaries: DataFrame) -> DataFrame:
        return join_group_attributes(self.rows, slice_summaries, (*self.keys, _SLICE))

    def _within_slice(self) -> WindowSpec:
        keys = self.keys if self.slices <= 1 else (*self.keys, _SLICE)
        return Window.partitionBy(*keys).orderBy(
            desc(self.by) if self.descending else asc(self.by)
        )

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _sum_preceding(name: str, window: WindowSpec) -> Column:
    return null_to_zero(F.sum(name).over(_preceding_rows_frame(window)))


def _build_window_totals(
    columns: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{f"{name}_before": _sum_preceding(name, window) for name in columns},
        **{f"{name}_total": F.sum(name).over(unbounded_window) for name in columns},
    }
