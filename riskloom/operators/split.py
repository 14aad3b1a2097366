"""Exact-size random splits that avoid sorting or shuffling the rows.

Each row gets a pseudo-random sort key by hashing its id, so the key depends only on the id and the seed.
Splitting means finding the few boundary rows between groups in hash order. Histograms over progressively
longer hash prefixes narrow the search, and the result is a simple per-row predicate.
"""

import math
import operator
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.risk import has_valid_label
from riskloom.operators.ordered import OrderedGroups
from riskloom.settings import SEED, TEST_SHARE

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_DRAW_BITS = 60
BITS_PER_PASS = 10
ROWS_TO_COLLECT = 4096


def allocate_test_quotas(
    label_counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Allocate ``test_share`` of all rows, rounded up, across labels using the largest remainder method."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    total = sum(label_counts.values())
    test_size = math.ceil(total * Fraction(str(test_share)))
    quotas = {
        label: test_size * count // total for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(test_size * label_counts[label] % total), label),
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    rows: DataFrame,
    id_column: str,
    label_column: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a train/test ``split`` column stratified by labels 0 and 1. Other rows are marked unlabelled."""
    return rows.withColumn(
        "split",
        _build_split_column(
            _build_stratified_order(rows, id_column, label_column, 2, seed), test_share
        ),
    )


def random_split(
    rows: DataFrame, id_column: str, test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column assigning ``test_share`` of the rows, rounded up, to test and the rest to train."""
    return rows.withColumn(
        "split",
        _build_split_column(
            _StratifiedRandomOrder(rows, id_column, lit(0), seed), test_share
        ),
    )


def ordered_split(
    rows: DataFrame, order_by: Sequence[str], test_share: float = TEST_SHARE
) -> DataFrame:
    """Add a ``split`` column assigning the last ``test_share`` of the rows, rounded up, to test.

    ``order_by`` must order the rows without ties. This is the only non-random split, and the only one
    that sorts the rows, which it does in evenly sized ranges.
    """
    keyed_df = rows.withColumns(
        {"_group": lit(0), "_place": struct(*order_by), "_rows": lit(1)}
    )
    ranked_df = OrderedGroups.of(keyed_df, ["_group"], "_place").running_totals("_rows")
    fraction = Fraction(str(test_share))
    rows_after = col("_rows_total") - col("_rows_before") - 1
    total = col("_rows_total")
    is_held_out = rows_after * fraction.denominator < total * fraction.numerator
    return ranked_df.select(
        *rows.columns, when(is_held_out, TEST).otherwise(TRAIN).alias("split")
    )


def assign_stratified_folds(
    rows: DataFrame, id_column: str, label_column: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Each label's row count differs by at most one between folds."""
    order = _build_stratified_order(rows, id_column, label_column, num_folds, seed)
    boundaries = {
        label: [size * fold // num_folds for fold in range(1, num_folds)]
        for label, size in order.sizes.items()
    }
    return rows.withColumn("fold", order.group_number(boundaries))


def is_train() -> Column:
    """Return a predicate matching rows in the training set."""
    return col("split") == TRAIN


def is_test() -> Column:
    """Return a predicate matching rows in the test set."""
    return col("split") == TEST


@dataclass(frozen=True)
class _Search:
    """Search state for the row at zero-based ``rank`` among a stratum's ``size`` rows in ``bucket``."""

    stratum: int
    bucket: int | tuple
    rank: int
    size: int

    def narrowed(self, counts: Sequence[tuple]) -> "_Search":
        """Narrow the search to the target row's sub-bucket, given sorted (stratum, bucket, sub-bucket, size) tuples."""
        rank = self.rank
        for stratum, bucket, sub_bucket, size in counts:
            if (stratum, bucket) == (self.stratum, self.bucket):
                if rank < size:
                    return _Search(stratum, sub_bucket, rank, size)
                rank -= size
        raise RuntimeError("The rows changed while they were being split")


class _StratifiedRandomOrder:
    """Ordering of the rows in each non-null stratum by seeded hash, with ties broken by id."""

    def __init__(self, rows: DataFrame, id_column: str, stratum: Column, seed: int):
        self.rows, self.stratum = rows, stratum
        self.draw = shiftrightunsigned(
            xxhash64(id_column, lit("split"), lit(seed)), 64 - _DRAW_BITS
        )
        self.position = struct(self.draw, id_column)
        self.first_counts = self._count(
            stratum.isNotNull(), 0, self._leading(BITS_PER_PASS)
        )
        self.sizes = Counter()
        for stratum_value, _, _, size in self.first_counts:
            self.sizes[stratum_value] += size

    def group_number(self, boundaries: Mapping[int, Sequence[int]]) -> Column:
        """Return each row's group index: the number of its stratum's ``boundaries`` at or before its rank."""
        searches = [
            _Search(stratum, 0, rank, self.sizes[stratum]).narrowed(self.first_counts)
            for stratum, ranks in boundaries.items()
            for rank in ranks
            if rank < self.sizes[stratum]
        ]
        group_index = when(self.stratum.isNotNull(), 0)
        for boundary in self._down_to_rows(searches, BITS_PER_PASS) if searches else ():
            is_at_or_after = self.stratum.isin(boundary.stratum) & (
                self.position >= struct(*map(lit, boundary.bucket))
            )
            group_index += is_at_or_after.cast("int")
        return group_index

    def _down_to_rows(self, searches: list[_Search], bits: int) -> list[_Search]:
        """Refine hash buckets of ``bits`` leading bits, one pass at a time, until each is a single row's sort key."""
        is_last_pass = bits + BITS_PER_PASS > _DRAW_BITS or all(
            search.size <= ROWS_TO_COLLECT for search in searches
        )
        predicates = (
            self.stratum.isin(search.stratum) & (self._leading(bits) == search.bucket)
            for search in searches
        )
        sub_bucket = (
            self.position if is_last_pass else self._leading(bits + BITS_PER_PASS)
        )
        counts = self._count(reduce(operator.or_, predicates), bits, sub_bucket)
        narrowed = [search.narrowed(counts) for search in searches]
        return (
            narrowed
            if is_last_pass
            else self._down_to_rows(narrowed, bits + BITS_PER_PASS)
        )

    def _leading(self, bits: int) -> Column:
        return shiftright(self.draw, _DRAW_BITS - bits)

    def _count(self, predicate: Column, bits: int, sub_bucket: Column) -> list[tuple]:
        keyed_df = self.rows.filter(predicate).select(
            self.stratum, self._leading(bits), sub_bucket
        )
        group_cols = ("stratum", "bucket", "sub_bucket")
        return sorted(keyed_df.toDF(*group_cols).groupBy(*group_cols).count().collect())


def _build_stratified_order(
    rows: DataFrame, id_column: str, label_column: str, min_rows: int, seed: int
) -> _StratifiedRandomOrder:
    order = _StratifiedRandomOrder(
        rows, id_column, when(has_valid_label(label_column), col(label_column)), seed
    )
    for value in (0, 1):
        if order.sizes[value] < min_rows:
            raise ValueError(
                f"{label_column} {value} has {order.sizes[value]} rows; a split needs at least {min_rows}"
            )
    return order


def _build_split_column(order: _StratifiedRandomOrder, test_share: float) -> Column:
    boundaries = {
        stratum: [quota]
        for stratum, quota in allocate_test_quotas(order.sizes, test_share).items()
    }
    return lit([TEST, TRAIN, UNLABELLED])[
        coalesce(order.group_number(boundaries), lit(2))
    ]
