"""Count keys derived from rows, with map-side aggregation before the shuffle."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BUFFERED_KEYS = 1 << 20

Counts = tuple[pa.Array, pa.Array]


def count_by_key(keys: pa.Array) -> Counts:
    """Return the distinct keys and their counts."""
    return tuple(pc.value_counts(keys).flatten())


def aggregate_counts(
    df: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Counts]],
    key_col: str,
    key_type: str,
) -> DataFrame:
    """Sum the counts that ``count_fn`` yields for the batches of ``df`` into a total ``n`` per ``key_col``."""

    def combine_counts(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = (
            pa.Table.from_batches(buffer)
            .group_by(key_col, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"}).to_batches(1 << 16)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for keys, counts in count_fn(batches):
            buffer.append(pa.record_batch({key_col: keys, "n": counts}))
            if sum(map(len, buffer)) >= MAX_BUFFERED_KEYS:
                buffer = combine_counts(buffer)
                if sum(map(len, buffer)) >= MAX_BUFFERED_KEYS // 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from combine_counts(buffer)

    # Repartition explicitly so that Spark does not run a redundant partial aggregation before the shuffle.
    partial_counts = df.mapInArrow(
        aggregate_partition, f"{key_col} {key_type}, n long"
    ).repartition(key_col)
    return partial_counts.groupBy(key_col).agg(F.sum("n").alias("n"))
