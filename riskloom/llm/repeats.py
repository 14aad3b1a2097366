"""Exact substring deduplication using a content-partitioned suffix array.

A corpus-wide suffix array would not fit in a single task, and suffix arrays over arbitrary shards would miss
cross-shard duplicates. Instead, each window of ``min_bytes`` gets an anchor (a minimizer): the minimum hash of
the shorter n-grams inside it. Identical windows have identical anchors. Consecutive windows with the same anchor
form a segment, and all segments of an anchor go to the same batch, whose Burrows-Wheeler transform and longest
common prefix (LCP) array identify the repeated windows (see ``bwt``).

Text is only shuffled for candidate duplicates, since an anchor that occurs once cannot be part of a repeat.
Segments are deduplicated by anchor and digest and weighted by their occurrence count, so even a passage shared by
a third of the corpus is indexed once. Indexing cost is quadratic in string length, so the anchor bytes, which
all segments of an anchor share, are removed first. Skewed anchors, with too many distinct segments for one batch,
fall back to exploding and counting individual windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    inline,
    length,
    lit,
    overlay,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from riskloom.llm import bwt
from riskloom.llm.documents import let, select_text_bytes
from riskloom.llm.hashing import hash_ngrams, sliding_min
from riskloom.llm.texts import Ragged, blocks, concat_ranges
from riskloom.operators.keyed import broadcast_if_small, join_skew_safe, salted_join
from riskloom.runtime import preferring, materialise_to_parquet, create_work_dir

MIN_BYTES = 200
CROWDED_ANCHOR = 2048
COLLECTION_BYTES = 4 << 20
_HASHED_AT_ONCE = 1 << 16
# Every step is materialised, after which its shuffle files would only waste executor disk space.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_SEGMENT = ["anchor", "digest"]


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowded_anchor: int = CROWDED_ANCHOR
) -> DataFrame:
    """Return each document's ``n_bytes``, maximal repeated UTF-8 byte ``spans`` and remaining bytes (``kept``).

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs elsewhere, in the same or
    another document. All occurrences are removed, and spans may split a multi-byte character. Null texts are
    treated as empty, and texts shorter than ``min_bytes`` are unchanged. Ids are handled as in
    ``deduplicate_by_id``, other columns are ignored, and empty input returns an empty result.
    """
    texts = select_text_bytes(docs)
    with preferring(docs.sparkSession, _FREE_SHUFFLES):
        spans = materialise_to_parquet(
            _merged(_find_repeated_ranges(texts, min_bytes, crowded_anchor))
        )
    texts_with_spans = texts.join(broadcast_if_small(spans), "doc_id", "left")
    return texts_with_spans.withColumn("spans", coalesce("spans", array())).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("text"), col("spans")).alias("kept"),
    )


def _find_repeated_ranges(
    texts: DataFrame, min_bytes: int, crowded_anchor: int
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` for byte ranges that together cover all repeated windows.

    The segment tables grow with the corpus, so they are never broadcast. Their joins are salted using the key
    counts already computed.
    """
    anchor_bytes = -(-min_bytes // 2)
    segments = materialise_to_parquet(
        _build_anchor_segments(texts, min_bytes, anchor_bytes)
    )
    # If the last window starts after the anchor, the anchor recurs and the segment may contain an internal repeat.
    anchor_recurs = col("lead") < col("size") - min_bytes
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(anchor_recurs.cast("int") + 1).alias("n")
    )
    repeated_anchors = materialise_to_parquet(anchor_counts.filter(col("n") > 1))
    candidates = materialise_to_parquet(
        salted_join(segments, repeated_anchors, repeated_anchors, "left_semi")
    )

    first_aggs = [
        first(name).alias(name) for name in ("doc_id", "offset", "size", "lead")
    ]
    distinct = materialise_to_parquet(
        candidates.groupBy(*_SEGMENT).agg(count("*").alias("copies"), *first_aggs)
    )
    flag_aggs = (count("*") > crowded_anchor).alias("crowded"), bool_or(
        anchor_recurs
    ).alias("periodic")
    flagged_anchors = materialise_to_parquet(
        distinct.groupBy("anchor").agg(*flag_aggs).filter("crowded OR periodic")
    )
    pieces = materialise_to_parquet(
        _attach_segment_text(
            join_skew_safe(distinct, flagged_anchors, ["anchor"], "left").fillna(False),
            texts,
        )
    )

    skipped_bytes = when(col("periodic"), 0).otherwise(anchor_bytes - 1)
    segment_ranges = _search(
        pieces.filter(~col("crowded")).withColumn("skipped", skipped_bytes), min_bytes
    )
    if not flagged_anchors.filter("crowded").isEmpty():
        segment_ranges = segment_ranges.union(
            _count_windows(pieces.filter("crowded"), min_bytes)
        )
    doc_ranges = salted_join(
        candidates.drop("size", "lead"),
        materialise_to_parquet(segment_ranges),
        distinct.select(*_SEGMENT, "copies"),
    )
    return doc_ranges.select(
        "doc_id",
        *((col("offset") + col(bound)).alias(bound) for bound in ("start", "stop"))
    )


def _build_anchor_segments(
    texts: DataFrame, min_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Group consecutive windows with the same anchor into segments.

    ``lead`` is the byte offset of the anchor's first occurrence within the segment.
    """
    ngrams_per_window = min_bytes - anchor_bytes + 1

    def segment_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = Ragged.of_bytes(batch["text"])
        hashes = hash_ngrams(data.values, anchor_bytes).view(np.int64)
        min_hashes = sliding_min(hashes, ngrams_per_window)
        # Also split at the start of each text and, in periodic text, after every ``ngrams_per_window`` windows.
        boundaries = np.union1d(
            np.flatnonzero(min_hashes[1:] != min_hashes[:-1]) + 1, data.offsets
        )
        counts = -(-np.diff(boundaries) // ngrams_per_window)
        starts = np.repeat(boundaries[:-1], counts) + ngrams_per_window * concat_ranges(
            np.zeros_like(counts), counts
        )
        doc_indices = np.searchsorted(data.offsets, starts, side="right") - 1
        stops = np.minimum(
            np.append(starts, boundaries[-1])[1:] + min_bytes - 1,
            data.offsets[doc_indices + 1],
        )
        has_full_window = stops - starts >= min_bytes
        starts, doc_indices, stops = (
            starts[has_full_window],
            doc_indices[has_full_window],
            stops[has_full_window],
        )
        text = data.values.tobytes()
        digests = [
            xxhash.xxh3_64_intdigest(text[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return pa.record_batch(
            {
                "anchor": min_hashes[starts],
                "digest": np.array(digests, np.uint64).view(np.int64),
                "doc_id": batch["doc_id"].to_numpy()[doc_indices],
                "offset": (starts - data.offsets[doc_indices]).astype(np.int32),
                "size": (stops - starts).astype(np.int32),
                "lead": hashes[starts[:, None] + np.arange(ngrams_per_window)]
                .argmin(axis=1)
                .astype(np.int32),
            }
        )

    schema = "anchor long, digest long, doc_id long, offset int, size int, lead int"
    return texts.mapInArrow(
        lambda batches: map(segment_batch, blocks(batches, _HASHED_AT_ONCE)), schema
    )


def _attach_segment_text(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace each segment's position columns with its text bytes."""
    segment_struct = struct(*segments.drop("doc_id").columns)
    doc_segments = materialise_to_parquet(
        segments.groupBy("doc_id").agg(collect_list(segment_struct).alias("wanted"))
    )

    def extract_segments(text: Column) -> Column:
        return transform(
            "wanted",
            lambda seg: seg.withField(
                "text", text.substr(seg["offset"] + 1, seg["size"])
            ),
        )

    matched_docs = texts.join(
        broadcast_if_small(doc_segments.select("doc_id")), "doc_id", "left_semi"
    ).join(doc_segments, "doc_id")
    return matched_docs.select(inline(let(col("text"), extract_segments))).drop(
        "offset", "size"
    )


def _search(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Find the repeated ranges in each segment, using one suffix array per batch.

    ``skipped`` bytes of the anchor are left out of the index and must lie within every window of the segment.
    Two windows match if their remaining bytes fall in the same LCP interval and they have the same anchor at
    the same offset.
    """
    work_dir = create_work_dir(pieces.sparkSession)

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Ragged.of_bytes(batch["text"])
        skipped_bytes = batch["skipped"].to_numpy()
        index = bwt.build_suffix_index(texts, min_bytes, work_dir)
        window_counts = texts.lengths + skipped_bytes - min_bytes + 1
        windows = Ragged.of_lengths(
            concat_ranges(texts.offsets[:-1], window_counts), window_counts
        )
        row_indices = windows.owners()
        starts = windows.places()
        ranks = index.ranks[windows.values]
        trimmed_intervals, full_intervals = (
            np.cumsum(index.lcp < min_bytes - gap)[ranks]
            for gap in (skipped_bytes.max(), 0)
        )
        intervals = np.where(
            skipped_bytes[row_indices], trimmed_intervals, full_intervals
        )
        anchors = np.unique_inverse(batch["anchor"].to_numpy()).inverse_indices[
            row_indices
        ]
        anchor_offsets = np.where(
            skipped_bytes[row_indices],
            batch["lead"].to_numpy()[row_indices] - starts,
            0,
        )
        group_ids = np.unique_inverse(
            (intervals * len(texts) + anchors) * min_bytes + anchor_offsets
        ).inverse_indices
        is_repeated = (
            np.bincount(group_ids, batch["copies"].to_numpy()[row_indices])[group_ids]
            > 1
        )
        row_indices = row_indices[is_repeated]
        starts = starts[is_repeated]
        is_range_start = (np.diff(row_indices, prepend=-1) != 0) | (
            np.diff(starts, prepend=0) != 1
        )
        ranges = batch.select(_SEGMENT).take(row_indices[is_range_start])
        ranges = ranges.append_column(
            "start", pa.array(starts[is_range_start], pa.int32())
        )
        return ranges.append_column(
            "stop",
            pa.array(starts[np.roll(is_range_start, -1)] + min_bytes, pa.int32()),
        )

    trimmed_text = overlay("text", lit(b""), col("lead") + 1, "skipped").alias("text")
    trimmed_segments = pieces.select(
        *_SEGMENT, "copies", "lead", "skipped", trimmed_text
    )
    partitioned = trimmed_segments.repartition("anchor").sortWithinPartitions("anchor")
    schema = "anchor long, digest long, start int, stop int"
    return partitioned.mapInArrow(
        lambda batches: map(search_batch, _rebatch_by_anchor(batches)), schema
    )


def _count_windows(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeated windows by counting their hashes, without moving an anchor's segments to one partition."""
    starts = explode(sequence(lit(0), length("text") - min_bytes)).alias("start")
    window_hash = xxhash64(substring("text", col("start") + 1, min_bytes)).alias(
        "window"
    )
    windows = materialise_to_parquet(
        pieces.repartition("digest")
        .select("*", starts)
        .select(*_SEGMENT, "copies", "start", window_hash)
    )
    counts = materialise_to_parquet(
        windows.groupBy("anchor", "window")
        .agg(F.sum("copies").alias("n"))
        .filter(col("n") > 1)
    )
    repeated = salted_join(windows, counts, counts, "left_semi")
    return repeated.select(*_SEGMENT, "start", col("start") + min_bytes)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no anchor is split across batches. The input must be sorted by anchor."""
    buffer = None
    for batch in blocks(batches, COLLECTION_BYTES // 8):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        if last_anchor_start and buffer["text"].nbytes >= COLLECTION_BYTES:
            yield buffer.slice(0, last_anchor_start)
            buffer = buffer.slice(last_anchor_start)
    if buffer is not None:
        yield buffer


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into a sorted array of spans per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_ranges = ranges.withColumn(
        "opens", coalesce(col("start") > prev_max_stop, lit(True))
    )
    runs = flagged_ranges.withColumn("run", count_if("opens").over(doc_window)).groupBy(
        "doc_id", "run"
    )
    spans = runs.agg(
        struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias("span")
    )
    return spans.groupBy("doc_id").agg(sort_array(collect_list("span")).alias("spans"))


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_gaps(data: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], length(data))
        return zip_with(
            starts,
            stops,
            lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
        )

    return array_join(let(text, extract_gaps), "").cast("binary")
