"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted by hashing their word k-grams and keeping the minimum of each
sliding window of hashes. A shared span of ``span`` words contains one full window, so both sides select the
same fingerprint and there are no false negatives. Document fingerprints are joined to benchmark fingerprints,
and each hit is expanded into its surrounding spans, which are verified against the benchmark text. Both steps
are lookups, so a phrase that is frequent on both sides does not cause a cross product of documents and items.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from riskloom.llm.documents import let, select_text_bytes, without
from riskloom.llm.hashing import hash_ngrams, sliding_min, word_hashes
from riskloom.llm.texts import (
    ALPHANUMERIC_TABLE,
    Ragged,
    blocks,
    group_structs_by_parent,
    concat_ranges,
    split_words,
)
from riskloom.operators.keyed import join_skew_safe
from riskloom.runtime import materialise_to_parquet

WINDOW_WORDS = 10
# A fixed-size (8 MB) bitmap filters out most non-matching fingerprints before the join.
FILTER_BITS = 1 << 26
_SPANS_PER_HIT = 16
_WINNOWED = "doc_id long, n_words long, hits array<struct<fingerprint long, span long, start long, context binary>>"


@dataclass(frozen=True)
class Winnowed:
    """A batch of tokenised texts and their word hashes, for fingerprinting spans of any length."""

    words: Ragged
    first_words: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Winnowed":
        words, first_words = split_words(Ragged.of_bytes(texts), ALPHANUMERIC_TABLE)
        return cls(words, first_words, word_hashes(words))

    def fingerprints(self, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start word and fingerprint (from the minimum k-gram hash) per ``span``-word window."""
        ngram_size = (2 * span + 2) // 3
        counts = np.maximum(np.diff(self.first_words) - span + 1, 0)
        starts = concat_ranges(self.first_words[:-1], counts)
        minima = sliding_min(
            hash_ngrams(self.hashes, ngram_size), span - ngram_size + 1
        )
        return (
            np.repeat(np.arange(len(counts)), counts),
            starts,
            (minima[starts] + np.uint64(span)).view(np.int64),
        )

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the words in each range, joined by spaces."""
        return self.words.cut(
            self.words.offsets[starts], self.words.offsets[stops] - 1
        ).to_binaries()


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the matched word ``spans`` and their benchmark ``item_ids`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit if it
    is part of a match with ``window_words`` consecutive words of an item, or with an entire shorter item. Null
    texts have no words. Duplicate items count once; items with a null ``item_id`` match but are not listed.
    Documents are deduplicated with ``deduplicate_by_id`` and extra columns are ignored. Empty ``docs`` produce
    no rows, and an empty ``benchmark`` produces no hits.
    """
    windows = materialise_to_parquet(
        _build_benchmark_windows(benchmark, window_words).distinct()
    )
    spans = [row.span for row in windows.select("span").distinct().collect()]
    winnowed = materialise_to_parquet(
        _winnow(docs, spans or [window_words], _build_bitmap(windows))
    )
    hits = join_skew_safe(
        winnowed.select("doc_id", inline("hits")),
        materialise_to_parquet(windows.select("fingerprint").distinct()),
        ["fingerprint"],
        "left_semi",
    )
    matches = join_skew_safe(
        _expand_hits(hits), windows.select("passage", "item_id"), ["passage"]
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        _covered_positions(collect_set(struct("start", "span"))).alias("covered"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    covered = coalesce("covered", array())
    return (
        winnowed.drop("hits")
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            size(covered).cast("long").alias("n_hit"),
            let(covered, _positions_to_ranges).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def keep_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents in which ``detect_contamination`` finds no hits, preserving all columns."""
    return without(
        docs,
        detect_contamination(docs, benchmark, window_words).filter(col("n_hit") > 0),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            items = Winnowed.of(block["text"])
            spans = np.minimum(np.diff(items.first_words), window_words)
            for span in np.unique(spans[spans > 0]).tolist():
                item_idx, starts, fingerprints = items.fingerprints(span)
                span_mask = spans[item_idx] == span
                yield pa.record_batch(
                    {
                        "item_id": block["item_id"].take(item_idx[span_mask]),
                        "fingerprint": fingerprints[span_mask],
                        "span": spans[item_idx[span_mask]],
                        "passage": items.passages(
                            starts[span_mask], starts[span_mask] + span
                        ),
                    }
                )

    items = benchmark.select(
        "item_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, fingerprint long, span long, passage binary"
    return items.mapInArrow(extract_windows, schema).withColumn(
        "passage", col("passage").cast("string")
    )


def _build_bitmap(windows: DataFrame) -> np.ndarray:
    bits = windows.select(
        col("fingerprint").bitwiseAND(FILTER_BITS - 1).cast("int").alias("bit")
    )
    cells = bits.groupBy(shiftright("bit", 6).alias("cell")).agg(
        expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
    )
    nonzero_cells = cells.toArrow()
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _winnow(docs: DataFrame, spans: Sequence[int], bitmap: np.ndarray) -> DataFrame:
    """Return each document's fingerprints that pass the bitmap filter, with the text of their source windows."""
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def find_candidate_hits(texts: Winnowed, span: int) -> pa.Table:
        doc_idx, starts, fingerprints = texts.fingerprints(span)
        is_run_start = np.ones(len(starts), bool)
        is_run_start[1:] = (fingerprints[1:] != fingerprints[:-1]) | (
            doc_idx[1:] != doc_idx[:-1]
        )
        is_run_start[::_SPANS_PER_HIT] = True
        run_bounds = np.append(np.flatnonzero(is_run_start), len(starts))
        bit_idx = fingerprints[is_run_start] & (FILTER_BITS - 1)
        candidate_runs = np.flatnonzero(
            (broadcast_bitmap.value[bit_idx >> 6] >> (bit_idx & 63)) & 1
        )
        first = run_bounds[candidate_runs]
        last = run_bounds[candidate_runs + 1] - 1
        return pa.table(
            {
                "owner": doc_idx[first],
                "fingerprint": fingerprints[first],
                "span": np.full(len(first), span),
                "start": starts[first] - texts.first_words[doc_idx[first]],
                "context": texts.passages(starts[first], starts[last] + span),
            }
        )

    def winnow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = Winnowed.of(block["text"])
            candidates = pa.concat_tables(
                find_candidate_hits(texts, span) for span in spans
            ).sort_by("owner")
            fields = {
                name: candidates[name].combine_chunks()
                for name in candidates.column_names
            }
            hits = group_structs_by_parent(
                fields.pop("owner").to_numpy(), len(block), **fields
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": np.diff(texts.first_words),
                    "hits": hits,
                }
            )

    return select_text_bytes(docs).mapInArrow(winnow_partition, _WINNOWED)


def _expand_hits(hits: DataFrame) -> DataFrame:
    """Explode each hit's context into one text passage per span."""
    span = col("span").cast("int")

    def build_passages(words: Column) -> Column:
        starts = sequence(lit(1), size(words) - span + 1)
        return transform(
            starts, lambda start: array_join(F.slice(words, start, span), " ")
        )

    spans = posexplode(
        let(split(col("context").cast("string"), " "), build_passages)
    ).alias("shift", "passage")
    exploded = hits.select("doc_id", "start", "span", spans)
    return exploded.select(
        "doc_id", (col("start") + col("shift")).alias("start"), "span", "passage"
    )


def _covered_positions(spans: Column) -> Column:
    positions = transform(
        spans,
        lambda match: sequence(match["start"], match["start"] + match["span"] - 1),
    )
    return sort_array(array_distinct(flatten(positions)))


def _positions_to_ranges(positions: Column) -> Column:
    """Merge ascending positions into maximal half-open ranges ``[start, stop)``."""
    firsts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    lasts = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("stop")),
    )
