"""Near-duplicate detection using SimHash fingerprints, Hamming distance and connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from riskloom.llm.components import find_connected_components
from riskloom.llm.documents import select_text_bytes, without
from riskloom.llm.hamming import FINGERPRINT_BITS, find_pairs_within_distance
from riskloom.llm.texts import Ragged, blocks, concat_ranges, split_words
from riskloom.operators.keyed import join_skew_safe
from riskloom.runtime import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Compute the SimHash ``fingerprint`` for each ``doc_id``.

    A bit is set if it is set in more than half of the document's XXH64 shingle hashes. Words are split on ASCII
    whitespace, A-Z is lowercased, and repeated shingles count every time. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts with no words get a fingerprint of zero.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            hashes = _hash_shingles(Ragged.of_bytes(batch["text"]), shingle_words)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": _majority_bits(hashes)}
            )

    return select_text_bytes(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component of fingerprints within ``max_distance``.
    Fingerprints are deduplicated before the search, so exact duplicates add no search cost. Null and empty texts
    form one group. Ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input
    returns an empty result.
    """
    doc_fingerprints = checkpoint(fingerprints(docs, shingle_words))
    nodes = checkpoint(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("copies")
        )
    )
    roots = find_connected_components(
        find_pairs_within_distance(nodes.drop("copies"), max_distance)
    )
    duplicate_groups = checkpoint(
        nodes.join(roots, "node", "left")
        .filter(isnotnull("root") | (col("copies") > 1))
        .select("fingerprint", coalesce("root", "node").alias("component_id"))
    )
    members = join_skew_safe(
        doc_fingerprints, duplicate_groups, ["fingerprint"], "left"
    )
    return members.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def keep_one_per_group(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` group, preserving all columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return without(docs, groups.filter(col("doc_id") != col("component_id")))


def _hash_shingles(texts: Ragged, shingle_words: int) -> Ragged:
    words, word_offsets = split_words(texts)
    word_counts = np.diff(word_offsets)
    n_shingles = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = concat_ranges(word_offsets[:-1], n_shingles)
    stops = np.minimum(starts + shingle_words, np.repeat(word_offsets[1:], n_shingles))
    text = words.values.tobytes()
    digest = xxhash.xxh64_intdigest
    bounds = zip(words.offsets[starts].tolist(), (words.offsets[stops] - 1).tolist())
    return Ragged.of_lengths(
        np.array([digest(text[start:stop], SEED) for start, stop in bounds], np.uint64),
        n_shingles,
    )


def _majority_bits(hashes: Ragged) -> np.ndarray:
    majority = np.zeros(len(hashes), np.uint64)
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        votes = Ragged((hashes.values >> bit) & np.uint64(1), hashes.offsets).sums()
        majority |= (2 * votes > hashes.lengths).astype(np.uint64) << bit
    return majority.view(np.int64)
