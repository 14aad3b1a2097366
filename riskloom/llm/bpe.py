"""Byte-level BPE encoding over overlapping chunks, and decoding.

Merges never cross a pre-token boundary, so a text split at those boundaries can be encoded in pieces. Finding
them requires a sequential scan, which would confine a long document to one task. Instead, overlapping chunks
are scanned in parallel. A scan that starts inside a pre-token is initially misaligned, but once it shares a
boundary with the previous chunk's scan, all later boundaries match. The text is split at these shared
boundaries, and the pieces are encoded in parallel and reassembled in order. Single-chunk texts need no shuffle.
"""

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    flatten,
    lag,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from riskloom.llm.documents import deduplicate_by_id
from riskloom.llm.sharing import limit_arrow_batch_size, share
from riskloom.llm.texts import blocks, split_by_size
from riskloom.operators.keyed import broadcast_if_small
from riskloom.runtime import materialise_to_parquet

# The pre-token pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 16384
OVERLAP_CHARS = 128
# Truncating a chunk can change its last pre-tokens: "'ll" truncated to "'l" splits into two.
_UNSTABLE_PRE_TOKENS = 2
_IDS_PER_BATCH = 1 << 20
_CHUNK_SCHEMA = "doc_id long, start long, text string"


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks of byte strings, which are also their token ids, and a pre-token pattern without lookbehind."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a local rank file on the driver; defaults to ``byte_bpe_50k`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
            "rb",
        ) as rank_file:
            return cls(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_file)
                },
                pattern,
            )

    def ids(self, text: str) -> np.ndarray:
        """Return the token ids of a text that starts and ends on pre-token boundaries."""
        try:
            return self.encoder.encode_to_numpy(text).view(np.int32)
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive whitespace characters.
            pre_tokens = (match[0] for match in regex.finditer(self.pattern, text))
            return np.concatenate(
                list(map(self._unsplitting.encode_to_numpy, pre_tokens))
            ).view(np.int32)

    def bytes_of(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to concatenated bytes, or null for a null list or an unknown id."""
        ids = id_lists.flatten()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        in_range_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(in_range_ids), mask=id_lists.is_null()
            ),
            b"",
        )

    @cached_property
    def _unsplitting(self) -> tiktoken.Encoding:
        return replace(self, pattern="(?s).+").encoder

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    round_trip: bool = False,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids``, identical to encoding each text unchunked without special tokens.

    ``round_trip`` adds the same column as ``decode`` without a second Python worker per encoding task.
    Null or empty text produces no tokens. If two chunks share no boundary, as inside a word longer than the
    overlap, the rest of that text is encoded as one piece. Document ids are handled by ``deduplicate_by_id``,
    other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most as long as a chunk")
    broadcast_vocab = share(docs_df.sparkSession, vocabulary)
    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = deduplicate_by_id(docs_df).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    is_long = octet_length("text") > chunk_chars + overlap_chars
    short_df, long_df = (
        texts_df.filter(condition).withColumn("text", make_valid_utf8("text"))
        for condition in (~is_long, is_long)
    )

    boundaries_df = materialise_to_parquet(
        _find_shared_boundaries(
            _pre_tokenise(
                _split_into_chunks(long_df, chunk_chars, overlap_chars),
                vocabulary.pattern,
                overlap_chars,
            )
        )
    )
    chunks_df = long_df.join(broadcast_if_small(boundaries_df), "doc_id").mapInArrow(
        _split_at_boundaries, _CHUNK_SCHEMA
    )
    ordered_token_ids = sort_array(collect_list(struct("start", "token_ids")))[
        "token_ids"
    ]
    reassembled_df = (
        _encode(_repartition_chunks(chunks_df), broadcast_vocab)
        .groupBy("doc_id")
        .agg(flatten(ordered_token_ids).alias("token_ids"))
    )
    return _encode(short_df, broadcast_vocab, round_trip).unionByName(
        _decode(reassembled_df, broadcast_vocab) if round_trip else reassembled_df
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the concatenated raw bytes of each row's ``token_ids``.

    The bytes need not be valid UTF-8. A null list, or one with an out-of-vocabulary id, gives null.
    An input column named ``decoded`` is replaced.
    """
    return _decode(
        encoded_df.drop("decoded"), share(encoded_df.sparkSession, vocabulary)
    )


def _decode(encoded_df: DataFrame, broadcast_vocab: Broadcast) -> DataFrame:
    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
            for start, stop in split_by_size(lengths, _IDS_PER_BATCH):
                block = batch.slice(start, stop - start)
                yield block.append_column(
                    "decoded", broadcast_vocab.value.bytes_of(block["token_ids"])
                )

    return encoded_df.mapInArrow(
        decode_batches,
        StructType([*encoded_df.schema, StructField("decoded", BinaryType())]),
    )


def _repartition_chunks(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.repartition("doc_id", "start")


def _build_chunk_batch(
    doc_id: int, text: str, bounds: Sequence[tuple[int, int]]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": [doc_id] * len(bounds),
            "start": [start for start, _ in bounds],
            "text": [text[start:stop] for start, stop in bounds],
        }
    )


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for doc_id, text in zip(
                block["doc_id"].to_pylist(), block["text"].to_pylist()
            ):
                starts = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
                yield _build_chunk_batch(
                    doc_id,
                    text,
                    [(start, start + chunk_chars + overlap_chars) for start in starts],
                )

    return _repartition_chunks(texts_df.mapInArrow(split_texts, _CHUNK_SCHEMA))


def _pre_tokenise(chunks_df: DataFrame, pattern: str, overlap_chars: int) -> DataFrame:
    """Find the pre-token boundaries in the first and last ``overlap_chars`` characters of each chunk.

    A boundary after whitespace is not a safe split point, because how whitespace splits depends on what follows it.
    """

    def scan_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_token_regex = regex.compile(pattern)
        boundaries_type = pa.list_(pa.int64())
        for block in blocks(batches):
            heads, tails = [], []
            for start, text in zip(
                block["start"].to_pylist(), block["text"].to_pylist()
            ):
                stable_offsets = [
                    match.start() for match in pre_token_regex.finditer(text)
                ][1:-_UNSTABLE_PRE_TOKENS]
                head = stable_offsets[: bisect_left(stable_offsets, overlap_chars)]
                tail = stable_offsets[
                    bisect_left(stable_offsets, len(text) - overlap_chars) :
                ]
                heads.append(
                    [
                        start + offset
                        for offset in head
                        if not text[offset - 1].isspace()
                    ]
                )
                tails.append([start + offset for offset in tail])
            boundary_arrays = [
                pa.array(heads, boundaries_type),
                pa.array(tails, boundaries_type),
            ]
            yield pa.record_batch(
                [block["doc_id"], block["start"], *boundary_arrays],
                ["doc_id", "start", "head", "tail"],
            )

    return chunks_df.mapInArrow(
        scan_boundaries, "doc_id long, start long, head array<long>, tail array<long>"
    )


def _find_shared_boundaries(boundaries_df: DataFrame) -> DataFrame:
    """Return each document's ordered split points: each chunk's first boundary shared with its predecessor, or null."""
    previous_tail = lag("tail").over(Window.partitionBy("doc_id").orderBy("start"))
    split_point = when(col("start") == 0, col("start")).otherwise(
        array_min(array_intersect("head", previous_tail))
    )
    split_points_df = boundaries_df.select(
        "doc_id", struct("start", split_point.alias("cut")).alias("seam")
    )
    return split_points_df.groupBy("doc_id").agg(
        sort_array(collect_list("seam"))["cut"].alias("cuts")
    )


def _split_at_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        for row in block.to_pylist():
            valid_boundaries = takewhile(
                lambda boundary: boundary is not None, row["cuts"]
            )
            yield _build_chunk_batch(
                row["doc_id"],
                row["text"],
                list(pairwise([*valid_boundaries, len(row["text"])])),
            )


def _encode(
    texts_df: DataFrame, broadcast_vocab: Broadcast, round_trip: bool = False
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids = pa.array(
                list(map(broadcast_vocab.value.ids, block["text"].to_pylist())),
                pa.list_(pa.int32()),
            )
            encoded = block.drop_columns("text").append_column("token_ids", ids)
            yield (
                encoded.append_column("decoded", broadcast_vocab.value.bytes_of(ids))
                if round_trip
                else encoded
            )

    schema = f"{texts_df.drop('text').schema.toDDL()}, token_ids array<int>"
    return texts_df.mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )
