"""Read and write token ids as Simple-8b encoded binary shards, sorted by ascending ``doc_id``.

A dataset is a directory containing ``shards/*.s8b`` and a Parquet ``manifest`` that lists them in order. Only
listed shards are read and the manifest is written last, so task retries and aborted jobs cannot corrupt a
dataset. A shard is a sequence of little-endian 64-bit words:

    blocks | document ids | document offsets | block offsets | packed words per block | trailer

Document offsets are measured in tokens and block offsets in words; both include a final end offset. The trailer
holds the document count, block count, ids per block and magic bytes.
"""

import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from riskloom.llm import simple8b
from riskloom.llm.documents import select_text_bytes
from riskloom.llm.sharing import resolve_filesystem, share
from riskloom.llm.texts import Ragged, blocks, split_by_size
from riskloom.llm.tokenizing import ByteLevelTokenizer
from riskloom.runtime import create_local_dataframe
from riskloom.sources import files

MAGIC = b"SIMPLE8B"
END_ID = 0
IDS_PER_SHARD = 1 << 28
_TEXT_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 19
_TRAILER_WORDS = 4
_SHARD_SCHEMA = "name string, first_doc_id long, n_docs long, n_tokens long"


class ShardWriter:
    """Streams documents into one shard. Only the index and one partial block are kept in memory."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.n_tokens = file, 0
        self.unpacked = np.zeros(0, np.uint32)
        self.doc_ids, self.doc_sizes, self.block_sizes, self.packed = (
            [np.zeros(0, np.int64)] for _ in range(4)
        )

    def add(self, doc_ids: np.ndarray, token_ids: Ragged) -> None:
        self.doc_ids.append(doc_ids.copy())
        self.doc_sizes.append(token_ids.lengths)
        self.n_tokens += len(token_ids.values)
        buffer = np.concatenate([self.unpacked, token_ids.values])
        full_blocks, self.unpacked = np.split(
            buffer, [len(buffer) - len(buffer) % simple8b.IDS_PER_BLOCK]
        )
        for start in range(0, len(full_blocks), _IDS_PER_BATCH):
            self._pack(full_blocks[start : start + _IDS_PER_BATCH])

    def finish(self) -> np.ndarray:
        """Write the last block and the index, and return the shard's document ids."""
        self._pack(self.unpacked)
        doc_ids = np.concatenate(self.doc_ids)
        packed_counts = np.concatenate(self.packed)
        offsets = [
            np.concatenate([[0], *sizes]).cumsum()
            for sizes in (self.doc_sizes, self.block_sizes)
        ]
        trailer = [len(doc_ids), len(packed_counts), simple8b.IDS_PER_BLOCK]
        self.file.write(
            np.concatenate([doc_ids, *offsets, packed_counts, trailer])
            .astype("<i8")
            .tobytes()
            + MAGIC
        )
        return doc_ids

    def _pack(self, token_ids: np.ndarray) -> None:
        encoded = simple8b.encode(token_ids)
        self.file.write(encoded.words)
        self.block_sizes.append(np.diff(encoded.offsets))
        self.packed.append(encoded.packed)


class ShardReader:
    """Provides random access to the token ids in one shard."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        if (
            size < 8 * _TRAILER_WORDS
            or file.read_at(len(MAGIC), size - len(MAGIC)) != MAGIC
        ):
            raise ValueError("Not a complete Simple-8b shard")
        trailer_offset = size // 8 - _TRAILER_WORDS
        n_docs, n_blocks, self.block_ids = self._words(
            trailer_offset, trailer_offset + 3
        ).tolist()
        section_ends = np.cumsum([n_docs, n_docs + 1, n_blocks + 1, n_blocks])
        index = np.split(
            self._words(trailer_offset - section_ends[-1], trailer_offset),
            section_ends[:-1],
        )
        self.doc_ids, self.doc_offsets, self.block_offsets, self.packed = index

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        start_block = start // self.block_ids
        stop_block = -(-stop // self.block_ids)
        offsets = self.block_offsets[start_block : stop_block + 1]
        words = self._words(offsets[0], offsets[-1]).view("<u8")
        decoded = simple8b.decode(
            simple8b.EncodedBlocks(
                words, offsets - offsets[0], self.packed[start_block:stop_block]
            )
        )
        return decoded[
            start - start_block * self.block_ids : stop - start_block * self.block_ids
        ]

    def _words(self, start: int, stop: int) -> np.ndarray:
        return np.frombuffer(self.file.read_at(8 * (stop - start), 8 * start), "<i8")


def write_tokens(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer: ByteLevelTokenizer,
    eos_id: int = END_ID,
    shard_ids: int = IDS_PER_SHARD,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write a new dataset to ``dataset_dir`` and return its manifest.

    ``dataset_dir`` must be an absolute path or URI accessible to all executors. ``FileExistsError`` is raised if
    it already contains a dataset. Null or empty texts are encoded as just ``eos_id``, and documents never span
    shards. Document ids are handled as in ``deduplicate_by_id``, other columns are ignored, and empty input
    produces a dataset with no shards.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{dataset_dir}/manifest"):
        raise FileExistsError(f"There is a token data set already in {dataset_dir}")
    broadcast_tokenizer = share(spark, tokenizer)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(f"{dataset_dir}/shards")
        fs.create_dir(path)
        batch_iter = blocks(batches, min(_TEXT_BYTES_PER_BATCH, shard_ids))
        for first_batch in batch_iter:
            name = (
                f"{first_batch['doc_id'][0].as_py():020d}-{uuid.uuid4().hex[:12]}.s8b"
            )
            with fs.open_output_stream(f"{path}/{name}") as file:
                writer = ShardWriter(file)
                for batch in chain([first_batch], batch_iter):
                    ids = broadcast_tokenizer.value.encode(
                        Ragged.of_bytes(batch["text"])
                    )
                    ids_with_eos = Ragged.of_lengths(
                        np.insert(ids.values, ids.offsets[1:], eos_id), ids.lengths + 1
                    )
                    writer.add(batch["doc_id"].to_numpy(), ids_with_eos)
                    if writer.n_tokens >= shard_ids:
                        break
                doc_ids = writer.finish()
            metadata = {
                "name": name,
                "first_doc_id": doc_ids[0],
                "n_docs": len(doc_ids),
                "n_tokens": writer.n_tokens,
            }
            yield pa.RecordBatch.from_pylist([metadata])

    texts = select_text_bytes(docs.withColumn("text", make_valid_utf8("text")))
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = sorted(
        sorted_texts.mapInArrow(write_shards, _SHARD_SCHEMA).collect(),
        key=lambda shard: shard.first_doc_id,
    )
    starts = accumulate((shard.n_tokens for shard in shards), initial=0)
    manifest_rows = [
        shard.asDict() | {"start": start} for shard, start in zip(shards, starts)
    ]
    manifest = create_local_dataframe(
        spark, manifest_rows, StructType.fromDDL(f"{_SHARD_SCHEMA}, start long")
    )
    manifest.coalesce(1).write.parquet(f"{dataset_dir}/manifest")
    return manifest


def read_tokens(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (token offset in the dataset), ``n_tokens`` and ``ids``.

    ``ids`` is a single binary value of little-endian unsigned 32-bit integers, ready for use by a data loader.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(f"{dataset_dir}/shards")
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{manifest_row['name']}") as file:
                reader = ShardReader(file)
                for start, stop in split_by_size(
                    np.diff(reader.doc_offsets), _IDS_PER_BATCH
                ):
                    offsets = reader.doc_offsets[start : stop + 1]
                    ids = Ragged(
                        reader.ids(offsets[0], offsets[-1]).view(np.uint8),
                        4 * (offsets - offsets[0]),
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start:stop],
                            "start": manifest_row["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": ids.to_binaries(),
                        }
                    )

    manifest = spark.read.parquet(f"{dataset_dir}/manifest")
    partitioned_manifest = manifest.repartition(max(manifest.count(), 1))
    return partitioned_manifest.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )
