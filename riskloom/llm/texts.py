"""Ragged NumPy arrays for vectorised text processing over whole Arrow batches."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
BLOCK_BYTES = 1 << 20


def build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that maps ``separators`` to spaces and lowercases A-Z."""
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_TABLE = build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class Ragged:
    """Variable-length sequences in a flat buffer. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Create a view of an Arrow string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, values = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(values or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent sequence."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return each value's position within its sequence."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each sequence. Empty sequences sum to zero."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(self.values, self.offsets[:-1][is_nonempty])
        sums = np.zeros((len(self), *nonempty_sums.shape[1:]), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums

    def part(self, start: int, stop: int) -> "Ragged":
        """Return a view of the sequences in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> "Ragged":
        """Extract the given ranges of ``values`` as new sequences."""
        return Ragged.of_lengths(
            self.values[concat_ranges(starts, stops - starts)], stops - starts
        )

    def to_binaries(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(lengths.sum())


def group_structs_by_parent(
    parent_indices: np.ndarray, count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs into ``count`` lists by ``parent_indices``, which must be sorted in ascending order."""
    offsets = np.searchsorted(parent_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


def split_words(
    texts: Ragged, table: bytes = WHITESPACE_TABLE
) -> tuple[Ragged, np.ndarray]:
    """Split texts into words using a table from ``build_translation_table``.

    Return the words, each with one trailing space, and the offsets of each text's words.
    """
    translated = np.insert(
        np.frombuffer(texts.values.tobytes().translate(table), np.uint8),
        texts.offsets[1:],
        SPACE,
    )
    in_word = translated != SPACE
    is_word_end = np.zeros_like(in_word)
    is_word_end[1:] = in_word[:-1] & ~in_word[1:]
    values = translated[in_word | is_word_end]
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), texts.offsets + np.arange(len(texts) + 1)
    )
    return (
        Ragged(values, np.concatenate(([0], np.flatnonzero(values == SPACE) + 1))),
        word_offsets,
    )


def split_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous index ranges, each smaller than ``target_size`` plus the size of its last item."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of text, to bound memory usage."""
    for batch in batches:
        for start, stop in split_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            # Otherwise Arrow's memory pool retains this worker's earlier peak allocation on top of current usage.
            pa.default_memory_pool().release_unused()
            yield batch.slice(start, stop - start)
