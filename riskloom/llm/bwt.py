"""The Burrows-Wheeler transform, LCP array and suffix order of a string collection, built column by column.

Every pass inserts one more suffix of every string, from the last column to the first (Bauer, Cox and Rosone,
"Lightweight algorithms for constructing and inverting the BWT of string collections", 2013; the LCP updates
are those of Cox, Garofalo, Rosone and Sciortino, 2016). A pass reads the partial transform from one file and
writes the extended one to the next, both sequentially and a block at a time. It also computes the insertion
position of each string's next suffix and its longest common prefix (LCP) with each of its two neighbours.

An entry stores the symbol preceding its suffix in the low byte, and the capped length of the LCP with the
previous suffix in the higher bits.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import NativeFile

from riskloom.llm.sharing import resolve_filesystem
from riskloom.llm.texts import Ragged

BLOCK_ENTRIES = 1 << 17
_POSITION_BITS = 24
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SYMBOL_START_KEYS = np.arange(256, dtype=np.uint32) << _POSITION_BITS


@dataclass(frozen=True)
class SuffixIndex:
    """The sorted suffixes of a collection. Empty suffixes sort first, and prefixes never cross string boundaries."""

    bwt: np.ndarray
    """The byte before each suffix, or -1 before a whole string."""
    lcp: np.ndarray
    """The length of the longest common prefix of each suffix and its predecessor."""
    ranks: np.ndarray
    """The inverse suffix array: the rank of the suffix starting at each byte of the collection."""


def build_suffix_index(
    strings: Ragged, max_lcp: int, temp_dir: str, block_entries: int = BLOCK_ENTRIES
) -> SuffixIndex:
    """Index one or more byte strings, capping LCPs at ``max_lcp`` and writing intermediate files to ``temp_dir``."""
    longest_first = np.argsort(-strings.lengths, kind="stable")
    starts = strings.offsets[longest_first]
    lengths = strings.lengths[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths[0] + 2), side="right")
    entry_dtype = np.min_scalar_type((max_lcp << 8) | 0xFF)
    fs, path = resolve_filesystem(temp_dir)
    path_prefix = f"{path}/bwt-{uuid.uuid4().hex}"

    scanner, size = _PassScanner(0, entry_dtype), 0
    fs.open_output_stream(f"{path_prefix}-{lengths[0] + 1}").close()
    for column in range(lengths[0], -1, -1):
        num_active = active_counts[column]
        positions, prev_lcp, next_lcp = scanner.next_suffixes(num_active, max_lcp)
        symbols = (
            strings.values[starts[:num_active] + column - 1]
            if column
            else np.zeros(num_active, np.uint8)
        )
        scanner = _PassScanner(num_active, entry_dtype)
        size = size + num_active
        previous_path = f"{path_prefix}-{column + 1}"
        with fs.open_input_stream(previous_path) as input_stream, fs.open_output_stream(
            f"{path_prefix}-{column}"
        ) as output_stream:
            new_entries = ((prev_lcp << 8) | symbols).astype(entry_dtype)
            for block, insert_offsets, string_ids in _merge(
                input_stream, size, positions, new_entries, next_lcp, block_entries
            ):
                output_stream.write(block)
                scanner.see(block, insert_offsets, string_ids)
        fs.delete_file(previous_path)
    with fs.open_input_stream(f"{path_prefix}-0") as final_stream:
        entries = np.frombuffer(final_stream.read(), entry_dtype)
    fs.delete_file(f"{path_prefix}-0")

    bwt = (entries & 0xFF).astype(np.int16)
    bwt[positions] = -1
    inverse_lf = np.argsort(bwt, kind="stable")
    ranks = np.empty(len(strings.values), np.int64)
    for column in range(lengths[0]):
        positions = positions[: active_counts[column + 1]]
        ranks[starts[: len(positions)] + column] = positions
        positions = inverse_lf[positions]
    return SuffixIndex(bwt, entries >> 8, ranks)


def _merge(
    input_stream: NativeFile,
    size: int,
    positions: np.ndarray,
    new_entries: np.ndarray,
    next_lcp: np.ndarray,
    block_entries: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge new entries into the partial BWT, yielding each block with its new entries' offsets and string ids."""
    string_ids = np.argsort(positions)
    positions = positions[string_ids]
    new_entries = new_entries[string_ids]
    next_lcp = next_lcp[string_ids] << 8
    for start in range(0, size, block_entries):
        stop = min(start + block_entries, size)
        lcp_start, insert_start, lcp_stop, insert_stop = np.searchsorted(
            positions, (start - 1, start, stop - 1, stop)
        )
        insert_offsets = positions[insert_start:insert_stop] - start
        successor_offsets = positions[lcp_start:lcp_stop] + 1 - start
        block = np.empty(stop - start, new_entries.dtype)
        is_existing = np.ones(stop - start, bool)
        block[insert_offsets], is_existing[insert_offsets] = (
            new_entries[insert_start:insert_stop],
            False,
        )
        block[is_existing] = np.frombuffer(
            input_stream.read((len(block) - len(insert_offsets)) * block.itemsize),
            block.dtype,
        )
        block[successor_offsets] = next_lcp[lcp_start:lcp_stop] | (
            block[successor_offsets] & 0xFF
        )
        yield block, insert_offsets, string_ids[insert_start:insert_stop]


class _PassScanner:
    """Scans the blocks of one pass to compute the insertion positions and LCPs for the next.

    If symbol c precedes suffix X, the rank of cX is the number of smaller symbols in the transform plus the number
    of earlier c's (LF mapping). Its neighbours come from the nearest c on either side of X, and its LCP with each is
    one more than the minimum LCP between that c and X. Only each symbol's last entry is needed from earlier blocks.
    """

    def __init__(self, num_strings: int, entry_dtype: np.dtype):
        self.symbols, self.ranks, self.above, self.below = np.zeros(
            (4, num_strings), np.int64
        )
        self.passed = np.zeros(256, np.int64)
        self.carried = np.zeros(0, entry_dtype)
        self.waiting_marks = self.waiting_owners = np.zeros(0, np.int64)

    def see(
        self, block: np.ndarray, insert_offsets: np.ndarray, string_ids: np.ndarray
    ) -> None:
        insert_offsets = np.concatenate(
            (self.waiting_marks, insert_offsets + len(self.carried))
        )
        string_ids = np.concatenate((self.waiting_owners, string_ids))
        padded_entries = np.concatenate((self.carried, block, block[:1]))
        entries = padded_entries[:-1]
        occurrences = _OccurrenceIndex(entries)
        symbols, ranks, prev_offsets, next_offsets = occurrences.locate(insert_offsets)
        has_prev = prev_offsets >= 0
        has_next = next_offsets >= 0
        self.symbols[string_ids], self.ranks[string_ids] = (
            symbols,
            self.passed[symbols] + ranks,
        )
        self.above[string_ids[has_prev]] = (
            _range_min_lcp(
                padded_entries, prev_offsets[has_prev], insert_offsets[has_prev]
            )
            + 1
        )
        self.below[string_ids[has_next]] = (
            _range_min_lcp(
                padded_entries, insert_offsets[has_next], next_offsets[has_next]
            )
            + 1
        )

        counts, last_offsets = occurrences.summary()
        range_minima = np.minimum.reduceat(
            entries, np.concatenate(([0], last_offsets[:-1] + 1))
        )
        self.carried = (range_minima >> 8 << 8) | (entries[last_offsets] & 0xFF)
        self.passed += counts - (counts > 0)
        self.waiting_marks, self.waiting_owners = (
            last_offsets.searchsorted(insert_offsets[~has_next]),
            string_ids[~has_next],
        )

    def next_suffixes(
        self, num_strings: int, max_lcp: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each string's next insertion position and its LCPs with the previous and next suffixes.

        Newly active strings start with their empty suffix.
        """
        counts = self.passed + np.bincount(self.carried & 0xFF, minlength=256)
        extended_positions = (
            num_strings + (np.cumsum(counts) - counts)[self.symbols] + self.ranks
        )
        empty_suffix_positions = np.arange(len(extended_positions), num_strings)
        prev_lcp, next_lcp = (
            np.append(np.minimum(lcp, max_lcp), np.zeros_like(empty_suffix_positions))
            for lcp in (self.above, self.below)
        )
        return np.append(extended_positions, empty_suffix_positions), prev_lcp, next_lcp


class _OccurrenceIndex:
    """A block's offsets sorted by symbol. Each key packs a symbol in the high bits and an offset in the low bits."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.keys = entries.astype(np.uint32)
        self.keys <<= _POSITION_BITS
        self.keys |= np.arange(len(entries), dtype=np.uint32)
        self.keys.sort()
        self.firsts = np.concatenate(
            (self.keys.searchsorted(_SYMBOL_START_KEYS), [len(entries)])
        )

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each offset's symbol, its count of earlier occurrences, and its previous and next offsets or -1."""
        symbols = self.entries[offsets].astype(np.uint8)
        sort_order = np.argsort(symbols, kind="stable")
        key_indices = np.empty_like(offsets)
        search_keys = symbols.astype(np.uint32) << _POSITION_BITS | offsets.astype(
            np.uint32
        )
        key_indices[sort_order] = self.keys.searchsorted(search_keys[sort_order])
        first = self.firsts.take(symbols)
        last = self.firsts[1:].take(symbols) - 1
        prev_offsets, next_offsets = (
            self.keys.take(key_indices + step, mode="clip").astype(np.int64)
            & _POSITION_MASK
            for step in (-1, 1)
        )
        return (
            symbols,
            key_indices - first,
            np.where(key_indices > first, prev_offsets, -1),
            np.where(key_indices < last, next_offsets, -1),
        )

    def summary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each symbol's count, and the last offsets of the symbols present in ascending order."""
        counts = np.diff(self.firsts)
        return counts, np.sort(
            self.keys[self.firsts[1:][counts > 0] - 1].astype(np.int64) & _POSITION_MASK
        )


def _range_min_lcp(
    padded_entries: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum LCP in each range ``(start, end]``, given ranges in ascending order.

    The ranges are reduced in reverse so that ``reduceat`` does not scan the gaps between them.
    """
    bounds = np.empty((len(starts), 2), np.int64)
    bounds[::-1, 0], bounds[::-1, 1] = starts + 1, ends + 1
    return np.minimum.reduceat(padded_entries, bounds.ravel())[-2::-2] >> 8
