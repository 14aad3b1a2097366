"""Simple-8b encoding of unsigned 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select how many ids are packed into its 60-bit payload. A slot of all ones is an
escape marker: the id does not fit and is stored as a 32-bit value after the block's packed words. This prevents
one rare token from increasing the bit width of adjacent ids. Words never span blocks, so each block can be
decoded independently given its offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from riskloom.llm.texts import Ragged, concat_ranges

# Number of ids per word for each Simple-8b selector; the first two encode runs of zeros.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
PAYLOAD_BITS = 60
IDS_PER_BLOCK = 1024
_ESCAPE_BITS = 32


@dataclass(frozen=True)
class EncodedBlocks:
    """Block ``i`` is ``words[offsets[i]:offsets[i + 1]]``: ``packed[i]`` selector words, then its escaped ids."""

    words: np.ndarray
    offsets: np.ndarray
    packed: np.ndarray


def encode(ids: np.ndarray, ids_per_block: int = IDS_PER_BLOCK) -> EncodedBlocks:
    """Pack ids into blocks of ``ids_per_block``. The last block may be shorter."""
    ids = ids.astype(np.uint64)
    best_selectors = _choose_selectors(ids, ids_per_block)
    starts = _find_word_starts(
        np.array(SELECTOR_COUNTS, np.uint8)[best_selectors], ids_per_block
    )
    selectors = best_selectors[starts]
    packed_words = selectors.astype(np.uint64) << np.uint64(PAYLOAD_BITS)
    is_escaped = np.zeros(len(ids), bool)
    for word_indices, shifts, escape in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot, shift in enumerate(shifts):
            values = ids[group_starts + slot]
            is_escaped[group_starts[values >= escape] + slot] = True
            payload |= np.minimum(values, escape) << shift
        packed_words[word_indices] |= payload

    n_blocks = -(-len(ids) // ids_per_block)
    escaped_indices = np.flatnonzero(is_escaped)
    n_packed, n_escaped = (
        np.bincount(idx // ids_per_block, minlength=n_blocks)
        for idx in (starts, escaped_indices)
    )
    block_sizes = n_packed + (n_escaped + 1) // 2
    encoded = Ragged.of_lengths(np.zeros(block_sizes.sum(), "<u8"), block_sizes)
    encoded.values[concat_ranges(encoded.offsets[:-1], n_packed)] = packed_words
    encoded.values.view("<u4")[
        concat_ranges(2 * (encoded.offsets[:-1] + n_packed), n_escaped)
    ] = ids[escaped_indices]
    return EncodedBlocks(encoded.values, encoded.offsets, n_packed)


def decode(blocks: EncodedBlocks) -> np.ndarray:
    """Decode all blocks into a flat array of ids. Words with the same selector are unpacked together."""
    is_packed = np.zeros(len(blocks.words), bool)
    is_packed[concat_ranges(blocks.offsets[:-1], blocks.packed)] = True
    packed_words = blocks.words[is_packed]
    escaped_ids = blocks.words[~is_packed].view("<u4")
    selectors = (packed_words >> np.uint64(PAYLOAD_BITS)).astype(np.uint8)
    counts = np.array(SELECTOR_COUNTS)[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), "<u4")
    is_escaped = np.zeros(counts.sum(), bool)
    for word_indices, shifts, escape in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = packed_words[word_indices]
        for slot, shift in enumerate(shifts):
            values = (payload >> shift) & escape
            ids[group_starts + slot] = values
            is_escaped[group_starts[values == escape] + slot] = True
    # Escaped ids are never zero, so any zero is padding in the last word of a block.
    ids[is_escaped] = escaped_ids[escaped_ids > 0]
    return ids


def _group_by_selector(
    selectors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.uint64]]:
    """Yield the word indices, slot bit shifts and escape marker for each selector in use that has a payload."""
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        if width := PAYLOAD_BITS // SELECTOR_COUNTS[selector]:
            shifts = np.arange(SELECTOR_COUNTS[selector], dtype=np.uint64) * np.uint64(
                width
            )
            yield np.flatnonzero(selectors == selector), shifts, np.uint64(
                (1 << width) - 1
            )


def _choose_selectors(ids: np.ndarray, ids_per_block: int) -> np.ndarray:
    """Choose the selector with the fewest bits per id for a word starting at each id, allowing at most one escape."""
    widths = np.frexp(ids + 1.0)[1].astype(np.uint8) * (ids > 0)
    capacity = np.resize(
        np.minimum(np.arange(ids_per_block, 0, -1), max(SELECTOR_COUNTS)).astype(
            np.uint8
        ),
        len(ids),
    )
    options = [
        (count, escapes)
        for count in SELECTOR_COUNTS
        for escapes in (0, 1)
        if not escapes or count <= PAYLOAD_BITS
    ]
    options.sort(
        key=lambda option: (64 + _ESCAPE_BITS * option[1]) / option[0], reverse=True
    )
    top_widths = _top_two_widths(widths)
    best_ranks = np.zeros(len(ids), np.uint8)
    for rank, (count, escapes) in enumerate(options):
        fits = top_widths[count][escapes] <= PAYLOAD_BITS // count
        fits &= capacity[: len(fits)] >= count
        np.maximum(
            best_ranks[: len(fits)], fits * np.uint8(rank), out=best_ranks[: len(fits)]
        )
    return np.array([SELECTOR_COUNTS.index(count) for count, _ in options], np.uint8)[
        best_ranks
    ]


def _top_two_widths(widths: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the two largest bit widths in every sliding window, for each window size in ``SELECTOR_COUNTS``."""
    top_widths = {1: (widths, np.zeros_like(widths))}
    for prev_count, count in pairwise(sorted(SELECTOR_COUNTS)):
        right_max, right_second = (
            values[prev_count:] for values in top_widths[count - prev_count]
        )
        left_max, left_second = (
            values[: len(right_max)] for values in top_widths[prev_count]
        )
        second_largest = np.maximum(
            np.minimum(left_max, right_max), np.maximum(left_second, right_second)
        )
        top_widths[count] = np.maximum(left_max, right_max), second_largest
    return top_widths


def _find_word_starts(counts: np.ndarray, ids_per_block: int) -> np.ndarray:
    """Return the index of the first id in each packed word, vectorised across blocks."""
    is_start = np.zeros(len(counts), bool)
    positions = np.arange(0, len(counts), ids_per_block)
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[positions]
        positions = positions[
            (positions % ids_per_block != 0) & (positions < len(counts))
        ]
    return np.flatnonzero(is_start)
