"""Vectorised 64-bit hashes of words and n-grams, and minima over sliding windows."""

from collections.abc import Callable

import numpy as np

from riskloom.llm.texts import Ragged

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def word_hashes(words: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    weights = mix64(np.arange(1, words.lengths.max(initial=0) + 1, dtype=np.uint64))
    return mix64(
        Ragged(
            weights[words.places()] * (words.values + np.uint64(1)), words.offsets
        ).sums()
    )


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each window of ``ngram_size`` consecutive symbols."""

    def combine_hashes(
        left: np.ndarray, right: np.ndarray, right_length: int
    ) -> np.ndarray:
        return left * np.uint64(pow(GOLDEN_GAMMA, right_length, 1 << 64)) + right

    return mix64(_reduce_windows(symbols.astype(np.uint64), ngram_size, combine_hashes))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def _reduce_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window with the associative function ``combine``, in O(log ``width``) passes."""
    if len(values) < width:
        return values[:0]
    acc, acc_width = values, 1
    for digit in bin(width)[3:]:
        acc = combine(acc[:-acc_width], acc[acc_width:], acc_width)
        acc_width = 2 * acc_width
        if digit == "1":
            acc = combine(acc[:-1], values[acc_width:], 1)
            acc_width = acc_width + 1
    return acc
