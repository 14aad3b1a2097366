"""Decision trees stored as flat arrays for vectorised batch inference inside Spark tasks."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 64
_WORDS_PER_INDEX = 64
_VALUES_PER_CHUNK = 1 << 15


@dataclass(frozen=True, eq=False)
class Tree:
    """A decision tree as parallel arrays indexed by node, with the root at 0. A leaf is its own left and right child.

    A row goes left if its value in column ``feature`` is at most ``threshold``. ``samples`` counts the
    training rows that reached a node, and ``value`` is their mean label.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    samples: np.ndarray
    value: np.ndarray

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the internal (non-leaf) nodes."""
        return self.left != self.right

    def levels(self) -> list[np.ndarray]:
        """Return the node indices at each depth."""
        is_split = self.is_split
        levels = [np.zeros(1, dtype=np.intp)]
        while (parents := levels[-1][is_split[levels[-1]]]).size:
            levels.append(np.concatenate([self.left[parents], self.right[parents]]))
        return levels

    def cut(self, max_depth: int) -> "Tree":
        """Return a copy of the tree pruned to ``max_depth``."""
        nodes = np.concatenate(self.levels()[: max_depth + 1])
        new_indices = np.arange(len(nodes))
        index_map = np.full(len(self.left), -1)
        index_map[nodes] = new_indices
        left, right = (
            np.maximum(index_map[children[nodes]], new_indices)
            for children in (self.left, self.right)
        )
        return Tree(
            self.feature[nodes],
            self.threshold[nodes],
            left,
            right,
            self.samples[nodes],
            self.value[nodes],
        )


class LeafBounds:
    """The bounding box of each leaf, over the ``features`` that the tree splits on.

    A row reaches the leaf for which low < value <= high holds for every feature.
    """

    def __init__(self, tree: Tree):
        is_split = tree.is_split
        self.features = np.unique(tree.feature[is_split])
        boxes = np.full((len(is_split), len(self.features), 2), (-np.inf, np.inf))
        for level in tree.levels()[:-1]:
            parents = level[is_split[level]]
            axes = np.searchsorted(self.features, tree.feature[parents])
            thresholds = tree.threshold[parents]
            for children, bound_index, clamp in (
                (tree.right[parents], 0, np.maximum),
                (tree.left[parents], 1, np.minimum),
            ):
                boxes[children] = boxes[parents]
                boxes[children, axes, bound_index] = clamp(
                    boxes[parents, axes, bound_index], thresholds
                )
        self.low, self.high = boxes[~is_split].T
        self.value = tree.value[~is_split]


class LeafIndex:
    """A bitmask index that finds a row's leaves in many trees without traversal (after Lucchese et al., 2015).

    Each leaf maps to one bit in one of its tree's words. A lookup table per feature holds the bitmask of
    candidate leaves for each interval between thresholds. A bitwise AND across features gives the leaf reached.
    """

    def __init__(self, words: Sequence[tuple[LeafBounds, slice]]):
        self.values = np.zeros((len(words), _WORD_BITS + 1))
        self.all_leaves = np.zeros(len(words), dtype=np.uint64)
        bounds = {}
        for word_index, (leaves, leaf_slice) in enumerate(words):
            size = len(leaves.value[leaf_slice])
            self.values[word_index, :size], self.all_leaves[word_index] = (
                leaves.value[leaf_slice],
                (1 << size) - 1,
            )
            for feature, low, high in zip(leaves.features, leaves.low, leaves.high):
                if feature not in bounds:
                    bounds[feature] = np.full(
                        (len(words), _WORD_BITS, 2), (-np.inf, np.inf)
                    )
                bounds[feature][word_index, :size] = np.column_stack(
                    [low, np.maximum(low, high)]
                )[leaf_slice]
        self.tables = {feature: self._table(boxes) for feature, boxes in bounds.items()}

    @classmethod
    def covering(cls, forest: Sequence[LeafBounds]) -> list["LeafIndex"]:
        """Build indexes of bounded size that together cover every leaf in the forest."""
        words = [
            (leaves, slice(start, start + _WORD_BITS))
            for leaves in forest
            for start in range(0, len(leaves.value), _WORD_BITS)
        ]
        return [cls(batch) for batch in batched(words, _WORDS_PER_INDEX)]

    @staticmethod
    def _table(boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the thresholds and per-interval bitmasks. A cumulative XOR toggles a leaf's bit after each bound."""
        thresholds = np.unique(boxes)
        word_index, bit_index, _ = np.indices(boxes.shape)
        toggles = np.zeros((len(thresholds) + 1, len(boxes)), dtype=np.uint64)
        np.bitwise_xor.at(
            toggles,
            (np.searchsorted(thresholds, boxes) + 1, word_index),
            1 << bit_index.astype(np.uint64),
        )
        return thresholds, np.bitwise_xor.accumulate(toggles)

    def total(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Sum the values of the leaves that each row reaches."""
        totals = np.empty(len(feature_matrix))
        offsets = np.arange(len(self.values)) * (_WORD_BITS + 1)
        lookups = [
            (np.searchsorted(thresholds, feature_matrix[:, feature]), table)
            for feature, (thresholds, table) in self.tables.items()
        ]
        for chunk in chunk_slices(len(feature_matrix), len(offsets)):
            leaf_mask = self.all_leaves
            for bin_indices, table in lookups:
                leaf_mask = leaf_mask & table.take(bin_indices[chunk], axis=0)
            totals[chunk] = self.values.take(
                offsets + np.bitwise_count(leaf_mask - 1)
            ).sum(axis=-1)
        return totals


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to matrix rows. Values that overflowed in scaling are clamped to the finite range."""
    return np.nan_to_num(vectors.flatten().to_numpy()).reshape(len(vectors), -1)


def chunk_slices(num_rows: int, width: int) -> list[slice]:
    """Return row slices small enough for intermediate arrays to fit in the CPU cache."""
    chunk_size = max(1, _VALUES_PER_CHUNK // width)
    return [
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    ]
