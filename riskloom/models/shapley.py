"""Exact Shapley values for a decision tree, vectorised over row batches inside Spark tasks."""

import sys
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from riskloom.models.trees import Tree, chunk_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# 12 splits produce at most 4,096 cells, well below Spark's default Arrow batch size of 10,000 rows.
_SPLITS_PER_BRANCH = 12
_UNCONSTRAINED_BOUNDS = -np.inf, np.inf, 1.0


class _LeafPath(NamedTuple):
    """The ``splits`` on a root-to-leaf path, and the leaf's ``value``.

    ``box`` maps each feature on the path to its lower bound, upper bound and the fraction of training samples
    that pass its splits.
    """

    splits: frozenset[int]
    box: dict[int, tuple[float, float, float]]
    value: float


class _Branch(NamedTuple):
    """The paths to a group of adjacent leaves. ``boxes`` has one row per leaf and one column per feature."""

    splits: np.ndarray
    features: np.ndarray
    boxes: np.ndarray
    values: np.ndarray


class TreeExplainer:
    """Computes path-dependent Shapley values: a split on an unknown feature weights its children by sample count.

    A leaf's weight is a product with one factor per feature on its path. Each factor is interpolated from the
    fraction of training samples that pass (feature unknown) to 0 or 1 (feature known). A Shapley value is the
    integral of the product's partial derivative for one feature along that interpolation (Owen, 1972). The
    integrand is a polynomial, so Gauss-Legendre quadrature is exact.

    Shapley values are additive over leaves, so they are computed per branch. With many features, rows rarely
    agree on every split of a tree, but many agree on the few splits of a branch.
    """

    def __init__(self, tree: Tree):
        self.tree = tree

    def effects(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's Shapley values, computed once per cell (rows that agree on all splits of a branch)."""
        columns = np.ascontiguousarray(feature_matrix.T)
        shap_values = np.zeros(columns.shape)
        row_indices = np.arange(len(feature_matrix))
        for branch in self._branches:
            cell_ids = self._cells(branch, columns)
            sample_rows = np.zeros(cell_ids.max() + 1, dtype=np.intp)
            sample_rows[cell_ids] = row_indices
            chunks = chunk_slices(
                len(sample_rows), len(branch.values) * len(branch.features)
            )
            branch_shap = np.hstack(
                [
                    self._solve(
                        branch, columns[np.ix_(branch.features, sample_rows[chunk])]
                    )
                    for chunk in chunks
                ]
            )
            for feature, cell_shap in zip(branch.features, branch_shap):
                shap_values[feature] += cell_shap.take(cell_ids)
        return shap_values.T

    def _cells(self, branch: _Branch, columns: np.ndarray) -> np.ndarray:
        """Return each row's cell ID, numbering the observed cells consecutively from 0."""
        split_mask = np.zeros(
            columns.shape[1], dtype=np.min_scalar_type(2 ** len(branch.splits))
        )
        for feature, threshold in zip(
            self.tree.feature[branch.splits], self.tree.threshold[branch.splits]
        ):
            split_mask = 2 * split_mask + (columns[feature] > threshold)
        return pd.factorize(split_mask)[0]

    def _solve(self, branch: _Branch, columns: np.ndarray) -> np.ndarray:
        """Compute a branch's Shapley contributions. ``columns`` has shape (branch features, rows)."""
        nodes, weights = self._quadrature
        low, high, fraction = branch.boxes.transpose(2, 0, 1)[..., None]
        outside_mask = ((columns <= low) | (high < columns)).astype(float)
        inside_factor = fraction + nodes * (1 - fraction)
        outside_factor = fraction * (1 - nodes)
        # In log space, a single matrix product replaces the factors of all of a row's out-of-bounds features.
        product = np.exp(np.log(outside_factor / inside_factor).mT @ outside_mask)
        scale = (
            branch.values[:, None, None]
            * inside_factor.prod(axis=1, keepdims=True)
            * weights
        )
        # Conditioning on a feature increases a leaf's weight for in-bounds rows and decreases it for the rest.
        gain = scale * (1 - fraction) / inside_factor
        loss = scale / (1 - nodes)
        return (gain @ product).sum(axis=0) - np.einsum(
            "lfr,lfr->fr", outside_mask, (gain + loss) @ product
        )

    @cached_property
    def _quadrature(self) -> tuple[np.ndarray, np.ndarray]:
        """Gauss-Legendre nodes and weights on the interval from 0 (feature unknown) to 1 (feature known)."""
        max_factors = min(
            len(self.tree.levels()) - 1,
            max(len(branch.features) for branch in self._branches),
        )
        roots, weights = np.polynomial.legendre.leggauss((max_factors + 1) // 2)
        return (roots + 1) / 2, weights / 2

    @cached_property
    def _branches(self) -> list[_Branch]:
        """Leaves grouped into branches, capped at ``_SPLITS_PER_BRANCH`` splits unless a single path has more."""
        branches, paths, splits = [], [], frozenset()
        for path in _iter_leaf_paths(self.tree):
            if len(splits | path.splits) > max(
                _SPLITS_PER_BRANCH, len(splits), len(path.splits)
            ):
                branches.append(_build_branch(paths))
                paths, splits = [], frozenset()
            paths.append(path)
            splits |= path.splits
        return [*branches, _build_branch(paths)] if splits else []


def _iter_leaf_paths(tree: Tree) -> Iterator[_LeafPath]:
    """Yield every root-to-leaf path, from right to left."""
    is_split = tree.is_split
    stack = [(0, frozenset(), {})]
    while stack:
        node, splits, box = stack.pop()
        if not is_split[node]:
            yield _LeafPath(splits, box, tree.value[node])
            continue
        feature = tree.feature[node]
        threshold = tree.threshold[node]
        low, high, fraction = box.get(feature, _UNCONSTRAINED_BOUNDS)
        for child, bounds in (
            (tree.left[node], (low, min(high, threshold))),
            (tree.right[node], (max(low, threshold), high)),
        ):
            child_bounds = *bounds, fraction * (
                tree.samples[child] / tree.samples[node]
            )
            stack.append((child, splits | {node}, box | {feature: child_bounds}))


def _build_branch(paths: Sequence[_LeafPath]) -> _Branch:
    splits, boxes, values = zip(*paths)
    features = sorted(set().union(*boxes))
    leaf_bounds = [
        [box.get(feature, _UNCONSTRAINED_BOUNDS) for feature in features]
        for box in boxes
    ]
    return _Branch(
        np.array(sorted(set().union(*splits))),
        np.array(features),
        np.array(leaf_bounds),
        np.array(values),
    )
