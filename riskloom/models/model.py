"""A fitted model together with its preparation, and the columns that it computes.

Linear models and centroids become plain column expressions. A forest has too many branches for generated
code, so it is evaluated on Arrow batches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    zip_with,
)

from riskloom.functions.risk import logistic
from riskloom.functions.values import array_literal, quoted
from riskloom.models.shapley import TreeExplainer
from riskloom.models.trees import LeafIndex, LeafBounds, Tree, to_matrix

_CATEGORIES_PER_LOOKUP = 64
# What a term can make of its feature before anything else, as SQL.
TRANSFORMS = {None: "{}", "log_size": "log1p(abs({}))", "sign": "signum({})"}


@dataclass(frozen=True)
class Term:
    """One model input: a numeric ``feature``, a ``transform`` of it or, with a ``category``, whether it equals that.

    A missing input takes ``fill``. Its prepared value is the input minus ``center``, divided by ``spread``.
    """

    feature: str
    category: str | None = None
    fill: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    weight: float | None = None
    transform: str | None = None

    @property
    def label(self) -> str:
        """The name by which trees and reports refer to the term."""
        if self.transform:
            return f"{self.transform}({self.feature})"
        return (
            self.feature if self.category is None else f"{self.feature}={self.category}"
        )


def get_feature_names(terms: Sequence[Term]) -> list[str]:
    """The distinct features of some terms."""
    return list(dict.fromkeys(term.feature for term in terms))


@dataclass(frozen=True)
class _NumericTerms:
    """Adjacent numeric terms."""

    terms: tuple[Term, ...]

    def prepared(self) -> Column:
        return expr(
            "array({})".format(
                ", ".join(f"{_centered_expr(t)} / {t.spread!r}D" for t in self.terms)
            )
        )

    def weighted_sum(self) -> Column:
        return expr(
            " + ".join(
                f"{_centered_expr(t)} * {t.weight / t.spread!r}D" for t in self.terms
            )
        )


def _centered_expr(term: Term) -> str:
    value = TRANSFORMS[term.transform].format(f"double({quoted(term.feature)})")
    return (
        f"(nanvl(coalesce({value}, {term.fill!r}D), {term.fill!r}D) - {term.center!r}D)"
    )


@dataclass(frozen=True)
class _CategoricalTerms:
    """Adjacent category terms of one feature.

    The feature is one of the categories, unknown or missing, so all results are worked out beforehand and a
    row only looks its own up. That keeps the generated code small enough for the JVM to compile.
    """

    terms: tuple[Term, ...]

    def prepared(self) -> Column:
        return array_literal(self._cases().tolist(), "array<array<double>>")[
            self._case()
        ]

    def weighted_sum(self) -> Column:
        weights = [term.weight for term in self.terms]
        return array_literal((self._cases() @ weights).tolist(), "array<double>")[
            self._case()
        ]

    def _case(self) -> Column:
        categories = array_literal(
            [term.category for term in self.terms], "array<string>"
        )
        position = array_position(
            categories, col(quoted(self.terms[0].feature)).cast("string")
        )
        return coalesce(position, lit(len(self.terms) + 1))

    def _cases(self) -> np.ndarray:
        unknown = [0] * len(self.terms)
        missing = [term.fill for term in self.terms]
        known = [
            [term.category == case.category for term in self.terms]
            for case in self.terms
        ]
        centers, spreads = zip(*((term.center, term.spread) for term in self.terms))
        return (np.array([unknown, *known, missing], dtype=float) - centers) / spreads


@dataclass(frozen=True, eq=False)
class Model:
    """Terms alone are a preparation. With an intercept, trees or centroids they are a model."""

    name: str
    terms: tuple[Term, ...]
    intercept: float | None = None
    trees: tuple[Tree, ...] = ()
    centroids: Sequence[Sequence[float]] | None = None
    version: int | None = None
    stage: str | None = None
    run_id: str | None = None
    preparation_version: int | None = None

    @property
    def features(self) -> list[str]:
        """The columns that the model reads."""
        return get_feature_names(self.terms)

    def vector(self) -> Column:
        """The prepared values of all terms, as an array."""
        parts = [block.prepared() for block in self._blocks()]
        return (
            parts[0]
            if len(parts) == 1
            else concat(array_literal([], "array<double>"), *parts)
        )

    def coordinates(self) -> list[Column]:
        """The prepared value of each term."""
        vector = self.vector()
        return [vector[index] for index in range(len(self.terms))]

    def output(self) -> Column:
        """The mean of the trees' values, or for a linear model the intercept plus the weighted terms."""
        if self.trees:
            return _make_forest_mean_udf(self.trees)(self.vector())
        return sum(
            (block.weighted_sum() for block in self._blocks()), lit(self.intercept)
        )

    def probability(self) -> Column:
        """The probability of label 1."""
        return self.output() if self.trees else logistic(self.output())

    def base_value(self) -> float:
        """The ``output`` to expect when nothing is known about a row."""
        return (
            float(np.mean([tree.value[0] for tree in self.trees]))
            if self.trees
            else self.intercept
        )

    def effects(self) -> Column:
        """Each term's exact Shapley value, as an array. With ``base_value`` they add up to ``output``."""
        if self.trees:
            return _make_forest_effects_udf(self.trees)(self.vector())
        weights = array_literal([term.weight for term in self.terms], "array<double>")
        return zip_with(weights, self.vector(), lambda weight, value: weight * value)

    def smaller_forest(self, trees: int, depth: int) -> "Model":
        """The forest that the same training would have given with fewer trees or a lower depth limit."""
        return replace(
            self, trees=tuple(tree.cut(depth) for tree in self.trees[:trees])
        )

    def _blocks(self) -> Iterator[_NumericTerms | _CategoricalTerms]:
        for feature, terms in groupby(
            self.terms, lambda term: None if term.category is None else term.feature
        ):
            if feature is None:
                yield _NumericTerms(tuple(terms))
            else:
                yield from map(
                    _CategoricalTerms, batched(terms, _CATEGORIES_PER_LOOKUP)
                )


def _make_forest_mean_udf(trees: Sequence[Tree]):
    indexes = LeafIndex.covering([LeafBounds(tree) for tree in trees])
    size = len(trees)

    @arrow_udf("double")
    def forest_mean(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors)
        return pa.array(sum(index.total(points) for index in indexes) / size)

    return forest_mean


def _make_forest_effects_udf(trees: Sequence[Tree]):
    forest = [TreeExplainer(tree) for tree in trees]

    @arrow_udf("array<double>")
    def forest_effects(vectors: pa.Array) -> pa.Array:
        # Every tree reads the batch column by column.
        points = np.asfortranarray(to_matrix(vectors))
        effects = sum(explainer.effects(points) for explainer in forest) / len(forest)
        return pa.FixedSizeListArray.from_arrays(effects.ravel(), points.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return forest_effects
