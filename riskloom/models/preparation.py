"""Feature preprocessing steps that are fitted on one DataFrame and applied unchanged to others.

MLlib's stages give different results: its imputer uses an approximate median and does not support strings,
and its scaler uses the sample standard deviation. Each step here stores a few statistics per column and
applies them as column expressions. Apply a step with ``df.transform(step.apply)``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    min_by,
    stddev_pop,
    struct,
    when,
)

from riskloom.functions.values import number, quoted, nan_to_null
from riskloom.models.model import TRANSFORMS, Model, Term
from riskloom.operators.distribution import Distribution, numeric_series, quantile
from riskloom.operators.profiling import count_categories
from riskloom.runtime import collect_at_most, run_concurrently

MAX_CATEGORIES = 50_000


@dataclass(frozen=True)
class Imputer:
    """Imputes null and NaN values. A column that was entirely missing at fit time has no fill value and stays null."""

    fills: Mapping[str, Any]

    @classmethod
    def fit_median(cls, rows: DataFrame, columns: Sequence[str]) -> "Imputer":
        """Fit an imputer that fills each column with its exact median."""
        medians = dict(
            Distribution.of(rows, numeric_series(columns))
            .aggregate(quantile(0.5))
            .collect()
        )
        return cls({name: medians.get(name) for name in columns})

    @classmethod
    def fit_most_frequent(cls, rows: DataFrame, columns: Sequence[str]) -> "Imputer":
        """Fit an imputer that fills each column with its mode (smallest on ties). Column types are preserved."""
        counts_df = rows.groupingSets([[name] for name in columns], *columns).agg(
            count("*").alias("_n")
        )
        modes = [
            min_by(name, when(isnotnull(name), struct(-col("_n"), name))).alias(name)
            for name in columns
        ]
        return cls(counts_df.agg(*modes).first().asDict())

    def apply(self, rows: DataFrame) -> DataFrame:
        """Impute missing values in the fitted columns."""
        return rows.withColumns(
            {
                name: coalesce(nan_to_null(rows.schema[name]), lit(fill))
                for name, fill in self.fills.items()
            }
        )


@dataclass(frozen=True)
class Scaler:
    """Standardises to mean 0 and population standard deviation 1. Constants become 0; missing values stay null."""

    centers: Mapping[str, float]
    spreads: Mapping[str, float]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute each column's mean and standard deviation, ignoring missing values."""
        centers, scales = [], []
        for value in map(number, columns):
            has_variance = F.min(value) < F.max(value)
            centers.append(
                coalesce(when(has_variance, avg(value)), F.min(value), lit(0.0))
            )
            scales.append(when(has_variance, stddev_pop(value)).otherwise(1.0))
        stats = rows.agg(array(*centers), array(*scales)).first()
        return cls(dict(zip(columns, stats[0])), dict(zip(columns, stats[1])))

    def apply(self, rows: DataFrame) -> DataFrame:
        """Standardise the fitted columns."""
        return rows.withColumns(
            {
                name: (number(name) - center) / self.spreads[name]
                for name, center in self.centers.items()
            }
        )

    def terms(self, fill_values: Mapping[str, float]) -> tuple[Term, ...]:
        """Return model terms that impute with ``fill_values`` and then apply this scaling."""
        return tuple(
            Term(name, fill=fill_values[name], center=center, spread=self.spreads[name])
            for name, center in self.centers.items()
            if fill_values[name] is not None
        )


@dataclass(frozen=True)
class OneHotEncoder:
    """Encodes a column as a 0/1 array with one entry per category. Null and unknown values are all zeros."""

    categories: Mapping[str, list[str]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        """Collect all categories in code point order. Raise an error if there are too many for a dense array."""
        counts = collect_at_most(
            count_categories(rows, columns), MAX_CATEGORIES, "categories to encode"
        )
        return cls(
            {
                name: sorted(value for column, value, _ in counts if column == name)
                for name in columns
            }
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace the fitted columns with their one-hot arrays."""
        return rows.withColumns({name: self._flags(name) for name in self.categories})

    def _flags(self, name: str) -> Column:
        encoder = Model(
            name, tuple(Term(name, category) for category in self.categories[name])
        )
        return encoder.vector().cast("array<int>")

    def terms(self, fill_values: Mapping[str, Any]) -> tuple[Term, ...]:
        """Return model terms that impute with ``fill_values`` and then apply this encoding."""
        return tuple(
            Term(name, category, fill=float(category == str(fill_values[name])))
            for name, categories in self.categories.items()
            for category in categories
        )


def fit_terms(
    train: DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str] = (),
) -> tuple[Term, ...]:
    """Fit median-imputed, standardised numeric terms, followed by mode-imputed, one-hot categorical terms.

    A column that is entirely missing in ``train`` produces no terms.
    """

    def fit_numeric() -> tuple[Term, ...]:
        if not numeric_columns:
            return ()
        imputer = Imputer.fit_median(train, numeric_columns)
        return Scaler.fit(imputer.apply(train), numeric_columns).terms(imputer.fills)

    def fit_categorical() -> tuple[Term, ...]:
        if not categorical_columns:
            return ()
        return OneHotEncoder.fit(train, categorical_columns).terms(
            Imputer.fit_most_frequent(train, categorical_columns).fills
        )

    numeric_terms, categorical_terms = run_concurrently(
        train.sparkSession, fit_numeric, fit_categorical
    )
    return numeric_terms + categorical_terms


def fit_transformed_terms(
    train: DataFrame, input_terms: Sequence[Term], categorical_columns: Sequence[str]
) -> tuple[Term, ...]:
    """Run ``fit_terms`` on transformed numeric inputs. The terms retain their transforms, so they apply to raw data."""
    terms_by_alias = {f"_input_{index}": term for index, term in enumerate(input_terms)}
    transformed_columns = {
        name: expr(TRANSFORMS[term.transform].format(quoted(term.feature)))
        for name, term in terms_by_alias.items()
    }

    def restore_source_feature(term: Term) -> Term:
        source = terms_by_alias.get(term.feature, term)
        return replace(term, feature=source.feature, transform=source.transform)

    return tuple(
        map(
            restore_source_feature,
            fit_terms(
                train.withColumns(transformed_columns),
                list(terms_by_alias),
                categorical_columns,
            ),
        )
    )


def fit_non_null_terms(
    train: DataFrame, numeric_columns: Sequence[str]
) -> tuple[Term, ...]:
    """Like ``fit_terms``, for numeric columns with no missing values, so the imputer and scaler fit concurrently."""
    fit_tasks = (
        partial(fit, train, numeric_columns) for fit in (Imputer.fit_median, Scaler.fit)
    )
    imputer, scaler = run_concurrently(train.sparkSession, *fit_tasks)
    return scaler.terms(imputer.fills)
