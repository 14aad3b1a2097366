"""Plot data for exploratory data analysis (EDA) of a transaction ledger."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, lit, log10, when

from riskloom.functions.risk import is_financial_service, loan_transaction_type
from riskloom.functions.values import number
from riskloom.operators import profiling
from riskloom.operators.distribution import (
    SERIES_COLUMN,
    Distribution,
    box_plots,
    density_curves,
    histograms,
    numeric_series,
    append_null_row,
)
from riskloom.runtime import checkpoint

SUMMARY_COLUMNS = ("amount", "txn_value", "pricing_strategy")
VALUE_COUNT_COLUMNS = ("product_category", "channel_id", "provider_id", "fraud_result")
CORRELATION_COLUMNS = ("amount", "txn_value", "pricing_strategy", "fraud_result")


def get_histogram_series() -> dict[str, Column]:
    """Return the series to plot as histograms: the amount and the log10 of the heavy-tailed transaction value."""
    return {"amount": number("amount"), "log_value": log10(number("txn_value"))}


def build_eda_tables(transactions: DataFrame) -> dict[str, DataFrame]:
    """Build the EDA report tables: ``figures`` (in long format), ``bins``, ``densities`` and ``outliers``.

    The summary, histograms, densities and box plot all reuse one materialised table of value counts.
    """
    histogram_series = get_histogram_series()
    distribution = Distribution.of(
        append_null_row(transactions),
        {**numeric_series(SUMMARY_COLUMNS), **histogram_series},
    )
    summary = checkpoint(distribution.summary())

    def filter_summary(*series_names: str) -> DataFrame:
        return summary.filter(col(SERIES_COLUMN).isin(*series_names))

    bins = histograms(distribution.counts, filter_summary(*histogram_series))
    rounded_statistics = {
        name: bround(name, 2) for name in summary.columns if name != SERIES_COLUMN
    }
    whiskers = {name: col(name) for name in ("low_whisker", "high_whisker")}
    figures = {
        "summary": _unpivot_items(filter_summary(*SUMMARY_COLUMNS), rounded_statistics),
        "counts": profiling.count_categories(transactions, VALUE_COUNT_COLUMNS),
        "correlation": profiling.compute_correlations(
            transactions, CORRELATION_COLUMNS
        ).drop("pair_count"),
        "histogram": bins.select(SERIES_COLUMN, "bin_no", "n"),
        "box": _unpivot_items(
            box_plots(distribution.counts, filter_summary("amount")), whiskers
        ),
    }
    return {
        "figures": reduce(
            DataFrame.union, (_to_figure_rows(name, df) for name, df in figures.items())
        ),
        "bins": bins,
        "densities": density_curves(
            distribution.counts, filter_summary(*histogram_series)
        ),
        "outliers": profiling.amount_outliers(transactions, summary),
    }


def _unpivot_items(
    series_statistics: DataFrame, items: Mapping[str, Column]
) -> DataFrame:
    value_columns = [expr.cast("double").alias(item) for item, expr in items.items()]
    return series_statistics.select(SERIES_COLUMN, *value_columns).unpivot(
        SERIES_COLUMN, list(items), "item", "value"
    )


def _to_figure_rows(figure_name: str, long_df: DataFrame) -> DataFrame:
    series_column, item_column, value_column = long_df.columns
    return long_df.select(
        lit(figure_name).alias("figure"),
        col(series_column).alias(SERIES_COLUMN),
        col(item_column).cast("string").alias("item"),
        col(value_column).cast("double").alias("stat_value"),
    )


def summarise_financial_services(transactions: DataFrame) -> DataFrame:
    """Compute exact summary statistics of financial services amounts for ``all``, ``loan`` and ``repayment`` rows."""
    amount = number("amount")
    series = {
        "all": amount,
        **{
            side: when(loan_transaction_type() == side, amount)
            for side in ("loan", "repayment")
        },
    }
    summary = Distribution.of(
        append_null_row(transactions.filter(is_financial_service())), series
    ).summary()
    renames = {
        SERIES_COLUMN: "side",
        **{name: f"amount_{name}" for name in ("count", "mean", "std", "min", "max")},
    }
    return summary.withColumnsRenamed(renames)
