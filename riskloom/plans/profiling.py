"""Data profiling queries for the transaction ledger and customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from riskloom import settings
from riskloom.jobs import profiling as jobs
from riskloom.operators import customers, distribution, exploration, profiling, sketches
from riskloom.operators.distribution import SERIES_COLUMN, Distribution, numeric_series
from riskloom.runtime import checkpoint, create_work_dir
from riskloom.sources.data_folder import get_table_path, read


def eda_report(spark: SparkSession, data: str) -> DataFrame:
    """Compute statistics for the EDA summary table, bar charts, correlation heatmap, histograms and box plot."""
    return jobs.explore_transactions(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def inspect_transactions(spark: SparkSession, data: str) -> DataFrame:
    """Profile the ledger's shape and per-column types, missing values, distinct categories and time range."""
    return jobs.inspect_transactions(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def inspect_financial_services(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact summary statistics of financial services amounts: overall, loans and repayments."""
    return jobs.inspect_financial_services(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def preview_transactions(spark: SparkSession, data: str) -> DataFrame:
    """Return the five earliest rows of each subset: all transactions, loans and repayments."""
    columns = (
        "transaction_id",
        "customer_id",
        "product_category",
        "amount",
        customers.TIME_COLUMN,
    )
    return profiling.get_earliest_transactions(
        read(spark, data, "wallet_txns").select(*columns)
    )


def top_category_values(spark: SparkSession, data: str) -> DataFrame:
    """Return the ten most frequent values of each categorical ledger column."""
    columns = (
        "provider_id",
        "product_id",
        "product_category",
        "channel_id",
        "fraud_result",
    )
    return profiling.get_top_values(read(spark, data, "wallet_txns"), columns)


def fraud_class_shares(spark: SparkSession, data: str) -> DataFrame:
    """Report fraud label imbalance: each class's row count, share and ratio to the non-fraud class."""
    shares = profiling.compute_class_distribution(
        read(spark, data, "wallet_txns"), "fraud_result"
    )
    return shares.toDF("fraud_result", "row_count", "row_share", "ratio_to_clean")


def missing_value_report(spark: SparkSession, data: str) -> DataFrame:
    """Report the columns with missing values in the three model input tables."""
    tables = ("wallet_txns", "customer_profiles", "loan_requests")
    return profiling.count_missing_values(
        {name: read(spark, data, name) for name in tables}
    )


def describe_by_category(spark: SparkSession, data: str) -> DataFrame:
    """Compute exact summary statistics of the numeric ledger columns by product category."""
    ledger = read(spark, data, "wallet_txns").filter(isnotnull("product_category"))
    summary = Distribution.of(
        ledger, numeric_series(exploration.SUMMARY_COLUMNS), ["product_category"]
    ).summary()
    stat_aliases = {name: f"{name}_value" for name in ("mean", "std", "min", "max")}
    return summary.withColumnsRenamed(
        {SERIES_COLUMN: "column_name", "count": "value_count", **stat_aliases}
    )


def box_plot_by_channel(spark: SparkSession, data: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts of transaction amounts by channel."""
    ledger = read(spark, data, "wallet_txns").dropna(subset=["channel_id", "amount"])
    amounts = Distribution.of(ledger, numeric_series(["amount"]), ["channel_id"])
    box_plot_stats = distribution.box_plots(
        amounts.counts, amounts.summary(), amounts.keys
    )
    return box_plot_stats.drop(SERIES_COLUMN).withColumnRenamed("count", "amount_count")


def amount_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Return transactions whose amount falls outside the 1.5 * IQR fences."""
    ledger = read(spark, data, "wallet_txns")
    return profiling.amount_outliers(
        ledger, Distribution.of(ledger, numeric_series(["amount"])).summary()
    )


def transaction_histograms(spark: SparkSession, data: str) -> DataFrame:
    """Compute 50-bin histograms of amounts and log values, including bin edges."""
    ledger = distribution.append_null_row(read(spark, data, "wallet_txns"))
    return distribution.compute_histograms(
        ledger, exploration.get_histogram_series()
    ).withColumnRenamed("n", "transactions")


def density_curves(spark: SparkSession, data: str) -> DataFrame:
    """Compute kernel density estimates of amounts and log values, scaled to their histograms."""
    return distribution.compute_density_curves(
        read(spark, data, "wallet_txns"), exploration.get_histogram_series()
    )


def customer_feature_histograms(spark: SparkSession, data: str) -> DataFrame:
    """Compute 50-bin histograms of five customer aggregate features."""
    features = settings.LOAN_NUMERIC_FIELDS[:5]
    aggregates = checkpoint(
        customers.customer_aggregates(read(spark, data, "wallet_txns")).select(
            *features
        )
    )
    bins = distribution.compute_histograms(aggregates, numeric_series(features))
    return bins.withColumnsRenamed({SERIES_COLUMN: "feature", "n": "customers"})


def rfm_scatter_density(spark: SparkSession, data: str) -> DataFrame:
    """Compute recency-frequency and frequency-monetary 2D histograms by risk label."""
    return profiling.compute_scatter_density(read(spark, data, "customer_profiles"))


def risk_label_profile(spark: SparkSession, data: str) -> DataFrame:
    """Report the size, imbalance ratio and mean RFM of the two risk classes."""
    return profiling.profile_risk_labels(read(spark, data, "customer_profiles"))


def profile_correlations(spark: SparkSession, data: str) -> DataFrame:
    """Compute the correlation matrix of the customer table's numeric features and labels."""
    columns = (*settings.PROFILE_NUMERIC_FEATURES, "risk_label", "loan_amount")
    return profiling.compute_correlations(
        read(spark, data, "customer_profiles"), columns
    )


def approx_numeric_quantiles(spark: SparkSession, data: str) -> DataFrame:
    """Estimate seven quantiles of transaction amounts and values, with at most 0.1% rank error."""
    return sketches.quantiles(read(spark, data, "wallet_txns"), ("amount", "txn_value"))


def approx_distinct_counts(spark: SparkSession, data: str) -> DataFrame:
    """Estimate distinct counts of active customers, subscriptions, batches and products, per month and overall."""
    columns = ("customer_id", "subscription_id", "batch_id", "product_id")
    return sketches.estimate_distinct_counts(
        read(spark, data, "wallet_txns"), columns, customers.TIME_COLUMN
    )


def approx_frequent_values(spark: SparkSession, data: str) -> DataFrame:
    """Find the customers, subscriptions and products that account for at least 1% of ledger rows."""
    columns = ("customer_id", "subscription_id", "product_id")
    return sketches.find_frequent_values(read(spark, data, "wallet_txns"), columns)
