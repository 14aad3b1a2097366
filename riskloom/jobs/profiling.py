"""Jobs that profile a transaction ledger. Each writes its tables to a report folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.risk import loan_transaction_type
from riskloom.operators import exploration, profiling
from riskloom.runtime import log_table
from riskloom.sources.readers import read_transactions
from riskloom.sources.tables import publish_report

CATEGORICAL_COLUMNS = (
    "channel_id",
    "provider_id",
    "product_category",
    "pricing_strategy",
    "currency_code",
    "country_code",
)


def explore_transactions(
    spark: SparkSession, transactions: str, output: str
) -> DataFrame:
    """Write the exploratory data analysis tables: ``figures``, ``bins``, ``densities`` and ``outliers``."""
    columns = (
        "transaction_id",
        "customer_id",
        *exploration.SUMMARY_COLUMNS,
        *exploration.VALUE_COUNT_COLUMNS,
    )
    return publish_report(
        exploration.build_eda_tables(read_transactions(spark, transactions, columns)),
        output,
    )["figures"]


def inspect_transactions(
    spark: SparkSession, transactions: str, output: str
) -> DataFrame:
    """Write a ``columns`` profile (shape, types, missing values, categories, time range) and a five-row ``sample``."""
    ledger_df = read_transactions(spark, transactions, CATEGORICAL_COLUMNS)
    report = {
        "columns": profiling.profile_table(ledger_df, CATEGORICAL_COLUMNS),
        "sample": ledger_df.limit(profiling.PREVIEW_ROWS),
    }
    return _publish_and_show(report, output)["columns"]


def inspect_financial_services(
    spark: SparkSession, transactions: str, output: str
) -> DataFrame:
    """Write loan and repayment statistics to ``amounts``, and five rows of each type to ``sample``."""
    ledger_df = read_transactions(spark, transactions, ("product_category", "amount"))
    loans_df, repayments_df = (
        ledger_df.withColumn("side", loan_transaction_type())
        .filter(col("side") == side)
        .limit(profiling.PREVIEW_ROWS)
        for side in ("loan", "repayment")
    )
    report = {
        "amounts": exploration.summarise_financial_services(ledger_df),
        "sample": loans_df.union(repayments_df),
    }
    return _publish_and_show(report, output)["amounts"]


def _publish_and_show(
    report: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    published_tables = publish_report(report, output)
    log_table("Sample transactions", published_tables["sample"])
    return published_tables
