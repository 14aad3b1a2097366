"""Jobs that build and maintain per-customer tables from the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit

from riskloom.operators import customers, segments
from riskloom.schemas import RFM_INPUTS, SUMMARY_INPUTS, WIDE_INPUTS
from riskloom.settings import RFM, SEED
from riskloom.sources.csv_folders import publish_csv
from riskloom.sources.readers import read_profiles, read_transactions
from riskloom.sources.tables import Table, publish


def build_aggregates(spark: SparkSession, transactions: str, output: str) -> DataFrame:
    """Rebuild the customer summary table: counts, totals, means, dispersion and min/max values."""
    return publish(
        customers.customer_aggregates(
            read_transactions(spark, transactions, SUMMARY_INPUTS)
        ),
        output,
    )


def build_wide_features(
    spark: SparkSession, transactions: str, output: str
) -> DataFrame:
    """Rebuild the wide feature table, with 26 model features per customer."""
    return publish(
        customers.wide_features(read_transactions(spark, transactions, WIDE_INPUTS)),
        output,
    )


def publish_customers(
    spark: SparkSession, transactions: str, output: str, seed: int = SEED
) -> DataFrame:
    """Publish the dashboard table as plain CSV files in the ``customers`` folder.

    It contains each customer's 26 features, fraud flag, RFM, cluster and proxy risk label.
    """
    features = customers.build_all_features(
        read_transactions(spark, transactions, (*WIDE_INPUTS, "fraud_result"))
    )
    return publish_csv(
        segments.assign_proxy_labels(
            features, segments.fit_segments(features, seed=seed)
        ),
        output,
        "customers",
    )


def refresh_profiles(
    spark: SparkSession, transactions: str, profiles: str, output: str
) -> DataFrame:
    """Upsert current RFM into the customer table, which is initialised from ``profiles``.

    Recency changes for nearly every customer, so the whole table is overwritten in a single commit. All other
    columns are preserved.
    """
    source_path = output if Table(spark, output).exists() else profiles
    existing_df = read_profiles(spark, source_path, RFM, keep_others=True).drop(
        "change_type"
    )
    rfm_df = customers.rfm(read_transactions(spark, transactions, RFM_INPUTS))
    return publish(customers.upsert_profiles(existing_df, rfm_df), output)


def backfill_rfm(
    spark: SparkSession, transactions: str, output: str, month: str | None = None
) -> DataFrame:
    """Backfill all month-end RFM snapshots, or overwrite only the partition for ``month`` (yyyy-MM)."""
    ledger_df = read_transactions(spark, transactions, RFM_INPUTS)
    if month is None:
        snapshots_df = customers.monthly_rfm(ledger_df)
    else:
        month_start = lit(date.fromisoformat(f"{month}-01"))
        history_df = ledger_df.filter(
            col(customers.TIME_COLUMN)
            < add_months(month_start, 1).cast("timestamp_ntz")
        )
        snapshots_df = customers.monthly_rfm(history_df).filter(
            col("snapshot_month") == month_start
        )
    return (
        Table(spark, output).replace_partitions(snapshots_df, "snapshot_month").read()
    )
