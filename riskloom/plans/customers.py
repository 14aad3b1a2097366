"""Queries that derive customer features from transactions."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import customers as jobs
from riskloom.operators import customers
from riskloom.runtime import create_work_dir
from riskloom.schemas import RFM_INPUTS
from riskloom.settings import RFM
from riskloom.sources.data_folder import get_table_path, read


def customer_rfm(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer's days since last transaction, transaction count and total amount."""
    return customers.rfm(read(spark, data, "wallet_txns", RFM_INPUTS))


def rfm_with_pricing_strategy(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer's RFM and most frequent pricing strategy, or the ledger as is if it has no timestamps."""
    return customers.rfm_with_pricing(
        read(spark, data, "wallet_txns", keep_others=True)
    )


def rfm_monthly_snapshots(spark: SparkSession, data: str) -> DataFrame:
    """Return point-in-time RFM snapshots as of each month end, excluding later transactions."""
    return jobs.backfill_rfm(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def build_customer_aggregates(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate transaction amounts per customer: count, totals, means, standard deviation, min and max."""
    return jobs.build_aggregates(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def customer_wide_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the 26 loan model features: amount statistics, mean transaction hour and counts by category."""
    return jobs.build_wide_features(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def customer_fraud_flag(spark: SparkSession, data: str) -> DataFrame:
    """Flag whether each customer has any fraudulent transaction."""
    return customers.fraud_flags(read(spark, data, "wallet_txns"))


def customer_loan_balances(spark: SparkSession, data: str) -> DataFrame:
    """Return the borrowed, repaid and outstanding amounts for each financial services customer."""
    return customers.loan_balances(read(spark, data, "wallet_txns"))


def transaction_date_parts(spark: SparkSession, data: str) -> DataFrame:
    """Extract the hour, day, month and year of each transaction."""
    return customers.extract_date_parts(read(spark, data, "wallet_txns"))


def refresh_customer_profiles(spark: SparkSession, data: str) -> DataFrame:
    """Upsert current RFM into the customer profiles, preserving labels and inactive customers."""
    ledger_path = get_table_path(data, "wallet_txns")
    profiles_path = get_table_path(data, "customer_profiles")
    refreshed_df = jobs.refresh_profiles(
        spark, ledger_path, profiles_path, create_work_dir(spark)
    )
    return refreshed_df.select(
        "customer_id", *RFM, "risk_label", "loan_amount", "change_type"
    )


def publish_customer_table(spark: SparkSession, data: str) -> DataFrame:
    """Publish each customer's 26 features, fraud flag, RFM, cluster and risk label to plain CSV and read it back."""
    return jobs.publish_customers(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )
