"""Feature preprocessing and train/test split queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import preparation as jobs
from riskloom.runtime import create_work_dir
from riskloom.sources.data_folder import get_table_path


def impute_median(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing transaction amounts and values with each column's exact median."""
    return jobs.impute_amounts(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def impute_most_frequent(spark: SparkSession, data: str) -> DataFrame:
    """Impute missing categorical transaction features with each column's mode."""
    return jobs.impute_categories(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def standard_scale(spark: SparkSession, data: str) -> DataFrame:
    """Standardise each customer's RFM features to z-scores."""
    return jobs.scale_rfm(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def one_hot_encode(spark: SparkSession, data: str) -> DataFrame:
    """One-hot encode each customer's categorical features; values unseen in training encode as all zeros."""
    return jobs.encode_categories(
        spark, get_table_path(data, "customer_profiles"), create_work_dir(spark)
    )


def prepare_feature_vectors(spark: SparkSession, data: str) -> DataFrame:
    """Build a vector of imputed, scaled and encoded features for each customer."""
    return jobs.prepare_vectors(
        spark, get_table_path(data, "customer_profiles"), create_work_dir(spark)
    )


def stratified_split(spark: SparkSession, data: str) -> DataFrame:
    """Split labelled customers 80/20 into train and test sets, stratified by risk label."""
    splits = jobs.split_customers(
        spark, get_table_path(data, "customer_profiles"), create_work_dir(spark)
    )
    return splits.select("customer_id", "risk_label", "split")
