"""Queries for ingesting CSV exports and merging them into the ledger."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import ledger as jobs
from riskloom.operators import exports
from riskloom.runtime import create_work_dir
from riskloom.sources.data_folder import get_table_path, read


def ingest_txn_exports(spark: SparkSession, data: str) -> DataFrame:
    """Parse accepted export lines into typed transactions, each with its source file and line number."""
    return jobs.ingest_exports(
        spark, get_table_path(data, "txn_export_lines"), create_work_dir(spark)
    )


def export_quality_report(spark: SparkSession, data: str) -> DataFrame:
    """Count accepted lines, empty lines, rejections by reason and duplicate ids for each export file."""
    return exports.summarise_export_quality(
        exports.validate_export_lines(read(spark, data, "txn_export_lines"))
    )


def merge_txn_exports(spark: SparkSession, data: str) -> DataFrame:
    """Upsert the exports into the ledger, marking each row as inserted, updated or unchanged."""
    ledger_path = get_table_path(data, "wallet_txns")
    exports_path = get_table_path(data, "txn_export_lines")
    return jobs.merge_exports(spark, ledger_path, exports_path, create_work_dir(spark))


def update_customer_aggregates(spark: SparkSession, data: str) -> DataFrame:
    """Update the customer aggregates from the exports and report the transactions added per customer."""
    ledger_path = get_table_path(data, "wallet_txns")
    exports_path = get_table_path(data, "txn_export_lines")
    return jobs.update_aggregates(
        spark, ledger_path, exports_path, create_work_dir(spark)
    )
