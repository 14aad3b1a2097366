"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.scoring import PREDICTION_COLUMNS, DECISION_COLUMNS
from riskloom.runtime import create_work_dir
from riskloom.sources.data_folder import get_table_path
from riskloom.streaming import ledger, monitoring, requests


def stream_score_requests(spark: SparkSession, data: str) -> DataFrame:
    """Score each item of each valid request once with the random forest, as requests arrive."""
    predictions_df = requests.stream_answers(
        spark, get_table_path(data, "score_requests"), data, create_work_dir(spark)
    )
    return predictions_df.select(
        "request_id", "item_no", "received_at", *PREDICTION_COLUMNS
    )


def stream_loan_decisions(spark: SparkSession, data: str) -> DataFrame:
    """Return the decision for each customer's latest complete loan request."""
    requests_path = get_table_path(data, "loan_requests")
    decisions_df = requests.stream_loan_decisions(
        spark, requests_path, data, create_work_dir(spark)
    )
    return decisions_df.select("customer_id", "request_id", *DECISION_COLUMNS)


def stream_ingest_exports(spark: SparkSession, data: str) -> DataFrame:
    """Return the last delivered version of each exported transaction, with its source line."""
    return ledger.stream_exports(
        spark, get_table_path(data, "txn_export_lines"), create_work_dir(spark)
    )


def stream_customer_rfm(spark: SparkSession, data: str) -> DataFrame:
    """Compute each customer's RFM from a transaction stream, matching the batch result."""
    return ledger.stream_rfm(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def stream_daily_category_totals(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate deduplicated transactions into volume, amount and fraud totals per day and product category."""
    return ledger.stream_daily_totals(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def stream_service_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate traffic, errors, latency and high-risk predictions over one-hour windows sliding by 15 minutes."""
    return monitoring.stream_service_metrics(
        spark, get_table_path(data, "prediction_log"), create_work_dir(spark)
    )


def stream_feedback_matches(spark: SparkSession, data: str) -> DataFrame:
    """Join predictions to outcomes reported within 30 days and flag whether each prediction was correct."""
    predictions_path = get_table_path(data, "prediction_log")
    feedback_path = get_table_path(data, "outcome_feedback")
    return monitoring.stream_feedback_matches(
        spark, predictions_path, feedback_path, create_work_dir(spark)
    )
