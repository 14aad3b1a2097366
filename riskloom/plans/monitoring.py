"""Monitoring queries for served predictions and their observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from riskloom.functions.risk import has_valid_label
from riskloom.functions.times import week_start
from riskloom.jobs import evaluation
from riskloom.operators import customers, monitoring, roc
from riskloom.runtime import create_work_dir
from riskloom.settings import RFM
from riskloom.sources.data_folder import get_table_path, read


def _load_predictions(spark: SparkSession, data: str) -> DataFrame:
    predictions = read(spark, data, "prediction_log")
    feedback = read(spark, data, "outcome_feedback")
    return monitoring.with_outcomes(predictions, feedback)


def _load_labelled_predictions(spark: SparkSession, data: str) -> DataFrame:
    return _load_predictions(spark, data).filter(isnotnull("outcome"))


def served_roc_auc(spark: SparkSession, data: str) -> DataFrame:
    """Compute the exact ROC-AUC of each served model version against reported outcomes."""
    return roc.roc_auc(
        _load_labelled_predictions(spark, data),
        monitoring.SERVED_MODEL,
        "risk_probability",
        "outcome",
    )


def served_roc_curve(spark: SparkSession, data: str) -> DataFrame:
    """Compute the ROC curve of each served model version, dropping redundant intermediate points."""
    return roc.compute_simplified_roc_curve(
        _load_labelled_predictions(spark, data),
        monitoring.SERVED_MODEL,
        "risk_probability",
        "outcome",
    )


def approx_weekly_roc_auc(spark: SparkSession, data: str) -> DataFrame:
    """Estimate each served model's weekly ROC-AUC from sketches, to within 0.003."""
    predictions = _load_labelled_predictions(spark, data).withColumn(
        "week_start", week_start("served_at")
    )
    return roc.approx_roc_auc(
        predictions, ("week_start", "model_name"), "risk_probability", "outcome"
    )


def feedback_accuracy(spark: SparkSession, data: str) -> DataFrame:
    """Compute the weekly confusion matrix and accuracy of each served model version."""
    return monitoring.compute_weekly_accuracy(_load_predictions(spark, data))


def credit_score_bands(spark: SparkSession, data: str) -> DataFrame:
    """Compare predicted and observed risk in each 50-point credit score band."""
    return monitoring.summarise_score_bands(_load_predictions(spark, data))


def service_metrics_daily(spark: SparkSession, data: str) -> DataFrame:
    """Compute the daily request count, error rate, traffic share and latency of each served model version."""
    return monitoring.compute_daily_service_metrics(read(spark, data, "prediction_log"))


def feature_drift_report(spark: SparkSession, data: str) -> DataFrame:
    """Measure RFM drift from the training baseline using the population stability index (PSI)."""
    baseline = read(spark, data, "customer_profiles").filter(has_valid_label())
    return monitoring.compute_psi(
        baseline, customers.rfm(read(spark, data, "wallet_txns")), RFM
    )


def backtest_risk_models(spark: SparkSession, data: str) -> DataFrame:
    """Backtest both Production models on month-end snapshots against next-month customer inactivity."""
    return evaluation.backtest_models(
        spark, get_table_path(data, "wallet_txns"), data, create_work_dir(spark)
    )


def validate_proxy_labels(spark: SparkSession, data: str) -> DataFrame:
    """Compute each segment's observed bad rate and its share of all customers with a bad outcome."""
    input_paths = (
        get_table_path(data, table)
        for table in ("wallet_txns", "prediction_log", "outcome_feedback")
    )
    return evaluation.validate_labels(spark, *input_paths, data, create_work_dir(spark))
