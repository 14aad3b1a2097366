"""Training queries for customer segments, proxy labels and models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import evaluation, fitting, segments, training, tuning
from riskloom.runtime import create_work_dir
from riskloom.settings import RFM
from riskloom.sources.data_folder import get_table_path


def label_customers(spark: SparkSession, data: str) -> DataFrame:
    """Return each customer's RFM, cluster and proxy risk label."""
    return segments.label_customers(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def segment_report(spark: SparkSession, data: str) -> DataFrame:
    """Return the size, mean RFM and risk label of the three customer segments."""
    return segments.report_segments(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def assign_saved_segments(spark: SparkSession, data: str) -> DataFrame:
    """Assign each customer to the nearest Production segment and derive the proxy label."""
    return segments.assign_segments(
        spark, get_table_path(data, "wallet_txns"), data, create_work_dir(spark)
    )


def refine_saved_segments(spark: SparkSession, data: str) -> DataFrame:
    """Refit the Production centroids on the customer profiles and return the updated segments."""
    return segments.refine_segments(
        spark, get_table_path(data, "customer_profiles"), data, create_work_dir(spark)
    )


def train_risk_models(spark: SparkSession, data: str) -> DataFrame:
    """Train both risk models and return each customer's label, split and scores, with the holdout comparison."""
    return training.train_risk_models(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def retrain_and_score_requests(spark: SparkSession, data: str) -> DataFrame:
    """Retrain the risk models, save and reload the best one, and score the requests with it."""
    transactions_path = get_table_path(data, "wallet_txns")
    requests_path = get_table_path(data, "score_requests")
    predictions_df = training.retrain_and_answer(
        spark, transactions_path, requests_path, create_work_dir(spark)
    )
    return predictions_df.select(
        "request_id", "item_no", *RFM, "model_name", "risk_probability", "risk_label"
    )


def retrain_on_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Train on outcomes and return each labelled prediction's point-in-time RFM and new score, with the served AUC."""
    input_paths = (
        get_table_path(data, table)
        for table in ("wallet_txns", "prediction_log", "outcome_feedback")
    )
    return evaluation.learn_from_outcomes(spark, *input_paths, create_work_dir(spark))


def fit_logistic_regression(spark: SparkSession, data: str) -> DataFrame:
    """Fit a logistic regression on the labelled customers' RFM and score all customers."""
    return fitting.fit_logistic(
        spark, get_table_path(data, "customer_profiles"), create_work_dir(spark)
    )


def fit_random_forest(spark: SparkSession, data: str) -> DataFrame:
    """Fit a random forest on RFM and return the labelled customers' scores with the feature importances."""
    return fitting.fit_forest(
        spark, get_table_path(data, "customer_profiles"), create_work_dir(spark)
    )


def fit_mixed_risk_model(spark: SparkSession, data: str) -> DataFrame:
    """Fit a random forest on numeric and categorical profile features and score all customers."""
    return fitting.fit_profile_risk(
        spark, get_table_path(data, "customer_profiles"), create_work_dir(spark)
    )


def fit_wide_risk_model(spark: SparkSession, data: str) -> DataFrame:
    """Fit a random forest on the 26 transaction features and score the labelled customers."""
    transactions_path = get_table_path(data, "wallet_txns")
    profiles_path = get_table_path(data, "customer_profiles")
    return fitting.fit_wide_risk(
        spark, transactions_path, profiles_path, create_work_dir(spark)
    )


def fit_loan_amount_model(spark: SparkSession, data: str) -> DataFrame:
    """Fit a random forest regressor on 23 transaction features and return actual and predicted loan amounts."""
    transactions_path = get_table_path(data, "wallet_txns")
    profiles_path = get_table_path(data, "customer_profiles")
    return fitting.fit_loan_amount(
        spark, transactions_path, profiles_path, create_work_dir(spark)
    )


def fit_fraud_classifier(spark: SparkSession, data: str) -> DataFrame:
    """Fit a class-balanced fraud classifier and score all labelled transactions."""
    return fitting.fit_fraud(
        spark, get_table_path(data, "wallet_txns"), create_work_dir(spark)
    )


def tune_risk_forest(spark: SparkSession, data: str) -> DataFrame:
    """Return the cross-validated ROC-AUC of four forest sizes and flag the best one."""
    return tuning.tune_forest(
        spark, get_table_path(data, "customer_profiles"), create_work_dir(spark)
    )
