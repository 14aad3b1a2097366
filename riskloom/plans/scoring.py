"""Queries for request validation and for scoring requests or customer tables with registered models."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs import scoring as jobs
from riskloom.operators import customers, requests, scoring
from riskloom.runtime import spread, create_work_dir
from riskloom.schemas import LOAN_REQUESTS
from riskloom.settings import LOGISTIC_REGRESSION, RANDOM_FOREST, WIDE_FOREST
from riskloom.sources.data_folder import get_table_path, read
from riskloom.sources.readers import read_requests
from riskloom.sources.registry import Registry


def validate_score_requests(spark: SparkSession, data: str) -> DataFrame:
    """Validate raw scoring requests and return all violations by request, item and field."""
    return jobs.validate_requests(
        spark, get_table_path(data, "score_requests"), create_work_dir(spark)
    )


def score_batch_requests(spark: SparkSession, data: str) -> DataFrame:
    """Score each item of every valid request with the serving model."""
    predictions = jobs.answer_requests(
        spark, get_table_path(data, "score_requests"), data, create_work_dir(spark)
    )
    return predictions.select(
        "request_id",
        "item_no",
        *scoring.PREDICTION_COLUMNS,
        "model_name",
        "model_version"
    )


def promote_and_serve(spark: SparkSession, data: str) -> DataFrame:
    """Promote finished runs, then respond to every scoring request using the first model that loads."""
    responses = jobs.promote_and_respond(
        spark, data, get_table_path(data, "score_requests"), create_work_dir(spark)
    )
    return responses.drop("received_at", "preparation_version", "violations")


def complete_loan_features(spark: SparkSession, data: str) -> DataFrame:
    """Build risk and amount model inputs for each loan request, or list its missing fields if incomplete."""
    deduplicated_requests = read_requests(
        spark, get_table_path(data, "loan_requests"), LOAN_REQUESTS
    ).distinct()
    return requests.build_loan_model_inputs(
        requests.validate_loan_requests(deduplicated_requests)
    )


def decide_loan_requests(spark: SparkSession, data: str) -> DataFrame:
    """Compute the risk, credit score, category and loan amount for each complete loan request."""
    return jobs.decide_loans(
        spark, get_table_path(data, "loan_requests"), data, create_work_dir(spark)
    ).drop("received_at")


def customer_loan_offers(spark: SparkSession, data: str) -> DataFrame:
    """Compute a credit score and loan offer for each customer in the ledger."""
    return jobs.offer_loans(
        spark, get_table_path(data, "wallet_txns"), data, create_work_dir(spark)
    )


def score_customer_profiles(spark: SparkSession, data: str) -> DataFrame:
    """Predict each profile's risk and credit score from its numeric and categorical features."""
    return jobs.score_profiles(
        spark, get_table_path(data, "customer_profiles"), data, create_work_dir(spark)
    )


def score_saved_logistic(spark: SparkSession, data: str) -> DataFrame:
    """Predict each customer's log odds, risk and label from current RFM using the Production logistic model."""
    model = Registry(spark, data).load(LOGISTIC_REGRESSION)
    scored = scoring.with_risk(customers.rfm(read(spark, data, "wallet_txns")), model)
    return scored.select(
        "customer_id",
        model.output().alias("log_odds"),
        "risk_probability",
        "risk_label",
    )


def explain_risk_scores(spark: SparkSession, data: str) -> DataFrame:
    """Compute the RFM feature contributions to each profile's random forest risk score."""
    contributions = jobs.explain_scores(
        spark, get_table_path(data, "customer_profiles"), data, create_work_dir(spark)
    )
    return contributions.drop("effect_scale", "explained_value")


def explain_loan_decisions(spark: SparkSession, data: str) -> DataFrame:
    """Compute the contributions of all 26 features to each loan decision's risk score."""
    return jobs.explain_loans(
        spark, get_table_path(data, "loan_requests"), data, create_work_dir(spark)
    )


def portfolio_risk_drivers(spark: SparkSession, data: str) -> DataFrame:
    """Rank the 26 features by their impact on the wide forest's scores for high-risk and low-risk customers."""
    model_args = WIDE_FOREST, "wide_forests.parquet", "wide_forest_trees.parquet"
    return jobs.find_risk_drivers(
        spark,
        get_table_path(data, "wallet_txns"),
        data,
        create_work_dir(spark),
        *model_args
    )


def portfolio_risk_assessment(spark: SparkSession, data: str) -> DataFrame:
    """Report the high-risk share of the customer portfolio."""
    return jobs.assess_portfolio(
        spark, get_table_path(data, "wallet_txns"), data, create_work_dir(spark)
    )


def model_performance_report(spark: SparkSession, data: str) -> DataFrame:
    """Compute the ROC curve and ROC-AUC of both Production models on the labelled customers."""
    profiles_path = get_table_path(data, "customer_profiles")
    return jobs.report_model_performance(
        spark, profiles_path, data, create_work_dir(spark)
    )


def risk_migration_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Compute the risk category migration matrix from stored customer profiles to the current ledger."""
    stored_profiles = spread(read(spark, data, "customer_profiles"))
    current_rfm = customers.rfm(read(spark, data, "wallet_txns"))
    return scoring.compute_migration_matrix(
        stored_profiles, current_rfm, Registry(spark, data).load(RANDOM_FOREST)
    )


def champion_challenger(spark: SparkSession, data: str) -> DataFrame:
    """Compare each live risk model's predictions for current customers with the Production random forest's."""
    registry = Registry(spark, data)
    champion = registry.load(RANDOM_FOREST)
    challengers = registry.load_live(
        RANDOM_FOREST, LOGISTIC_REGRESSION, besides=champion
    )
    return scoring.compare_models(
        customers.rfm(read(spark, data, "wallet_txns")), champion, challengers
    )
