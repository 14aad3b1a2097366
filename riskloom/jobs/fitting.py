"""Jobs that fit a single model on existing labels.

Each saves the model and its preprocessing to ``models``, ready for ``promote_model``, and writes ``scores``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom import schemas, settings
from riskloom.functions import risk
from riskloom.functions.values import number
from riskloom.models import learners
from riskloom.models.learners import ForestSettings
from riskloom.models.model import Model, Term
from riskloom.models.preparation import fit_terms, fit_transformed_terms
from riskloom.operators import customers, split
from riskloom.runtime import (
    checkpoint,
    spread,
    materialise_to_parquet,
    run_concurrently,
)
from riskloom.settings import SEED
from riskloom.sources.readers import read_profiles, read_transactions
from riskloom.sources.saved_models import save_models
from riskloom.sources.tables import publish

# Monetary values are heavy-tailed, so the fraud model uses their sign and log magnitude.
FRAUD_NUMERIC_TERMS = (
    Term("amount", transform="log_size"),
    Term("amount", transform="sign"),
    Term("txn_value", transform="log_size"),
)
AMOUNT_FOREST_SETTINGS = ForestSettings(features_per_split="onethird")


def fit_logistic(spark: SparkSession, profiles: str, output: str) -> DataFrame:
    """Fit the baseline logistic model on all labelled customers' RFM, and score every customer."""
    profiles_df = read_profiles(spark, profiles, settings.LABELLED_RFM)
    train_df = profiles_df.filter(risk.has_valid_label())
    terms = fit_terms(train_df, settings.RFM)
    model = learners.fit_logistic(
        train_df, terms, "risk_label", settings.LOGISTIC_REGRESSION
    )
    scores_df = profiles_df.select(
        "customer_id", model.probability().alias("risk_probability")
    )
    prediction = risk.risk_label(col("risk_probability"))
    return _write_model_and_scores(
        model, scores_df.withColumn("predicted_label", prediction), output
    )


def fit_forest(
    spark: SparkSession,
    profiles: str,
    output: str,
    shape: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest on labelled customers' RFM with an 80/20 split, and report feature importances."""
    labelled_df = read_profiles(spark, profiles, settings.LABELLED_RFM).filter(
        risk.has_valid_label()
    )
    model, importances, scores_df = _fit_risk_forest(
        labelled_df, settings.RANDOM_FOREST, shape, settings.RFM
    )
    importances_col = lit([importances.get(name, 0.0) for name in settings.RFM])
    return _write_model_and_scores(
        model, scores_df.withColumn("importances", importances_col), output
    )


def fit_profile_risk(
    spark: SparkSession,
    profiles: str,
    output: str,
    shape: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest on numeric and categorical profile features, and score every customer."""
    profiles_df = read_profiles(
        spark, profiles, (*settings.PROFILE_FEATURES, "risk_label")
    )
    feature_groups = settings.PROFILE_NUMERIC_FEATURES, settings.CATEGORICAL_FEATURES
    model, _, scores_df = _fit_risk_forest(
        profiles_df, settings.PROFILE_RISK, shape, *feature_groups
    )
    return _write_model_and_scores(model, scores_df, output)


def fit_wide_risk(
    spark: SparkSession,
    transactions: str,
    profiles: str,
    output: str,
    shape: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train the random forest used for loan decisions on the 26 ledger features and the profiles' risk labels."""
    labels_df = read_profiles(spark, profiles, ["risk_label"]).select(
        "customer_id", "risk_label"
    )
    df = _build_labelled_features(
        labels_df.filter(risk.has_valid_label()), transactions
    )
    extra_cols = [col("total_transactions").cast("bigint")]
    model, _, scores_df = _fit_risk_forest(
        df, settings.WIDE_RISK, shape, settings.WIDE_FEATURES, shown=extra_cols
    )
    return _write_model_and_scores(model, scores_df, output)


def fit_loan_amount(
    spark: SparkSession,
    transactions: str,
    profiles: str,
    output: str,
    target: str = "loan_amount",
    shape: ForestSettings = AMOUNT_FOREST_SETTINGS,
) -> DataFrame:
    """Train a random forest regressor on the 23 amount features to predict the profile column ``target``.

    Unlike a linear model, a forest can't extrapolate, so offers to outliers never exceed the training maximum.
    """
    if target in ("customer_id", "split", *settings.WIDE_FEATURES):
        raise ValueError(
            f"The target can't be named {target}, like a column of the training rows"
        )
    labels_df = (
        read_profiles(spark, profiles, [target])
        .select("customer_id", number(target).alias(target))
        .dropna()
    )
    split_df = split.random_split(
        _build_labelled_features(labels_df, transactions),
        "customer_id",
        seed=shape.seed,
    )
    train_df = split_df.filter(split.is_train())
    terms = fit_terms(train_df, settings.AMOUNT_FEATURES)
    model, _ = learners.fit_forest(train_df, terms, target, settings.LOAN_AMOUNT, shape)
    prediction = model.output().alias("predicted_amount")
    return _write_model_and_scores(
        model,
        spread(split_df).select("customer_id", target, "split", prediction),
        output,
    )


def fit_fraud(
    spark: SparkSession, transactions: str, output: str, seed: int = SEED
) -> DataFrame:
    """Train a logistic fraud model on deduplicated transactions, with balanced class weights.

    Each category in the training set gets its own coefficient. The saved model scores raw transactions.
    """
    columns = (
        "transaction_id",
        "fraud_result",
        "amount",
        "txn_value",
        *settings.CATEGORICAL_FEATURES,
    )
    labelled_df = read_transactions(spark, transactions, columns).filter(
        risk.has_valid_label("fraud_result")
    )
    deduped_df = materialise_to_parquet(labelled_df.select(*columns).distinct())
    split_df = split.stratified_split(
        deduped_df, "transaction_id", "fraud_result", seed=seed
    )
    train_df = split_df.filter(split.is_train())
    terms = fit_transformed_terms(
        train_df, FRAUD_NUMERIC_TERMS, settings.CATEGORICAL_FEATURES
    )
    model = learners.fit_logistic(
        train_df, terms, "fraud_result", settings.FRAUD, balanced=True
    )
    scores_df = split_df.select(
        "transaction_id",
        "fraud_result",
        "split",
        model.probability().alias("fraud_score"),
    )
    return _write_model_and_scores(model, scores_df, output)


def _build_labelled_features(labels_df: DataFrame, transactions: str) -> DataFrame:
    features = customers.wide_features(
        read_transactions(labels_df.sparkSession, transactions, schemas.WIDE_INPUTS)
    )
    return checkpoint(features.join(labels_df, "customer_id"))


def _fit_risk_forest(
    df: DataFrame,
    model_name: str,
    shape: ForestSettings,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str] = (),
    shown: Sequence[Column] = (),
) -> tuple[Model, dict[str, float], DataFrame]:
    """Fit a forest on a stratified training split. Return the model, feature importances and scores for all rows."""
    split_df = split.stratified_split(df, "customer_id", "risk_label", seed=shape.seed)
    train_df = split_df.filter(split.is_train())
    terms = fit_terms(train_df, numeric_cols, categorical_cols)
    model, importances = learners.fit_forest(
        train_df, terms, "risk_label", model_name, shape
    )
    probability = model.probability().alias("risk_probability")
    return (
        model,
        importances,
        spread(split_df).select(
            "customer_id", *shown, "risk_label", "split", probability
        ),
    )


def _write_model_and_scores(
    model: Model, scores_df: DataFrame, output: str
) -> DataFrame:
    spark = scores_df.sparkSession
    published_df, _ = run_concurrently(
        spark,
        lambda: publish(scores_df, f"{output}/scores"),
        lambda: save_models(spark, f"{output}/models", model),
    )
    return published_df
