"""Jobs that fit a preprocessing step, save it to ``fitted``, and write the transformed rows to ``prepared``.

Given the ``fitted`` path of an earlier run, a job applies the saved step instead of refitting.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas, settings
from riskloom.functions.risk import has_valid_label
from riskloom.functions.values import number
from riskloom.models.model import Model
from riskloom.models.preparation import Imputer, OneHotEncoder, Scaler, fit_terms
from riskloom.operators import customers, split
from riskloom.runtime import spread
from riskloom.sources.readers import read_profiles, read_transactions
from riskloom.sources.saved_models import (
    Step,
    load_model,
    load_transformer,
    save_models,
    save_transformer,
)
from riskloom.sources.tables import Table, publish

MONETARY_COLUMNS = ("amount", "txn_value")
FLAG_NAMES = ("channel_flags", "category_flags", "pricing_flags", "provider_flags")


def _fit_or_load_step(
    spark: SparkSession,
    step_cls: type[Step],
    fit: Callable[[], Step],
    fitted: str | None,
    output: str,
) -> Step:
    if fitted:
        return load_transformer(spark, fitted, step_cls)
    step = fit()
    save_transformer(spark, f"{output}/fitted", step)
    return step


def impute_amounts(
    spark: SparkSession, transactions: str, output: str, fitted: str | None = None
) -> DataFrame:
    """Deduplicate transactions and impute missing amounts and values with the exact medians."""
    ledger_df = read_transactions(
        spark, transactions, ("transaction_id", *MONETARY_COLUMNS)
    )
    imputer = _fit_or_load_step(
        spark,
        Imputer,
        lambda: Imputer.fit_median(ledger_df, MONETARY_COLUMNS),
        fitted,
        output,
    )
    is_missing = number("amount").isNull() | number("txn_value").isNull()
    flagged_df = (
        ledger_df.select("transaction_id", *MONETARY_COLUMNS)
        .distinct()
        .withColumn("was_imputed", is_missing)
    )
    return publish(flagged_df.transform(imputer.apply), f"{output}/prepared")


def impute_categories(
    spark: SparkSession, transactions: str, output: str, fitted: str | None = None
) -> DataFrame:
    """Deduplicate transactions and impute missing categorical values with each column's mode."""
    ledger_df = read_transactions(
        spark, transactions, ("transaction_id", *settings.CATEGORICAL_FEATURES)
    )
    imputer = _fit_or_load_step(
        spark,
        Imputer,
        lambda: Imputer.fit_most_frequent(ledger_df, settings.CATEGORICAL_FEATURES),
        fitted,
        output,
    )
    deduped_df = ledger_df.select(
        "transaction_id", *settings.CATEGORICAL_FEATURES
    ).distinct()
    return publish(deduped_df.transform(imputer.apply), f"{output}/prepared")


def scale_rfm(
    spark: SparkSession, transactions: str, output: str, fitted: str | None = None
) -> DataFrame:
    """Standardise customer RFM features to zero mean and unit variance."""
    rfm_df = customers.rfm(read_transactions(spark, transactions, schemas.RFM_INPUTS))
    scaler = _fit_or_load_step(
        spark, Scaler, lambda: Scaler.fit(rfm_df, settings.RFM), fitted, output
    )
    scaled_df = rfm_df.transform(scaler.apply).withColumnsRenamed(
        {name: f"{name}_z" for name in settings.RFM}
    )
    return publish(scaled_df, f"{output}/prepared")


def encode_categories(
    spark: SparkSession, profiles: str, output: str, fitted: str | None = None
) -> DataFrame:
    """One-hot encode every customer's categorical features, using an encoder fitted on labelled customers."""
    profiles_df = read_profiles(spark, profiles, settings.CATEGORICAL_FEATURES)

    def fit_encoder() -> OneHotEncoder:
        return OneHotEncoder.fit(
            profiles_df.filter(has_valid_label()), settings.CATEGORICAL_FEATURES
        )

    encoder = _fit_or_load_step(spark, OneHotEncoder, fit_encoder, fitted, output)
    encoded_df = (
        spread(profiles_df)
        .select("customer_id", *settings.CATEGORICAL_FEATURES)
        .transform(encoder.apply)
    )
    return publish(encoded_df.toDF("customer_id", *FLAG_NAMES), f"{output}/prepared")


def prepare_vectors(
    spark: SparkSession, profiles: str, output: str, fitted: str | None = None
) -> DataFrame:
    """Build a feature vector for every customer, using preprocessing fitted on labelled customers."""
    profiles_df = read_profiles(spark, profiles, settings.PROFILE_FEATURES)
    if fitted:
        preprocessor = load_model(spark, fitted, settings.PREPARATION)
    else:
        terms = fit_terms(
            profiles_df.filter(has_valid_label()),
            settings.PROFILE_NUMERIC_FEATURES,
            settings.CATEGORICAL_FEATURES,
        )
        preprocessor = Model(settings.PREPARATION, terms)
        save_models(spark, f"{output}/fitted", preprocessor)
    vectors_df = spread(profiles_df).select(
        "customer_id", preprocessor.vector().alias("features")
    )
    return publish(vectors_df, f"{output}/prepared")


def split_customers(
    spark: SparkSession,
    profiles: str,
    output: str,
    test_share: float = settings.TEST_SHARE,
    seed: int = settings.SEED,
) -> DataFrame:
    """Write labelled customers as stratified train and test partitions of exact size."""
    labelled_df = read_profiles(
        spark, profiles, ["risk_label"], keep_others=True
    ).filter(has_valid_label())
    split_df = split.stratified_split(
        labelled_df, "customer_id", "risk_label", test_share, seed
    )
    return Table(spark, output).replace_partitions(split_df, "split").read()
