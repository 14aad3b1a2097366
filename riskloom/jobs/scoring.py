"""Jobs that score requests and customers with models from the registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from riskloom import schemas, settings
from riskloom.functions.risk import (
    PARTS_PER_MILLION,
    has_valid_label,
    to_parts_per_million,
)
from riskloom.jobs.registry import promote_finished_runs
from riskloom.models.model import Model
from riskloom.operators import customers, requests, roc, scoring, screening, versions
from riskloom.operators.distribution import SERIES_COLUMN, append_null_row, stack
from riskloom.runtime import checkpoint, create_local_dataframe, log, spread
from riskloom.sources.readers import read_profiles, read_requests, read_transactions
from riskloom.sources.registry import TREES, VERSIONS, Registry
from riskloom.sources.saved_models import ModelNotFoundError, build_model_rows
from riskloom.sources.tables import Table, publish, publish_report

_ROC_CURVE_SCHEMA = schemas.struct(
    model_name=schemas.TEXT,
    threshold_ppm=schemas.INT,
    fpr=schemas.DOUBLE,
    tpr=schemas.DOUBLE,
    auc=schemas.DOUBLE,
)


def validate_requests(
    spark: SparkSession, score_requests: str, output: str
) -> DataFrame:
    """Write valid scoring requests to a table, quarantine invalid ones, and return the violations."""
    requests_df = read_requests(
        spark, score_requests, schemas.SCORE_REQUESTS
    ).distinct()
    table = Table(spark, output).replace(requests.validate_score_payloads(requests_df))
    return requests.violations(table.quarantine())


def answer_requests(
    spark: SparkSession,
    score_requests: str,
    registry: str,
    output: str,
    local_models: str | None = None,
    stages: Sequence[str] = (settings.PRODUCTION,),
) -> DataFrame:
    """Score raw JSON requests with the first available model.

    For each stage in order, try the random forest and then the logistic model. Fall back to a local model.
    """
    model = Registry(spark, registry).load_serving(local_models, stages)
    return write_request_predictions(
        model, read_requests(spark, score_requests, schemas.SCORE_REQUESTS), output
    )


def promote_and_respond(
    spark: SparkSession,
    registry: str,
    score_requests: str,
    output: str,
    local_models: str | None = None,
) -> DataFrame:
    """Promote finished runs in a copy of the ``registry``, and write ``responses`` to all requests, errors included.

    Uses the first model that loads, in this order: Production, unstaged, local. If no model is available,
    valid requests get status 503.
    """
    requests_df = read_requests(spark, score_requests, schemas.SCORE_REQUESTS)
    output_registry = Registry(spark, f"{output}/registry")
    promote_finished_runs(spark, registry, output_registry.folder)
    try:
        model = output_registry.load_serving(
            local_models, (settings.PRODUCTION, settings.UNSTAGED)
        )
    except ModelNotFoundError as exc:
        log.warning("No model serves. %s", exc)
        model = None
    return publish(
        scoring.build_score_responses(requests_df, model), f"{output}/responses"
    )


def write_request_predictions(
    model: Model, score_requests: DataFrame, output: str
) -> DataFrame:
    """Deduplicate requests, write their predictions to a table, and quarantine rejected requests."""
    return publish(
        scoring.score_request_items(score_requests.distinct(), model), output
    )


def decide_loans(
    spark: SparkSession, loan_requests: str, registry: str, output: str
) -> DataFrame:
    """Write a decision for each distinct loan request, and quarantine requests with missing fields."""
    requests_df = read_requests(spark, loan_requests, schemas.LOAN_REQUESTS).distinct()
    models = Registry(spark, registry).load_each(
        settings.WIDE_RISK, settings.LOAN_AMOUNT
    )
    return publish(scoring.decide_loan_requests(requests_df, *models), output)


def offer_loans(
    spark: SparkSession, transactions: str, registry: str, output: str
) -> DataFrame:
    """Compute a credit score and a loan offer for every customer from their 26 transaction features."""
    features_df = customers.wide_features(
        read_transactions(spark, transactions, schemas.WIDE_INPUTS)
    )
    models = Registry(spark, registry).load_each(
        settings.WIDE_RISK, settings.LOAN_AMOUNT
    )
    return publish(
        scoring.with_loan_decision(features_df, *models).select(
            "customer_id", *scoring.DECISION_COLUMNS
        ),
        output,
    )


def score_profiles(
    spark: SparkSession,
    profiles: str,
    registry: str,
    output: str,
    model_name: str = settings.PROFILE_RISK,
    stage: str = settings.PRODUCTION,
    local_models: str | None = None,
) -> DataFrame:
    """Score profiles with the model in ``stage``, falling back to its latest unstaged version, then a local one."""
    model = Registry(spark, registry).load(
        model_name, stages=(stage, settings.UNSTAGED), local=local_models
    )
    return publish(
        scoring.compute_credit_scores(
            read_profiles(spark, profiles, model.features), model
        ),
        output,
    )


def explain_scores(
    spark: SparkSession,
    profiles: str,
    registry: str,
    output: str,
    model_name: str = settings.RANDOM_FOREST,
) -> DataFrame:
    """Decompose every customer's risk score into a base value and the exact Shapley value of each feature."""
    model = Registry(spark, registry).load(model_name)
    profiles_df = spread(read_profiles(spark, profiles, model.features))
    return publish(scoring.explain(profiles_df, model, "customer_id"), output)


def explain_loans(
    spark: SparkSession, loan_requests: str, registry: str, output: str
) -> DataFrame:
    """Decompose the risk score of each loan decision into a base value and per-feature contributions."""
    requests_df = read_requests(spark, loan_requests, schemas.LOAN_REQUESTS).distinct()
    valid_df = screening.accepted(requests.validate_loan_requests(requests_df))
    model = Registry(spark, registry).load(settings.WIDE_RISK)
    return publish(
        scoring.explain(
            _repartition_for_explanation(valid_df, model), model, "request_id"
        ),
        output,
    )


def find_risk_drivers(
    spark: SparkSession,
    transactions: str,
    registry: str,
    output: str,
    model_name: str = settings.WIDE_RISK,
    versions_table: str = VERSIONS,
    trees_table: str = TREES,
) -> DataFrame:
    """Write each customer's 26 feature contributions to ``effects`` and per-category feature ranks to ``drivers``."""
    features_df = customers.wide_features(
        read_transactions(spark, transactions, schemas.WIDE_INPUTS)
    )
    model = Registry(spark, registry, versions_table, trees_table).load(model_name)
    effects_df = publish(
        scoring.explain(
            _repartition_for_explanation(features_df, model), model, "customer_id"
        ),
        f"{output}/effects",
    )
    return publish(
        scoring.rank_risk_drivers(effects_df, [term.label for term in model.terms]),
        f"{output}/drivers",
    )


def _repartition_for_explanation(df: DataFrame, model: Model) -> DataFrame:
    """Checkpoint and repartition the input of tree models to keep explanations parallel.

    Spark coalesces small partitions by byte size, but a forest takes milliseconds to explain each row.
    """
    return spread(checkpoint(df)) if model.trees else df


def assess_portfolio(
    spark: SparkSession, transactions: str, registry: str, output: str
) -> DataFrame:
    """Score the portfolio with the Production random forest. Writes ``customers`` and their ``summary``."""
    model = Registry(spark, registry).load(settings.RANDOM_FOREST)
    rfm_df = customers.rfm(read_transactions(spark, transactions, schemas.RFM_INPUTS))
    portfolio_table = Table(spark, f"{output}/customers").replace(
        scoring.validate_and_score_portfolio(rfm_df, model)
    )
    return publish(
        scoring.summarise_portfolio(
            portfolio_table.read(), portfolio_table.quarantine()
        ),
        f"{output}/summary",
    )


def report_model_performance(
    spark: SparkSession,
    profiles: str,
    registry: str,
    output: str,
    local_models: str | None = None,
) -> DataFrame:
    """Write both risk models' ROC ``curves`` on the labelled customers, and the forest's ``importances``.

    A model without a Production version is loaded from ``local_models``. If either is missing there too, the
    report is skipped with a warning and the result is empty.
    """
    labelled_df = append_null_row(
        spread(
            read_profiles(spark, profiles, settings.LABELLED_RFM).filter(
                has_valid_label()
            )
        )
    )
    model_names = settings.LOGISTIC_REGRESSION, settings.RANDOM_FOREST
    try:
        logistic, forest = Registry(spark, registry).load_each(
            *model_names, local=local_models
        )
    except ModelNotFoundError as exc:
        log.warning("Skipping the performance report; train both models first. %s", exc)
        return create_local_dataframe(spark, [], _ROC_CURVE_SCHEMA)
    scores = {
        model.name: to_parts_per_million(model.probability())
        for model in (logistic, forest)
    }
    roc_df = roc.compute_roc_curve(
        stack(labelled_df, scores, "risk_label"), [SERIES_COLUMN], "value", "risk_label"
    )
    threshold = coalesce("threshold", lit(PARTS_PER_MILLION + 1))
    report = {
        "curves": roc_df.select(SERIES_COLUMN, threshold, "fpr", "tpr", "roc_auc").toDF(
            *_ROC_CURVE_SCHEMA.names
        ),
        "importances": versions.compute_saved_forest_importances(
            build_model_rows(spark, forest)
        ),
    }
    return publish_report(report, output)["curves"]
