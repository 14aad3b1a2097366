"""Jobs that evaluate models and labels against observed outcomes, and retrain on those outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from riskloom import schemas, settings
from riskloom.models import learners
from riskloom.models.preparation import fit_non_null_terms
from riskloom.operators import customers, evaluation, monitoring, roc, segments, split
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.readers import read_table, read_transactions
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import new_run_id, save_models
from riskloom.sources.tables import publish

_PREDICTION_COLUMNS = ("prediction_id", "served_at", "customer_id", "risk_probability")


def backtest_models(
    spark: SparkSession, transactions: str, registry: str, output: str
) -> DataFrame:
    """Evaluate both Production models' monthly portfolio scores against later inactivity, and write ``backtest``."""
    ledger_df = read_transactions(spark, transactions, schemas.RFM_INPUTS)
    models = Registry(spark, registry).load_each(*settings.RISK_MODELS)
    return publish(
        evaluation.backtest(customers.monthly_rfm_with_inactivity(ledger_df), models),
        f"{output}/backtest",
    )


def validate_labels(
    spark: SparkSession,
    transactions: str,
    predictions: str,
    feedback: str,
    registry: str,
    output: str,
) -> DataFrame:
    """Write the observed bad rate of each Production segment to ``segments``."""
    ledger_df = read_transactions(spark, transactions, schemas.RFM_INPUTS)
    outcomes_df = _load_predictions_with_outcomes(spark, predictions, feedback)
    model = Registry(spark, registry).load(settings.SEGMENTS)
    labelled_df = segments.with_risk_label(
        segments.with_segments(customers.rfm(ledger_df), model)
    )
    return publish(
        evaluation.summarise_segment_outcomes(labelled_df, outcomes_df),
        f"{output}/segments",
    )


def learn_from_outcomes(
    spark: SparkSession,
    transactions: str,
    predictions: str,
    feedback: str,
    output: str,
    registry: str | None = None,
) -> DataFrame:
    """Fit a logistic model on reported outcomes, and compare it with served predictions on an out-of-time test set.

    Each prediction is joined to its customer's point-in-time RFM. Writes ``scores`` and ``models``, and logs the
    run in ``registry``, which defaults to ``<output>/registry``. The model is not promoted.
    """
    ledger_df = read_transactions(spark, transactions, schemas.RFM_INPUTS)
    outcomes_df = checkpoint(
        _load_predictions_with_outcomes(spark, predictions, feedback)
    )
    features = customers.point_in_time_rfm(ledger_df, outcomes_df, "served_at")
    split_df = checkpoint(split.ordered_split(features, ["served_at", "prediction_id"]))
    train_df = split_df.filter(split.is_train())
    terms = fit_non_null_terms(train_df, settings.RFM)
    model = learners.fit_logistic(
        train_df, terms, "outcome", settings.LOGISTIC_REGRESSION
    )
    scores_df = split_df.withColumn("new_probability", model.probability())
    probabilities = {
        "served_auc": col("risk_probability"),
        "new_auc": col("new_probability"),
    }
    aucs, (n_rows, n_positive, n_test) = run_concurrently(
        spark,
        lambda: roc.compute_auc_by_score(
            scores_df.filter(split.is_test()), probabilities, "outcome"
        ),
        split_df.agg(count("*"), F.sum("outcome"), count_if(split.is_test())).first,
    )
    auc_cols = (lit(auc).cast("double").alias(name) for name, auc in aucs.items())
    run_id = new_run_id()
    result_df = scores_df.select(
        "prediction_id", *settings.RFM, "outcome", "split", "new_probability", *auc_cols
    )
    published_df, _ = run_concurrently(
        spark,
        lambda: publish(result_df, f"{output}/scores"),
        lambda: save_models(spark, f"{output}/models", model, run_id=run_id),
    )
    parameters = {
        "n_predictions": n_rows,
        "train_samples": n_rows - n_test,
        "test_samples": n_test,
    }
    metrics = {
        "class_0_count": n_rows - n_positive,
        "class_1_count": n_positive,
        **aucs,
    }
    Registry(spark, registry or f"{output}/registry").log(
        {run_id: {"param": parameters, "metric": metrics}}
    )
    return published_df


def _load_predictions_with_outcomes(
    spark: SparkSession, predictions: str, feedback: str
) -> DataFrame:
    served_df = read_table(
        spark, predictions, schemas.PREDICTIONS, _PREDICTION_COLUMNS
    ).select(*_PREDICTION_COLUMNS)
    feedback_df = read_table(spark, feedback, schemas.FEEDBACK, schemas.FEEDBACK.names)
    return monitoring.with_outcomes(served_df, feedback_df).filter(isnotnull("outcome"))
