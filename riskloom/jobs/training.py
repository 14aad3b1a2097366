"""Training jobs that derive proxy labels from transactions, fit two candidate models and promote the best."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from riskloom import schemas, settings
from riskloom.jobs.scoring import write_request_predictions
from riskloom.models import learners
from riskloom.models.model import Model
from riskloom.models.preparation import fit_non_null_terms
from riskloom.operators import customers, roc, segments, split, versions
from riskloom.runtime import checkpoint, log, pinned, run_concurrently
from riskloom.sources.readers import read_requests, read_transactions
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import load_model, new_run_id, save_models
from riskloom.sources.tables import publish


@dataclass(frozen=True)
class TrainingConfig:
    """The settings of a training run. All of them are written to the run log."""

    clusters: int = settings.SEGMENT_COUNT
    test_share: float = settings.TEST_SHARE
    trees: int = settings.FOREST_TREES
    depth: int = settings.FOREST_DEPTH
    seed: int = settings.SEED


@dataclass(frozen=True)
class TrainingRun:
    """The results of a training run: fitted models, customer scores and test set metrics."""

    logistic: Model
    forest: Model
    segments: Model
    importances: dict[str, float]
    scored: DataFrame
    logistic_auc: float | None
    forest_auc: float | None

    @property
    def forest_wins(self) -> bool:
        """Whether the forest has the higher AUC (0 if undefined). Ties favour the simpler logistic model."""
        return (self.forest_auc or 0) > (self.logistic_auc or 0)

    @property
    def winner(self) -> Model:
        """The model with the better held-out ROC-AUC."""
        return self.forest if self.forest_wins else self.logistic

    @property
    def best_auc(self) -> float | None:
        """The best model's held-out ROC-AUC."""
        return self.forest_auc if self.forest_wins else self.logistic_auc


def train_risk_models(
    spark: SparkSession,
    transactions: str,
    output: str,
    registry: str | None = None,
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Label customers, train a logistic regression and a random forest, and promote the better one.

    Writes the scored ``customers`` and all ``models``. The run is logged and its best model promoted in
    ``registry``, which defaults to ``{output}/registry``.
    """
    run = _train_and_record(
        read_transactions(spark, transactions, schemas.RFM_INPUTS),
        output,
        registry,
        recipe,
    )
    return run.scored.withColumns(
        {
            "lr_auc": lit(run.logistic_auc).cast("double"),
            "rf_auc": lit(run.forest_auc).cast("double"),
            "best_model": lit(run.winner.name),
        }
    )


def retrain_and_answer(
    spark: SparkSession,
    transactions: str,
    score_requests: str,
    output: str,
    registry: str | None = None,
    recipe: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Retrain, reload the saved best model, and write its ``predictions`` for raw requests."""
    requests_df = read_requests(spark, score_requests, schemas.SCORE_REQUESTS)
    run = _train_and_record(
        read_transactions(spark, transactions, schemas.RFM_INPUTS),
        output,
        registry,
        recipe,
    )
    return write_request_predictions(
        load_model(spark, f"{output}/models", run.winner.name),
        requests_df,
        f"{output}/predictions",
    )


def _train_and_record(
    transactions_df: DataFrame,
    output: str,
    registry: str | None,
    recipe: TrainingConfig,
) -> TrainingRun:
    """Train and save the models, log the run, and promote the best model.

    Promotion is the last step, so an interrupted run leaves the Production model unchanged.
    """
    spark = transactions_df.sparkSession
    run_id = new_run_id()
    activity_df = checkpoint(customers.aggregate_activity(transactions_df))
    run = _train(
        customers.with_recency_at_ledger_end(activity_df).filter(
            col("recency").isNotNull()
        ),
        output,
        recipe,
    )
    preprocessor = Model(settings.PREPARATION, run.forest.terms)
    models = (run.logistic, run.forest, preprocessor, run.segments)
    models_df, log_entries = run_concurrently(
        spark,
        lambda: save_models(spark, f"{output}/models", *models, run_id=run_id),
        lambda: _build_log_entries(
            run, activity_df, len(transactions_df.columns), recipe
        ),
    )
    model_registry = Registry(spark, registry or f"{output}/registry")
    model_registry.log({run_id: log_entries})
    candidates_df = models_df.filter(
        col("model_name").isin(run.winner.name, preprocessor.name)
    )
    model_registry.promote(versions.to_candidates(candidates_df, run.best_auc))
    log.info(
        "Run %s: held-out ROC-AUC %s (logistic) and %s (forest); %s is in Production",
        run_id,
        run.logistic_auc,
        run.forest_auc,
        run.winner.name,
    )
    return run


def _train(rfm_df: DataFrame, output: str, recipe: TrainingConfig) -> TrainingRun:
    segment_model = segments.fit_segments(rfm_df, recipe.clusters, recipe.seed)
    with pinned(segments.assign_proxy_labels(rfm_df, segment_model)) as labelled_df:
        split_df = split.stratified_split(
            labelled_df, "customer_id", "risk_label", recipe.test_share, recipe.seed
        )
        train_df = split_df.filter(split.is_train())
        terms = fit_non_null_terms(train_df, settings.RFM)
        forest_settings = learners.ForestSettings(
            recipe.trees, recipe.depth, seed=recipe.seed
        )
        logistic, (forest, importances) = run_concurrently(
            rfm_df.sparkSession,
            lambda: learners.fit_logistic(
                train_df, terms, "risk_label", settings.LOGISTIC_REGRESSION
            ),
            lambda: learners.fit_forest(
                train_df, terms, "risk_label", settings.RANDOM_FOREST, forest_settings
            ),
        )
        probabilities = {
            "lr_probability": logistic.probability(),
            "rf_probability": forest.probability(),
        }
        scored_df = publish(split_df.withColumns(probabilities), f"{output}/customers")
    aucs = roc.compute_auc_by_score(
        scored_df.filter(split.is_test()),
        {name: col(name) for name in probabilities},
        "risk_label",
    )
    return TrainingRun(
        logistic, forest, segment_model, importances, scored_df, *aucs.values()
    )


def _build_log_entries(
    run: TrainingRun,
    activity_df: DataFrame,
    num_input_columns: int,
    recipe: TrainingConfig,
) -> dict[str, dict[str, float | None]]:
    num_customers, num_high_risk, num_test = run.scored.agg(
        count("*"), F.sum("risk_label"), count_if(split.is_test())
    ).first()
    parameters = {
        "raw_data_rows": activity_df.agg(F.sum("frequency")).first()[0],
        "raw_data_cols": num_input_columns,
        "n_customers": num_customers,
        "n_clusters": recipe.clusters,
        "test_size": recipe.test_share,
        "random_state": recipe.seed,
        "train_samples": num_customers - num_test,
        "test_samples": num_test,
        "lr_max_iter": settings.LOGISTIC_MAX_ITERATIONS,
        "rf_n_estimators": recipe.trees,
        "rf_max_depth": recipe.depth,
    }
    metrics = {
        "class_0_count": num_customers - num_high_risk,
        "class_1_count": num_high_risk,
        "class_imbalance_ratio": num_high_risk / (num_customers - num_high_risk),
        "lr_roc_auc": run.logistic_auc,
        "rf_roc_auc": run.forest_auc,
        "best_model_roc_auc": run.best_auc,
    }
    if run.forest_wins:
        metrics.update(
            {
                f"feature_importance_{name}": importance
                for name, importance in run.importances.items()
            }
        )
    return {"param": parameters, "metric": metrics}
