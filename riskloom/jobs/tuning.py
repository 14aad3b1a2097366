"""Grid search for the random forest risk model."""

from collections.abc import Sequence
from functools import partial, reduce
from threading import Semaphore

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, posexplode
from pyspark.sql.types import ArrayType, BooleanType

from riskloom import schemas, settings
from riskloom.functions import risk
from riskloom.models import learners
from riskloom.models.model import Model
from riskloom.models.preparation import fit_terms
from riskloom.operators import roc, split
from riskloom.runtime import (
    checkpoint,
    create_local_dataframe,
    spread,
    run_concurrently,
)
from riskloom.sources.readers import read_profiles
from riskloom.sources.registry import Registry
from riskloom.sources.saved_models import new_run_id, save_models
from riskloom.sources.tables import publish

NUM_FOLDS = 3

_TRIAL_SCHEMA = schemas.struct(
    n_trees=schemas.INT,
    max_depth=schemas.INT,
    customers=schemas.LONG,
    fold_aucs=ArrayType(schemas.DOUBLE),
    mean_auc=schemas.DOUBLE,
    is_best=BooleanType(),
)


def tune_forest(
    spark: SparkSession,
    profiles: str,
    output: str,
    registry: str | None = None,
    tree_counts: Sequence[int] = (50, 100),
    depths: Sequence[int] = (5, 10),
    leaf_size: int = 1,
    seed: int = settings.SEED,
) -> DataFrame:
    """Tune tree count and depth by cross-validated ROC-AUC, and save the best model fitted on all labelled customers.

    Trees are independent and grow level by level, so every candidate is a truncation of the largest forest and
    one fit per fold covers the whole grid. Concurrency is limited when the fits are too large to cache together.
    Writes ``trials``, and logs each as a run in ``registry``.
    """
    profiles_df = spread(read_profiles(spark, profiles, settings.LABELLED_RFM))
    labelled_df = checkpoint(
        profiles_df.filter(risk.has_valid_label()).select(
            "customer_id", *settings.RFM, "risk_label"
        )
    )
    folds_df = split.assign_stratified_folds(
        labelled_df, "customer_id", "risk_label", NUM_FOLDS, seed
    )
    param_grid = [
        (num_trees, depth)
        for depth in sorted(depths)
        for num_trees in sorted(tree_counts)
    ]
    forest_settings = learners.ForestSettings(
        max(tree_counts), max(depths), leaf_size, seed=seed
    )
    fit_semaphore = Semaphore(
        learners.max_concurrent_forests(labelled_df, forest_settings)
    )

    def fit_largest_forest(train_df: DataFrame) -> Model:
        terms = fit_terms(train_df, settings.RFM)
        with fit_semaphore:
            return learners.fit_forest(
                train_df, terms, "risk_label", settings.RANDOM_FOREST, forest_settings
            )[0]

    def fit_and_score_fold(fold: int) -> DataFrame:
        forest = fit_largest_forest(folds_df.filter(col("fold") != fold))
        scores = array(
            *(forest.smaller_forest(*params).probability() for params in param_grid)
        )
        validation_df = folds_df.filter(col("fold") == fold).select(
            "fold", "risk_label", scores.alias("scores")
        )
        return validation_df.select(
            "fold", "risk_label", posexplode("scores").alias("setting", "score")
        )

    fold_tasks = (partial(fit_and_score_fold, fold) for fold in range(NUM_FOLDS))
    full_forest, *scored_dfs = run_concurrently(
        spark, partial(fit_largest_forest, labelled_df), *fold_tasks
    )
    auc_rows = sorted(
        roc.roc_auc(
            reduce(DataFrame.union, scored_dfs),
            ["setting", "fold"],
            "score",
            "risk_label",
        ).collect()
    )
    trials = [
        _build_trial_record(*params, [row for row in auc_rows if row["setting"] == i])
        for i, params in enumerate(param_grid)
    ]
    best_trial = max(trials, key=lambda trial: trial["mean_auc"])
    best_trial["is_best"] = True
    model_registry = Registry(spark, registry or f"{output}/registry")
    return run_concurrently(
        spark,
        lambda: publish(
            create_local_dataframe(spark, trials, _TRIAL_SCHEMA), f"{output}/trials"
        ),
        lambda: model_registry.log(
            {new_run_id(): _build_trial_log_entries(trial, seed) for trial in trials}
        ),
        lambda: save_models(
            spark,
            f"{output}/models",
            full_forest.smaller_forest(best_trial["n_trees"], best_trial["max_depth"]),
        ),
    )[0]


def _build_trial_record(
    num_trees: int, depth: int, fold_metrics: Sequence[Row]
) -> dict:
    aucs = [row["roc_auc"] for row in fold_metrics]
    num_customers = sum(row["positives"] + row["negatives"] for row in fold_metrics)
    return dict(
        zip(
            _TRIAL_SCHEMA.names,
            (num_trees, depth, num_customers, aucs, sum(aucs) / len(aucs), False),
        )
    )


def _build_trial_log_entries(trial: dict, seed: int) -> dict[str, dict[str, float]]:
    parameters = {
        "rf_n_estimators": trial["n_trees"],
        "rf_max_depth": trial["max_depth"],
        "n_customers": trial["customers"],
        "random_state": seed,
    }
    metrics = {
        f"fold_{fold}_roc_auc": auc for fold, auc in enumerate(trial["fold_aucs"])
    }
    return {"param": parameters, "metric": {**metrics, "cv_roc_auc": trial["mean_auc"]}}
