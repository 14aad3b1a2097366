"""Queries on the training run log and model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.jobs import registry as jobs
from riskloom.operators import versions
from riskloom.runtime import create_work_dir
from riskloom.settings import RANDOM_FOREST
from riskloom.sources.registry import Registry


def compare_training_runs(spark: SparkSession, data: str) -> DataFrame:
    """Summarise each training run: dataset size, class imbalance, both models' ROC-AUC and the best model."""
    return versions.compare_runs(Registry(spark, data).run_log())


def promote_best_models(spark: SparkSession, data: str) -> DataFrame:
    """Promote the best model of each finished, unregistered run and return the resulting registry."""
    updated_versions = jobs.promote_finished_runs(spark, data, create_work_dir(spark))
    return updated_versions.select(
        "model_name", "model_version", "run_id", "stage", "auc_score"
    )


def resolve_serving_models(spark: SparkSession, data: str) -> DataFrame:
    """Return the version of each model that a scoring job would load and the reason it was selected."""
    return versions.resolve_serving_versions(Registry(spark, data).versions())


def forest_feature_importance(spark: SparkSession, data: str) -> DataFrame:
    """Rank the features of each registered random forest by mean decrease in impurity."""
    registry = Registry(spark, data)
    forests = registry.versions().filter(col("model_name") == RANDOM_FOREST)
    return versions.compute_forest_importances(forests, registry.trees())
