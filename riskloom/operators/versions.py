"""Model registry operations: compare training runs, register versions and resolve which to serve."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bround,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    localtimestamp,
    max_by,
    posexplode,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom import schemas
from riskloom.functions.values import number, null_to_zero
from riskloom.settings import (
    ARCHIVED,
    LOGISTIC_REGRESSION,
    PRODUCTION,
    RANDOM_FOREST,
    UNSTAGED,
)


def compare_runs(run_log: DataFrame) -> DataFrame:
    """Summarise each run from the latest value per key. The forest is selected only if its AUC is strictly higher."""

    def get_latest_value(key: str) -> Column:
        sort_key = when(col("entry_key") == key, struct("logged_at", "entry_id"))
        return max_by(number("entry_value"), sort_key)

    logistic_auc = get_latest_value("lr_roc_auc")
    forest_auc = get_latest_value("rf_roc_auc")
    is_forest_better = forest_auc > logistic_auc
    return run_log.groupBy("run_id").agg(
        F.max("logged_at").alias("last_logged_at"),
        get_latest_value("raw_data_rows").alias("raw_data_rows"),
        get_latest_value("n_customers").alias("n_customers"),
        try_divide(
            get_latest_value("class_1_count"), get_latest_value("class_0_count")
        ).alias("class_imbalance_ratio"),
        logistic_auc.alias("lr_roc_auc"),
        forest_auc.alias("rf_roc_auc"),
        when(is_forest_better, RANDOM_FOREST)
        .when(~is_forest_better, LOGISTIC_REGRESSION)
        .alias("best_model"),
        when(is_forest_better, forest_auc)
        .when(~is_forest_better, logistic_auc)
        .alias("best_roc_auc"),
    )


def get_unregistered_winners(run_log: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the best model of each finished run with no registered version, as candidates for ``promote``."""
    return (
        compare_runs(run_log)
        .filter(col("best_model").isNotNull())
        .join(versions, "run_id", "left_anti")
        .select(
            col("best_model").alias("model_name"),
            "run_id",
            col("last_logged_at").alias("finished_at"),
            col("best_roc_auc").alias("auc_score"),
        )
    )


def to_candidates(saved_models: DataFrame, auc: float | None = None) -> DataFrame:
    """Convert newly saved models to candidates for ``promote``."""
    return saved_models.withColumns(
        {"finished_at": localtimestamp(), "auc_score": lit(auc).cast("double")}
    )


def new_model_id() -> Column:
    """Derive a candidate's id from its model name and run id, so it is known before the registry is updated."""
    return shiftrightunsigned(xxhash64("model_name", "run_id"), 1)


def build_tree_rows(saved_models: DataFrame) -> DataFrame:
    """Explode the trees of saved models into rows for the registry's tree table."""
    trees = saved_models.select(
        new_model_id().alias("model_id"), posexplode("trees").alias("tree_no", "nodes")
    )
    return trees.select(
        (shiftright("model_id", 1) + col("tree_no")).alias("tree_id"),
        "model_id",
        "nodes",
    )


def promote(versions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the registry with candidates added as the next versions of each model, in completion order.

    The latest candidate per model name moves to Production, and every version it supersedes to Archived.
    """
    is_new = col("is_new")
    model_window = Window.partitionBy("model_name")
    candidate_rank = count_if(is_new).over(
        model_window.orderBy("finished_at", "run_id")
    )
    candidate_count = count_if(is_new).over(model_window)
    next_version = (
        null_to_zero(F.max("model_version").over(model_window)) + candidate_rank
    ).cast("int")
    stage = (
        when(is_new & (candidate_rank == candidate_count), PRODUCTION)
        .when(is_new | ((col("stage") == PRODUCTION) & (candidate_count > 0)), ARCHIVED)
        .otherwise(col("stage"))
    )
    new_versions = candidates.withColumns(
        {
            "is_new": lit(True),
            "model_id": new_model_id(),
            "auc_score": bround("auc_score", 4),
        }
    )
    return (
        versions.withColumn("is_new", lit(False))
        .unionByName(new_versions, allowMissingColumns=True)
        .withColumns(
            {
                "model_version": when(is_new, next_version).otherwise(
                    col("model_version")
                ),
                "stage": stage,
                "terms": coalesce("terms", array()),
            }
        )
        .select(*schemas.MODEL_VERSIONS.names)
    )


def resolve_serving_versions(versions: DataFrame) -> DataFrame:
    """Resolve the version to serve per model name: highest in Production, else highest unstaged, else local."""
    source = when(col("stage") == PRODUCTION, "production").when(
        col("stage") == UNSTAGED, "unstaged"
    )
    priority = when(
        source.isNotNull(), struct(col("stage") == PRODUCTION, "model_version")
    )
    return versions.groupBy("model_name").agg(
        coalesce(max_by(source, priority), lit("local")).alias("chosen_from"),
        max_by("model_version", priority).alias("model_version"),
        max_by("model_id", priority).alias("model_id"),
    )


def compute_forest_importances(forests: DataFrame, trees: DataFrame) -> DataFrame:
    """Rank the features of each forest version by mean decrease in impurity, normalised per tree.

    For a binary label, a split reduces the weighted Gini impurity in proportion to the squared difference between
    its child node means. This form cannot go negative through rounding and also holds for regression trees.
    """

    def get_node_mean(node: Column) -> Column:
        return coalesce(node["mean"], node["positives"] / node["samples"])

    def compute_split_gain(node: Column) -> Column:
        left = get("nodes", node["left_child"])
        right = get("nodes", node["right_child"])
        decrease = (
            F.pow(get_node_mean(left) - get_node_mean(right), 2)
            * left["samples"]
            * right["samples"]
            / node["samples"]
        )
        return struct(node["feature"].alias("feature"), decrease.alias("decrease"))

    gain_shares_df = (
        trees.join(forests, "model_id", "left_semi")
        .select("model_id", "tree_id", inline(transform("nodes", compute_split_gain)))
        .filter(col("decrease") > 0)
        .withColumn(
            "share",
            col("decrease") / F.sum("decrease").over(Window.partitionBy("tree_id")),
        )
        .groupBy("model_id", "feature")
        .agg(F.sum("share").alias("share"))
    )
    feature_names = transform(
        "terms", lambda term: concat_ws("=", term["feature"], term["category"])
    )
    version_window = Window.partitionBy("model_id")
    return (
        forests.select(
            "model_id",
            "model_version",
            explode(array_distinct(feature_names)).alias("feature"),
        )
        .join(gain_shares_df, ["model_id", "feature"], "left")
        .withColumn(
            "importance",
            null_to_zero(col("share") / F.sum("share").over(version_window)),
        )
        .withColumn(
            "rank_no",
            row_number().over(version_window.orderBy(desc("importance"), "feature")),
        )
        .select("model_version", "feature", "importance", "rank_no")
    )


def compute_saved_forest_importances(saved_models: DataFrame) -> DataFrame:
    """Run ``compute_forest_importances`` on a saved forest, whether or not it is registered."""
    forests = saved_models.withColumns(
        {"model_id": new_model_id(), "model_version": lit(None)}
    )
    return compute_forest_importances(forests, build_tree_rows(saved_models)).drop(
        "model_version"
    )
