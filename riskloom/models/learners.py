"""Distributed training. Every learner produces a ``Model``, the format used for saving and serving."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from riskloom import settings
from riskloom.models.model import Model, Term, get_feature_names
from riskloom.models.trees import Tree, to_matrix
from riskloom.runtime import checkpoint, create_work_dir

SPLIT_CANDIDATES = 32
# Partial sums arrive in any order; rounding the weights keeps floating-point noise out of the saved model.
WEIGHT_DECIMALS = 10
# Newton's method needs time and memory quadratic in the number of terms, so wider logistic models are rejected.
MAX_LOGISTIC_TERMS = 4096
# Newton's method converges quadratically, so after a step this small the rounded weights are final.
_SETTLED_STEP = 1e-6
# Executor cache budget shared by all forests that are fitted concurrently.
FOREST_CACHE_BYTES_PER_CORE = 512 << 20
# During training, MLlib caches each row's bootstrap count and three levels of node ids for every tree.
_CACHED_BYTES_PER_ROW_AND_TREE = 18


def _build_feature_vector(terms: tuple[Term, ...], label: str) -> Column:
    if not terms:
        raise ValueError(f"There are no feature values to learn {label} from")
    return Model(settings.PREPARATION, terms).vector()


def fit_logistic(
    train: DataFrame,
    terms: tuple[Term, ...],
    label: str,
    name: str,
    balanced: bool = False,
) -> Model:
    """Fit an L2-regularised logistic regression.

    The objective is the summed log loss plus half the squared weights; the intercept is not penalised.
    Duplicate rows are aggregated into one weighted row, which speeds up every solver pass. With
    ``balanced``, the majority class is downweighted to match the total weight of the minority class.
    """
    if len(terms) > MAX_LOGISTIC_TERMS:
        raise ValueError(
            f"A logistic regression takes at most {MAX_LOGISTIC_TERMS:,} terms, not {len(terms):,}"
        )
    counts_df = checkpoint(
        train.groupBy(*get_feature_names(terms), label).agg(count("*").alias("_rows"))
    )
    class_counts = dict(counts_df.groupBy(label).agg(F.sum("_rows")).collect())
    if set(class_counts) != {0, 1}:
        raise ValueError(
            f"A logistic regression needs rows of both {label} 0 and 1, not {sorted(class_counts)}"
        )
    weight = col("_rows").cast("double")
    if balanced:
        weight *= min(class_counts.values()) / when(
            col(label) == 1, class_counts[1]
        ).otherwise(class_counts[0])
    points_df = counts_df.select(
        _build_feature_vector(terms, label), label, weight
    ).toDF("x", "y", "weight")
    coefficients = _minimise_log_loss(points_df, len(terms) + 1)
    intercept, *weights = np.round(coefficients, WEIGHT_DECIMALS).tolist()
    return Model(
        name,
        tuple(replace(term, weight=weight) for term, weight in zip(terms, weights)),
        intercept,
    )


def _minimise_log_loss(points_df: DataFrame, size: int) -> np.ndarray:
    """Minimise the loss with Newton's method, halving any step that increases it.

    This converges in about a dozen passes. MLlib's solver takes hundreds and is several digits less precise.
    """
    coefficients = np.zeros(size)
    best_loss = np.inf
    step = np.zeros(size)
    for _ in range(settings.LOGISTIC_MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            points_df, coefficients - step
        )
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        coefficients = coefficients - step
        best_loss = loss
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _SETTLED_STEP:
            break
    return coefficients - step


def _compute_loss_and_derivatives(
    points_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the penalised loss, its gradient and its Hessian in a single pass."""
    size = len(coefficients)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + size + size * size)
        for batch in batches:
            x = np.insert(to_matrix(batch["x"]), 0, 1.0, axis=1)
            y = batch["y"].to_numpy()
            weight = batch["weight"].to_numpy()
            log_odds = x @ coefficients
            p = (1 + np.tanh(log_odds / 2)) / 2
            loss = weight @ np.logaddexp(0, (1 - 2 * y) * log_odds)
            sums += np.concatenate(
                [
                    [loss],
                    (weight * (p - y)) @ x,
                    ((x.T * (weight * p * (1 - p))) @ x).ravel(),
                ]
            )
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    totals = (
        points_df.mapInArrow(compute_partial_sums, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    sums = np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), 1 + size + size * size
    )
    [loss], gradient, hessian = np.split(sums, [1, 1 + size])
    penalty = np.diag([0.0] + [1.0] * (size - 1))
    l2_gradient = penalty @ coefficients
    return (
        loss + l2_gradient @ coefficients / 2,
        gradient + l2_gradient,
        hessian.reshape(size, size) + penalty,
    )


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. ``leaf_size`` is the minimum number of training rows per leaf."""

    trees: int = settings.FOREST_TREES
    depth: int = settings.FOREST_DEPTH
    leaf_size: int = 1
    features_per_split: str = "sqrt"
    seed: int = settings.SEED


def fit_forest(
    customers: DataFrame,
    terms: tuple[Term, ...],
    label: str,
    name: str,
    shape: ForestSettings = ForestSettings(),
) -> tuple[Model, dict[str, float]]:
    """Fit a random forest regressor and return it with each term's impurity-based feature importance.

    On a 0/1 label, variance ranks splits exactly as Gini impurity does and the mean is the probability.
    MLlib's classifier would merge sibling leaves of the same class and lose their probabilities.

    MLlib draws bootstrap samples per partition. Partitioning and sorting by customer id, with a partition
    count that depends only on the row count, makes the forest reproducible across clusters and file layouts.
    """
    features = array_to_vector(_build_feature_vector(terms, label))
    n_rows = customers.count()
    partitioned_df = checkpoint(
        customers.select("customer_id", *get_feature_names(terms), label)
        .repartition(_choose_partition_count(n_rows), "customer_id")
        .sortWithinPartitions("customer_id")
    )
    forest = RandomForestRegressor(
        numTrees=shape.trees,
        maxDepth=shape.depth,
        maxBins=SPLIT_CANDIDATES,
        featureSubsetStrategy=shape.features_per_split,
        minInstancesPerNode=shape.leaf_size,
        cacheNodeIds=True,
        # By default node ids are checkpointed after the tenth level, even if no later level reads them.
        checkpointInterval=-1,
        seed=shape.seed,
    ).fit(
        partitioned_df.select(features, col(label).cast("double")).toDF(
            "features", "label"
        )
    )
    importances = dict(
        zip(
            (term.label for term in terms), forest.featureImportances.toArray().tolist()
        )
    )
    return (
        Model(name, terms, trees=_extract_trees(customers.sparkSession, forest)),
        importances,
    )


def max_concurrent_forests(customers: DataFrame, shape: ForestSettings) -> int:
    """Return how many forests can be fitted concurrently on ``customers`` without spilling cached data to disk."""
    available_bytes = (
        customers.sparkSession.sparkContext.defaultParallelism
        * FOREST_CACHE_BYTES_PER_CORE
    )
    bytes_per_forest = customers.count() * shape.trees * _CACHED_BYTES_PER_ROW_AND_TREE
    return max(1, available_bytes // max(1, bytes_per_forest))


def _choose_partition_count(rows: int) -> int:
    """Scale partitions with the square root of the row count, since each sends statistics for every tree node."""
    return 1 << math.isqrt(rows // 1500).bit_length()


def _extract_trees(
    spark: SparkSession, forest: RandomForestRegressionModel
) -> tuple[Tree, ...]:
    """Save the forest and read its trees back, since MLlib exposes nodes only in the saved model.

    The number of nodes collected is bounded by the tree count and depth.
    """
    model_path = f"{create_work_dir(spark)}/forest"
    forest.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "bigint(greatest(nodeData.split.featureIndex, 0)) AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "bigint(greatest(nodeData.leftChild, nodeData.id)) AS left",
        "bigint(greatest(nodeData.rightChild, nodeData.id)) AS right",
        "bigint(nodeData.impurityStats[0]) AS samples",
        "nodeData.prediction AS value",
    )
    table = nodes_df.toArrow().sort_by([("tree", "ascending"), ("id", "ascending")])
    root_indices = np.flatnonzero(table["id"].to_numpy() == 0)
    fields = [
        np.split(column.to_numpy(), root_indices[1:]) for column in table.columns[2:]
    ]
    return tuple(Tree(*arrays) for arrays in zip(*fields))
