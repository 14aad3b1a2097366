"""ROC curves and AUC for any number of scored groups.

Rows are first counted per distinct score, and the running totals over the scores are distributed across
tasks, which avoids a single-task sort when one model has most of the traffic. Labels are 0 or 1;
unlabelled rows are excluded from all counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.operators.distribution import SERIES_COLUMN, stack
from riskloom.operators.keyed import join_group_attributes
from riskloom.operators.ordered import OrderedGroups
from riskloom.operators.sketches import estimate_quantiles

SKETCH_POINTS = 500


def _group_by_threshold(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> OrderedGroups:
    threshold = when(isnotnull(label_col), col(score_col)).alias("threshold")
    counts = df.groupBy(*keys, threshold).agg(*_build_class_counts(label_col))
    return OrderedGroups.of(counts, keys, "threshold", descending=True)


def _build_class_counts(label_col: str) -> list[Column]:
    return [
        count_if(col(label_col) == 1).alias("positives"),
        count_if(col(label_col) == 0).alias("negatives"),
    ]


def _aggregate_auc(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    u_statistic = F.sum(expr("negatives * (positives_before + positives / 2)"))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return cumulative_counts.groupBy(*keys).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(u_statistic, positives.cast("double") * negatives).alias("roc_auc"),
    )


def _build_roc_points(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the FPR and TPR at each retained threshold, numbered from 1, with the origin as point 0."""
    retained_indices = when(col("kept_before") == 0, lit([0, 1])).otherwise(
        array(col("kept_before") + 1)
    )
    point_indices = when(col("kept") == 1, retained_indices).when(
        col("kept_total") == 0, lit([0])
    )
    is_past_origin = col("point_no") > 0

    def compute_rate(name: str) -> Column:
        running_count = when(
            is_past_origin, col(f"{name}_before") + col(name)
        ).otherwise(0)
        return try_divide(running_count, f"{name}_total")

    return cumulative_counts.withColumn("point_no", explode(point_indices)).select(
        *keys,
        "point_no",
        when(is_past_origin, col("threshold")).alias("threshold"),
        compute_rate("negatives").alias("fpr"),
        compute_rate("positives").alias("tpr"),
    )


def roc_auc(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute class counts and exact AUC per group. Ties count as half; AUC is null if either class is absent."""
    return _aggregate_auc(
        _group_by_threshold(df, keys, score_col, label_col).running_totals(
            "positives", "negatives"
        ),
        keys,
    )


def compute_auc_by_score(
    df: DataFrame, scores: Mapping[str, Column], label_col: str
) -> dict[str, float | None]:
    """Compute ``roc_auc`` for each named score over the same rows."""
    auc_by_score = dict(
        roc_auc(stack(df, scores, label_col), [SERIES_COLUMN], "value", label_col)
        .select(SERIES_COLUMN, "roc_auc")
        .collect()
    )
    return {name: auc_by_score.get(name) for name in scores}


def compute_roc_curve(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute each group's full ROC curve (point_no, threshold, fpr, tpr) and its roc_auc.

    AUC is derived from the Mann-Whitney U statistic, which is equivalent to the trapezoidal rule on these points.
    """
    ordered = _group_by_threshold(df, keys, score_col, label_col).with_columns(
        {"kept": isnotnull("threshold").cast("int")}
    )
    cumulative_counts = ordered.running_totals("positives", "negatives", "kept")
    return join_group_attributes(
        _build_roc_points(cumulative_counts, keys),
        _aggregate_auc(cumulative_counts, keys).select(*keys, "roc_auc"),
        keys,
    )


def compute_simplified_roc_curve(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ROC curves for groups with both classes, dropping intermediate points between identical steps."""
    step = struct("positives", "negatives")
    ordered = _group_by_threshold(
        df.filter(isnotnull(label_col)), keys, score_col, label_col
    ).with_neighbours("step", step)
    is_corner = col("step_previous").isNull() | ~step.eqNullSafe(col("step_next"))
    cumulative_counts = ordered.with_columns(
        {"kept": is_corner.cast("int")}
    ).running_totals("positives", "negatives", "kept")
    return _build_roc_points(
        cumulative_counts.filter("positives_total > 0 AND negatives_total > 0"), keys
    )


def approx_roc_auc(
    df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute exact class counts and an auc_estimate within 0.003 of the exact AUC for each group.

    Each class's score distribution is approximated by ``SKETCH_POINTS`` evenly spaced quantiles. The CDF
    error is at most half the quantile spacing plus the sketch's rank error, however the scores are
    distributed; equal-width bins would give no such bound.
    """
    probabilities = [(index + 0.5) / SKETCH_POINTS for index in range(SKETCH_POINTS)]
    labels = {"positives": 1, "negatives": 0}
    class_scores = {
        name: when(col(label_col) == value, col(score_col))
        for name, value in labels.items()
    }
    quantiles = estimate_quantiles(df, class_scores, probabilities, keys).withColumn(
        "score", explode_outer("quantiles")
    )
    is_positive = col(SERIES_COLUMN) == "positives"
    score_window = Window.partitionBy(*keys).orderBy(desc("score"))
    ties_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    positives_above = (
        count_if(is_positive).over(score_window)
        - count_if(is_positive).over(ties_window) / 2
    )
    return (
        quantiles.withColumn("pairs_won", when(~is_positive, positives_above))
        .groupBy(*keys)
        .agg(
            *(
                F.max(when(col(SERIES_COLUMN) == name, col("n"))).alias(name)
                for name in class_scores
            ),
            when(F.min("n") > 0, F.sum("pairs_won") / SKETCH_POINTS**2).alias(
                "auc_estimate"
            ),
        )
    )
