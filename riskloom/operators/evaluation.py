"""Evaluation of models and proxy labels against observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, try_divide

from riskloom.functions import risk
from riskloom.models.model import Model
from riskloom.operators import roc
from riskloom.operators.distribution import SERIES_COLUMN, stack
from riskloom.runtime import checkpoint


def backtest(snapshots: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute ROC-AUC and the counts of ``idle`` and predicted high-risk customers per month and model."""
    keys = ["snapshot_month", "model_name"]
    is_idle = col("idle") == 1
    is_high_risk = risk.is_high_risk(col("value"))
    long_df = stack(
        snapshots,
        {model.name: model.probability() for model in models},
        "snapshot_month",
        "idle",
    )
    scored = checkpoint(long_df.withColumnRenamed(SERIES_COLUMN, "model_name"))
    counts = scored.groupBy(*keys).agg(
        count("*").alias("customers"),
        count_if(is_idle).alias("idle_customers"),
        count_if(is_high_risk).alias("high_risk"),
        count_if(is_high_risk & is_idle).alias("high_risk_idle"),
    )
    auc_scores = roc.roc_auc(
        scored.withColumn("score", risk.to_parts_per_million(col("value"))),
        keys,
        "score",
        "idle",
    )
    return counts.join(auc_scores.select(*keys, "roc_auc"), keys)


def summarise_segment_outcomes(
    labelled_customers: DataFrame, settled_predictions: DataFrame
) -> DataFrame:
    """Compute bad rate, lift and share of bad outcomes per cluster, from each customer's latest settled prediction."""
    latest_outcome = max_by("outcome", struct("served_at", "prediction_id")).alias(
        "outcome"
    )
    cluster_counts = checkpoint(
        labelled_customers.join(
            settled_predictions.groupBy("customer_id").agg(latest_outcome),
            "customer_id",
            "left",
        )
        .groupBy("cluster", "risk_label")
        .agg(
            count("*").alias("customers"),
            count("outcome").alias("with_outcome"),
            count_if(col("outcome") == 1).alias("went_bad"),
        )
    )
    outcome_count, bad_count = cluster_counts.agg(
        F.sum("with_outcome"), F.sum("went_bad")
    ).first()
    bad_rate = try_divide("went_bad", "with_outcome")
    total_bad = lit(bad_count).cast("double")
    lift = try_divide(bad_rate, try_divide(total_bad, lit(outcome_count)))
    return cluster_counts.withColumns(
        {
            "bad_rate": bad_rate,
            "lift": lift,
            "bad_share": try_divide("went_bad", total_bad),
        }
    )
