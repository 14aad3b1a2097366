"""Monitoring metrics for the scoring service and its models: traffic, accuracy, calibration and drift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
    window,
)

from riskloom.functions import risk
from riskloom.functions.times import week_start
from riskloom.functions.values import number
from riskloom.operators.distribution import (
    SERIES_COLUMN,
    Distribution,
    numeric_series,
    append_null_row,
    quantile,
    stack,
)
from riskloom.operators.keyed import join_skew_safe

SERVED_MODEL = ("model_name", "model_version")
STATUS_OK = 200
FEEDBACK_HORIZON = timedelta(days=30)
BAND_WIDTH = 50
DRIFT_BINS = 10
MIN_BIN_SHARE = 0.0001


def filter_successful_calls(calls: DataFrame) -> DataFrame:
    """Keep the logged calls that returned a risk probability."""
    return calls.filter(number("risk_probability").isNotNull())


def filter_valid_feedback(feedback: DataFrame) -> DataFrame:
    """Keep feedback records that have a prediction ID and a valid outcome."""
    return feedback.filter(
        risk.has_valid_label("outcome") & col("prediction_id").isNotNull()
    )


def with_outcomes(calls: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return each distinct prediction with its latest reported ``outcome``, or null if there is none.

    Both sides are first deduplicated by prediction ID, using the same shuffle that the join needs.
    """
    latest_outcomes = (
        filter_valid_feedback(feedback)
        .groupBy("prediction_id")
        .agg(max_by("outcome", struct("reported_at", "feedback_id")).alias("outcome"))
    )
    return (
        filter_successful_calls(calls)
        .dropDuplicates(["prediction_id"])
        .join(latest_outcomes, "prediction_id", "left")
    )


def join_feedback_within_horizon(
    predictions: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Join predictions to feedback reported within ``FEEDBACK_HORIZON`` and add an ``is_correct`` flag.

    Both inputs should be materialised. Feedback for a hot prediction ID is spread across tasks.
    """
    served_at = col("served_at")
    return (
        join_skew_safe(feedback, predictions, ["prediction_id"])
        .filter(col("reported_at").between(served_at, served_at + FEEDBACK_HORIZON))
        .withColumn(
            "is_correct", risk.risk_label(col("risk_probability")) == col("outcome")
        )
    )


def _build_traffic_aggregates() -> list[Column]:
    return [
        count("*").alias("requests"),
        count_if(col("status_code") != STATUS_OK).alias("errors"),
    ]


def compute_daily_service_metrics(calls: DataFrame) -> DataFrame:
    """Compute requests, errors, usage share, and mean and p95 latency per day and model version."""
    keys = ("served_on", *SERVED_MODEL)
    latency_counts = (
        calls.withColumn("served_on", to_date("served_at"))
        .select(
            "prediction_id",
            *keys,
            "status_code",
            col("latency_ms").cast("double").alias("value"),
        )
        .distinct()
        .groupBy(*keys, "value")
        .agg(count("value").alias("n"), *_build_traffic_aggregates())
    )
    daily_metrics = Distribution(latency_counts, keys).aggregate(
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.max("mean").alias("mean_latency_ms"),
        quantile(0.95).alias("p95_latency_ms"),
    )
    return daily_metrics.select(
        *keys,
        "requests",
        "errors",
        (col("errors") / col("requests")).alias("error_rate"),
        (
            col("requests") / F.sum("requests").over(Window.partitionBy("served_on"))
        ).alias("usage_share"),
        "mean_latency_ms",
        "p95_latency_ms",
    )


def compute_hourly_service_metrics(distinct_calls: DataFrame) -> DataFrame:
    """Compute traffic, errors, latency and high-risk counts over one-hour windows sliding every 15 minutes.

    Supports both batch and streaming input.
    """
    window_metrics = distinct_calls.groupBy(
        window("served_at", "1 hour", "15 minutes")
    ).agg(
        *_build_traffic_aggregates(),
        avg("latency_ms").alias("mean_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
        count_if(risk.is_high_risk(number("risk_probability"))).alias("high_risk"),
    )
    return window_metrics.select(
        col("window.start").alias("period_start"), *window_metrics.columns[1:]
    )


def compute_weekly_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy per week and model version from ``with_outcomes`` output."""
    predicted_positive = risk.is_high_risk(col("risk_probability"))
    actual_positive = col("outcome") == 1
    return predictions.groupBy(
        week_start("served_at").alias("week_start"), *SERVED_MODEL
    ).agg(
        count("*").alias("predictions"),
        count_if(predicted_positive & actual_positive).alias("true_positives"),
        count_if(predicted_positive & ~actual_positive).alias("false_positives"),
        count_if(~predicted_positive & ~actual_positive).alias("true_negatives"),
        count_if(~predicted_positive & actual_positive).alias("false_negatives"),
        count_if(actual_positive.isNull()).alias("pending"),
        avg((predicted_positive == actual_positive).cast("int")).alias("accuracy"),
    )


def summarise_score_bands(predictions: DataFrame) -> DataFrame:
    """Compare predicted and observed risk per credit score band. The top band includes the maximum score."""
    score = risk.credit_score(col("risk_probability"))
    band_start = least(
        score - (score - risk.LOWEST_SCORE) % BAND_WIDTH,
        lit(risk.HIGHEST_SCORE - BAND_WIDTH),
    )
    return predictions.groupBy(band_start.alias("band_start")).agg(
        count("*").alias("predictions"),
        count_if(risk.is_high_risk(col("risk_probability"))).alias("high_risk"),
        avg(score).alias("mean_score"),
        avg("risk_probability").alias("mean_probability"),
        count("outcome").alias("with_outcome"),
        avg("outcome").alias("bad_rate"),
    )


def _compute_decile_boundaries(
    baseline: DataFrame, features: Sequence[str]
) -> dict[str, list[float]]:
    """Return up to nine distinct nearest-rank deciles (10%, 20%, ... 90%) for each feature."""
    deciles = [
        F.max(
            when(col("n_before") * DRIFT_BINS < col("n_total") * decile, col("value"))
        )
        for decile in range(1, DRIFT_BINS)
    ]
    boundaries_df = Distribution.of(baseline, numeric_series(features)).aggregate(
        array_compact(array(*deciles))
    )
    return {
        name: sorted(set(boundaries)) for name, boundaries in boundaries_df.collect()
    }


def compute_psi(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (PSI) using the baseline's decile bins."""
    boundaries_by_feature = _compute_decile_boundaries(baseline, features)

    def assign_bin(name: str) -> Column:
        value = number(name)
        boundaries = boundaries_by_feature.get(name, [])
        bin_no = sum(
            ((value > boundary).cast("int") for boundary in boundaries),
            when(value.isNotNull(), 0),
        )
        return struct(bin_no.alias("bin_no"), lit(len(boundaries) + 1).alias("bins"))

    populations = [
        append_null_row(df.select(*features)).withColumn("is_current", lit(is_current))
        for df, is_current in ((baseline, False), (current, True))
    ]
    bin_counts = (
        stack(
            populations[0].union(populations[1]),
            {name: assign_bin(name) for name in features},
            "is_current",
        )
        .groupBy(col(SERIES_COLUMN).alias("feature"), "value.bins", "value.bin_no")
        .agg(
            count(when(~col("is_current"), col("value.bin_no"))).alias("baseline"),
            count(when(col("is_current"), col("value.bin_no"))).alias("current"),
        )
    )

    def compute_bin_share(count_col: str) -> Column:
        total = F.sum(count_col).over(Window.partitionBy("feature"))
        return greatest(try_divide(count_col, total), lit(MIN_BIN_SHARE))

    has_both_populations = (F.sum("baseline") > 0) & (F.sum("current") > 0)
    return (
        bin_counts.withColumns(
            {"b": compute_bin_share("baseline"), "c": compute_bin_share("current")}
        )
        .groupBy("feature")
        .agg(
            F.sum("baseline").alias("baseline_count"),
            F.sum("current").alias("current_count"),
            F.max("bins").alias("bins"),
            when(has_both_populations, F.sum(expr("(c - b) * ln(c / b)"))).alias("psi"),
        )
    )
