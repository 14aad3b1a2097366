"""Streaming jobs that monitor the scoring service and join its predictions to outcome feedback."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, to_date

from riskloom import schemas
from riskloom.operators import monitoring
from riskloom.operators.keyed import join_skew_safe
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources import files
from riskloom.sources.tables import Table
from riskloom.streaming.streams import (
    TriggerConfig,
    deduplicate_stream,
    read_stream,
    run,
)

_API_CALL_COLUMNS = (
    "prediction_id",
    "served_at",
    "status_code",
    "latency_ms",
    "risk_probability",
)
_PREDICTION_COLUMNS = (
    "prediction_id",
    "served_at",
    *monitoring.SERVED_MODEL,
    "risk_probability",
)
_FEEDBACK_COLUMNS = ("prediction_id", "reported_at", "feedback_id", "outcome")
_MATCHED_FEEDBACK_COLUMNS = (
    "feedback_id",
    "prediction_id",
    *monitoring.SERVED_MODEL,
    "risk_probability",
    "outcome",
    "is_correct",
)


def stream_service_metrics(
    spark: SparkSession,
    predictions: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track traffic, errors, latency and high-risk predictions per one-hour sliding window in ``metrics``."""
    api_calls = read_stream(
        spark, predictions, schemas.PREDICTIONS, _API_CALL_COLUMNS, pace
    ).select(*_API_CALL_COLUMNS)
    metrics = monitoring.compute_hourly_service_metrics(
        deduplicate_stream(api_calls, "prediction_id")
    )
    table = Table(spark, f"{output}/metrics")
    run(
        metrics,
        lambda batch_df, _: table.upsert(batch_df, ["period_start"]),
        output,
        pace,
        "update",
    )
    return table.read()


def stream_feedback_matches(
    spark: SparkSession,
    predictions: str,
    feedback: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append feedback reported within 30 days of its prediction to ``matches``, regardless of arrival order.

    A stream-stream join would keep all feedback for one prediction in a single state partition. Instead, both
    sides are stored in ``_arrivals``, partitioned by day, and matched with skew-safe batch joins. Each
    micro-batch reads only the partitions in its join window, so its cost doesn't grow with the stream's age.
    """
    predictions_df = monitoring.filter_successful_calls(
        read_stream(spark, predictions, schemas.PREDICTIONS, _PREDICTION_COLUMNS, pace)
    )
    feedback_df = monitoring.filter_valid_feedback(
        read_stream(spark, feedback, schemas.FEEDBACK, _FEEDBACK_COLUMNS, pace)
    )
    events = predictions_df.select(*_PREDICTION_COLUMNS).unionByName(
        feedback_df.select(*_FEEDBACK_COLUMNS), allowMissingColumns=True
    )
    arrival_id = coalesce(
        concat(lit("r"), "feedback_id"), concat(lit("p"), "prediction_id")
    )
    unique_events = deduplicate_stream(
        events.withColumn("arrival_id", arrival_id), "arrival_id"
    ).drop("arrival_id")
    arrivals_path = f"{output}/_arrivals"
    matches_table = Table(spark, f"{output}/matches")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        matched_df = _matches(new_df, new_df)
        if day_paths := _get_days_in_join_window(arrivals_path, new_df):
            history_df = (
                new_df.sparkSession.read.schema(new_df.schema)
                .parquet(*day_paths)
                .filter(col("batch_id") < batch_id)
            )
            related_df = join_skew_safe(
                history_df,
                new_df.select("prediction_id").distinct(),
                ["prediction_id"],
                "left_semi",
            )
            # Deduplicate, because a retried micro-batch may have appended its events more than once.
            candidates_df = checkpoint(related_df.distinct())
            matched_df = matched_df.union(_matches(new_df, candidates_df)).union(
                _matches(candidates_df, new_df)
            )
        partitioned_df = new_df.withColumn(
            "day", to_date(coalesce("served_at", "reported_at"))
        ).hint("rebalance", "day")
        run_concurrently(
            spark,
            lambda: matches_table.append(matched_df, batch_id),
            lambda: partitioned_df.write.parquet(
                arrivals_path, mode="append", partitionBy="day"
            ),
        )

    run(unique_events, write_batch, output, pace)
    return matches_table.read()


def _matches(prediction_source: DataFrame, feedback_source: DataFrame) -> DataFrame:
    predictions_df = prediction_source.filter(isnull("feedback_id")).select(
        *_PREDICTION_COLUMNS
    )
    feedback_df = feedback_source.filter(isnotnull("feedback_id")).select(
        *_FEEDBACK_COLUMNS
    )
    return monitoring.join_feedback_within_horizon(predictions_df, feedback_df).select(
        *_MATCHED_FEEDBACK_COLUMNS
    )


def _get_days_in_join_window(arrivals_path: str, new_df: DataFrame) -> list[str]:
    """Return the paths of day partitions within the feedback horizon after a new prediction or before new feedback."""
    if not (
        stored_partitions := files.names(new_df.sparkSession, arrivals_path, "day=*")
    ):
        return []
    window_start = coalesce(
        "served_at", col("reported_at") - monitoring.FEEDBACK_HORIZON
    )
    start_dates = new_df.select(to_date(window_start)).dropna().distinct().collect()
    day_offsets = range(monitoring.FEEDBACK_HORIZON.days + 1)
    window_partitions = {
        f"day={start_date + timedelta(offset)}"
        for (start_date,) in start_dates
        for offset in day_offsets
    }
    return [
        f"{arrivals_path}/{partition}"
        for partition in stored_partitions
        if partition in window_partitions
    ]
