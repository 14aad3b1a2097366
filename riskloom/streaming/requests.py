"""Streaming jobs that process scoring and loan requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas, settings
from riskloom.operators import scoring, screening
from riskloom.operators.keyed import latest
from riskloom.operators.requests import get_dedup_columns
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.registry import Registry
from riskloom.sources.tables import Table
from riskloom.streaming.streams import (
    TriggerConfig,
    deduplicate_stream,
    read_request_stream,
    run,
)


def stream_answers(
    spark: SparkSession,
    score_requests: str,
    registry: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    model_names: Sequence[str] = (settings.RANDOM_FOREST,),
    stages: Sequence[str] = (settings.PRODUCTION,),
    local_models: str | None = None,
) -> DataFrame:
    """Deduplicate raw JSON requests, score them with the Production forest and append to ``predictions``.

    Rejected requests go to that table's quarantine in the same write. The job fails if the forest is
    unavailable, unless ``model_names``, ``stages`` or ``local_models`` provide a fallback.
    """
    requests_df = read_request_stream(
        spark, score_requests, schemas.SCORE_REQUESTS, pace
    )
    deduplicated_df = deduplicate_stream(requests_df, *get_dedup_columns(requests_df))
    model = Registry(spark, registry).load_serving(local_models, stages, model_names)
    predictions_table = Table(spark, f"{output}/predictions")
    run(
        scoring.score_request_items(deduplicated_df, model),
        predictions_table.append,
        output,
        pace,
    )
    return predictions_table.read()


def stream_loan_decisions(
    spark: SparkSession,
    loan_requests: str,
    registry: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the decision for each customer's latest request into ``decisions`` and invalid requests into ``quarantine``.

    The table keeps the latest request regardless of write order, so the stream itself is stateless.
    """
    requests_df = read_request_stream(spark, loan_requests, schemas.LOAN_REQUESTS, pace)
    models = Registry(spark, registry).load_each(
        settings.WIDE_RISK, settings.LOAN_AMOUNT
    )
    decisions_table = Table(spark, f"{output}/decisions")
    quarantine_table = Table(spark, f"{output}/quarantine")
    key_cols = ["customer_id"]
    order_cols = ["received_at", "request_id"]

    def write_batch(batch_df: DataFrame, _: int) -> None:
        decisions_df = checkpoint(batch_df)
        run_concurrently(
            spark,
            lambda: decisions_table.upsert(
                latest(screening.accepted(decisions_df), key_cols, order_cols),
                key_cols,
                order_cols,
            ),
            lambda: quarantine_table.upsert(
                screening.rejected(decisions_df).distinct(),
                get_dedup_columns(requests_df),
            ),
        )

    run(scoring.decide_loan_requests(requests_df, *models), write_batch, output, pace)
    return decisions_table.read()
