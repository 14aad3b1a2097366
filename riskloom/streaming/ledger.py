"""Streaming jobs that update transaction and customer tables as exports and transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, to_date, when

from riskloom import schemas
from riskloom.functions.values import number, null_to_zero
from riskloom.jobs.ledger import ingest_batch
from riskloom.operators import customers
from riskloom.operators.exports import LINE_KEY
from riskloom.sources.readers import (
    EXPORT_FILE_GLOB,
    detect_format,
    number_lines,
    with_file_blocks,
)
from riskloom.sources.tables import Table
from riskloom.streaming.streams import (
    TriggerConfig,
    deduplicate_stream,
    open_file_stream,
    read_stream,
    run,
)


def stream_exports(
    spark: SparkSession,
    exports: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream a directory of CSV exports and upsert the latest version of each transaction into ``transactions``.

    Invalid lines go to ``quarantine``. A late-arriving older file never overwrites data from a newer one.
    Exports may also arrive as Parquet tables of lines, each containing complete files.
    """
    is_csv = detect_format(spark, exports, default="csv") == "csv"
    if is_csv:
        reader = spark.readStream.format("text").option(
            "pathGlobFilter", EXPORT_FILE_GLOB
        )
        lines = with_file_blocks(open_file_stream(spark, exports, reader, pace))
    else:
        lines = read_stream(
            spark, exports, schemas.EXPORT_LINES, schemas.EXPORT_LINES.names, pace
        )
    table = Table(spark, f"{output}/transactions")

    def write_batch(batch_df: DataFrame, _: int) -> None:
        ingested_df = ingest_batch(
            number_lines(batch_df) if is_csv else batch_df, output
        )
        table.upsert(
            ingested_df.select(*schemas.TRANSACTIONS.names, *LINE_KEY),
            ["transaction_id"],
            LINE_KEY,
        )

    run(lines, write_batch, output, pace)
    return table.read()


def stream_rfm(
    spark: SparkSession,
    transactions: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each customer's last transaction time, count and total in ``activity``, and return the current RFM."""
    table = Table(spark, f"{output}/activity")
    totals = customers.aggregate_activity(
        read_stream(spark, transactions, schemas.TRANSACTIONS, schemas.RFM_INPUTS, pace)
    )
    run(
        totals,
        lambda batch_df, _: table.upsert(batch_df, ["customer_id"]),
        output,
        pace,
        "update",
    )
    return read_current_rfm(spark, output)


def read_current_rfm(spark: SparkSession, output: str) -> DataFrame:
    """Return the RFM metrics of a running ``stream_rfm`` as of its latest micro-batch.

    New transactions also change the recency of inactive customers. Computing recency at read time keeps it
    correct for every customer, while each micro-batch only upserts the customers it contains.
    """
    activity = Table(spark, f"{output}/activity").read()
    return customers.with_recency(
        activity, activity.select(F.max("last_seen_at")).scalar()
    )


def stream_daily_totals(
    spark: SparkSession,
    transactions: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain volume, cash flow and fraud counts per day and category in ``totals``. Late data updates past days."""
    group_cols = ["txn_date", "product_category"]
    amount = number("amount")
    required_cols = (
        "transaction_id",
        customers.TIME_COLUMN,
        "product_category",
        "amount",
        "fraud_result",
    )
    dated_df = (
        read_stream(spark, transactions, schemas.TRANSACTIONS, required_cols, pace)
        .filter(col(customers.TIME_COLUMN).isNotNull())
        .withColumn("txn_date", to_date(customers.TIME_COLUMN))
        .select("transaction_id", *group_cols, "amount", "fraud_result")
    )
    totals = (
        deduplicate_stream(dated_df, "transaction_id")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("txn_count"),
            null_to_zero(F.sum(when(amount > 0, amount))).alias("positive_total"),
            null_to_zero(F.sum(when(amount < 0, amount))).alias("negative_total"),
            count_if(col("fraud_result") == 1).alias("fraud_count"),
        )
    )
    table = Table(spark, f"{output}/totals")
    run(
        totals,
        lambda batch_df, _: table.upsert(batch_df, group_cols),
        output,
        pace,
        "update",
    )
    return table.read()
