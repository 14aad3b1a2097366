"""Jobs that ingest CSV exports, merge them into the ledger and update the customer summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from riskloom import schemas
from riskloom.operators import customers, screening
from riskloom.operators import exports as export_lines
from riskloom.runtime import checkpoint, run_concurrently
from riskloom.sources.readers import read_export_lines, read_transactions
from riskloom.sources.tables import Table

_SUMMARY_INPUTS = ("transaction_id", *schemas.SUMMARY_INPUTS)


def ingest_exports(spark: SparkSession, exports: str, output: str) -> DataFrame:
    """Load CSV exports into a typed transaction table, quarantining invalid lines.

    Previously ingested files are skipped. Every file has a header or rejected line recorded in the table, so
    those files can be identified without scanning the transactions.
    """
    table, ingested_df = Table(spark, output), None
    if table.exists():
        file_markers_df = table.with_status(screening.SKIPPED).union(
            table.with_status(screening.REJECTED)
        )
        ingested_df = checkpoint(file_markers_df.select("file_name").distinct())
    return table.append(
        export_lines.validate_export_lines(
            read_export_lines(spark, exports, skip=ingested_df)
        )
    ).read()


def merge_exports(
    spark: SparkSession, transactions: str, exports: str, output: str
) -> DataFrame:
    """Upsert CSV exports into the stored ledger, applying corrections and deduplicating resent rows.

    Writes ``ledger`` and ``quarantine``. The ledger is initialised from ``transactions``, bucketed by id;
    subsequent merges shuffle and write only changed rows. Returns the ledger with this merge's
    ``change_type`` on every row.
    """
    ledger = Table(spark, f"{output}/ledger")

    def load_ledger() -> DataFrame:
        if not ledger.exists():
            initial_df = read_transactions(
                spark, transactions, export_lines.REQUIRED_COLUMNS
            ).to(schemas.TRANSACTIONS)
            ledger.replace(
                export_lines.to_ledger(initial_df), bucket_by="transaction_id"
            )
        return ledger.read()

    lines_df = read_export_lines(spark, exports)
    existing_df, incoming_df = run_concurrently(
        spark, load_ledger, lambda: ingest_batch(lines_df, output)
    )
    changes_df = checkpoint(
        export_lines.detect_ledger_changes(existing_df, incoming_df)
    )
    ledger.upsert(changes_df.select(*existing_df.columns), ["transaction_id"])
    return export_lines.apply_changes(existing_df, changes_df)


def update_aggregates(
    spark: SparkSession, transactions: str, exports: str, output: str
) -> DataFrame:
    """Incrementally update the customer summary from CSV exports, rewriting only affected customers.

    Writes ``summary``, ``quarantine`` and ``entries`` (the ledger columns needed to compute the summary).
    The first run initialises the entries and summary from ``transactions``. The summary is upserted first, so
    if a run fails between the two writes, a retry detects the same changes. Returns the summary with
    ``added_transactions``.
    """
    entries = Table(spark, f"{output}/entries")
    summary = Table(spark, f"{output}/summary")

    def load_entries() -> DataFrame:
        if not entries.exists():
            initial_df = read_transactions(spark, transactions, _SUMMARY_INPUTS).select(
                *_SUMMARY_INPUTS
            )
            entries.replace(
                export_lines.to_ledger(initial_df), bucket_by="transaction_id"
            )
        if not summary.exists():
            summary.replace(customers.customer_aggregates(entries.read()))
        return entries.read()

    lines_df = read_export_lines(spark, exports)
    existing_df, incoming_df = run_concurrently(
        spark, load_entries, lambda: ingest_batch(lines_df, output)
    )
    changes_df = checkpoint(
        export_lines.detect_ledger_changes(existing_df, incoming_df)
    )
    affected_df = checkpoint(customers.get_affected_customers(changes_df))
    summary.upsert(
        customers.reaggregate(existing_df, changes_df, affected_df),
        ["customer_id"],
        drop=isnull("total_transactions"),
    )
    entries.upsert(changes_df.select(*existing_df.columns), ["transaction_id"])
    return (
        summary.read()
        .join(affected_df, "customer_id", "left")
        .fillna({"added_transactions": 0})
    )


def ingest_batch(lines_df: DataFrame, output: str) -> DataFrame:
    """Quarantine a batch's invalid lines and return the latest valid version of each transaction."""
    spark = lines_df.sparkSession
    validated_df = checkpoint(export_lines.validate_export_lines(lines_df))
    quarantine = Table(spark, f"{output}/quarantine")
    latest_df, _ = run_concurrently(
        spark,
        lambda: checkpoint(
            export_lines.get_latest_versions(screening.accepted(validated_df))
        ),
        lambda: quarantine.upsert(
            screening.rejected(validated_df), export_lines.LINE_KEY
        ),
    )
    return latest_df
