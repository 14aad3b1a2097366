"""Parse raw CSV export lines into typed transactions and upsert them into an existing ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    array_size,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from riskloom import schemas
from riskloom.functions import csv_fields
from riskloom.functions.values import array_literal, nan_to_null
from riskloom.operators import screening
from riskloom.operators.keyed import broadcast_if_small, fits_broadcast, latest
from riskloom.runtime import checkpoint, spread

LINE_KEY = ("file_name", "line_no")
REQUIRED_COLUMNS = ("transaction_id", "customer_id", "amount", "transaction_start_time")
REJECTION_REASONS = ("bad_header", "bad_fields", "missing_id", "bad_number", "bad_time")
LINES_PER_BLOCK = 500_000

_COLUMNS = schemas.TRANSACTIONS.names


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each (file_name, line_no, line_text) row against its file's header.

    Headers and empty lines are skipped. An invalid data line is rejected with the first matching reason in
    ``REJECTION_REASONS``, and its raw text is kept for quarantine.
    """
    split_lines = _join_header_layouts(lines).withColumn(
        "fields", csv_fields.split_line(col("line_text"))
    )
    raw_values = transform(
        "positions",
        lambda position: csv_fields.null_if_missing(get("fields", position - 1)),
    )
    parsed_lines = split_lines.withColumn("texts", raw_values).withColumns(
        {
            f.name: csv_fields.cast_field(get("texts", index), f.dataType)
            for index, f in enumerate(schemas.TRANSACTIONS)
        }
    )
    is_skipped = (col("line_no") == 1) | (col("line_text") == "")
    reason = (
        when(is_skipped, None)
        .when(col("positions").isNull(), "bad_header")
        .when(~array_size("fields").eqNullSafe(col("width")), "bad_fields")
        .when(col("transaction_id").isNull(), "missing_id")
        .when(_has_parse_error(schemas.DOUBLE, schemas.INT), "bad_number")
        .when(_has_parse_error(schemas.TIME), "bad_time")
    )
    details = struct(*LINE_KEY, "reason", "line_text")
    return parsed_lines.withColumn("reason", reason).select(
        *LINE_KEY,
        *_COLUMNS,
        *screening.build_validation_columns(
            col("reason").isNotNull(), details, is_skipped
        ),
    )


def _has_parse_error(*data_types: DataType) -> Column:
    columns = [
        (index, f.name)
        for index, f in enumerate(schemas.TRANSACTIONS)
        if f.dataType in data_types
    ]
    return expr(
        " OR ".join(
            f"(get(texts, {index}) IS NOT NULL AND {name} IS NULL)"
            for index, name in columns
        )
    )


def _parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each header's field count and column positions (0 if absent). Invalid headers get null positions."""
    header_names = col("names")
    expected_names = array_literal(
        [schemas.CSV_HEADERS[name] for name in _COLUMNS], "array<string>"
    )
    required_names = array_literal(
        [schemas.CSV_HEADERS[name] for name in REQUIRED_COLUMNS], "array<string>"
    )
    is_valid = (array_distinct(header_names) == header_names) & (
        array_size(array_except(required_names, header_names)) == 0
    )
    positions = transform(
        expected_names, lambda name: array_position(header_names, name).cast("int")
    )
    return (
        lines.filter(col("line_no") == 1)
        .withColumn("names", csv_fields.split_line(col("line_text")))
        .select(
            "file_name",
            array_size(header_names).alias("width"),
            when(is_valid, positions).alias("positions"),
        )
    )


def _join_header_layouts(lines: DataFrame) -> DataFrame:
    """Join each file's header layout to its lines: by broadcast if small, otherwise in bounded blocks to limit skew."""
    layouts = checkpoint(_parse_header_layouts(lines))
    if fits_broadcast(layouts):
        return spread(lines).join(broadcast(layouts), "file_name", "left")
    salted_lines = lines.withColumn("block", floor(col("line_no") / LINES_PER_BLOCK))
    salted_layouts = (
        salted_lines.select("file_name", "block").distinct().join(layouts, "file_name")
    )
    return salted_lines.join(salted_layouts, ["file_name", "block"], "left").drop(
        "block"
    )


def summarise_export_quality(validated_lines: DataFrame) -> DataFrame:
    """Count each file's data lines by validation outcome, along with accepted lines that duplicate an ID."""
    is_accepted = col(screening.STATUS) == screening.ACCEPTED
    outcome = (
        when(col("line_no") == 1, "header")
        .when(is_accepted, "accepted")
        .otherwise(coalesce(f"{screening.REJECTION}.reason", lit("empty_lines")))
    )
    accepted_id = when(is_accepted, col("transaction_id"))
    counts = validated_lines.groupBy(
        "file_name", outcome.alias("outcome"), accepted_id.alias("id")
    ).count()

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    return counts.groupBy("file_name").agg(
        sum_if(col("outcome") != "header", col("count")).alias("data_lines"),
        *(
            sum_if(col("outcome") == name, col("count")).alias(name)
            for name in ("empty_lines", *REJECTION_REASONS, "accepted")
        ),
        sum_if(col("outcome") == "accepted", col("count") - 1).alias("repeated_ids"),
    )


def get_latest_versions(accepted_lines: DataFrame) -> DataFrame:
    """Return the latest record for each transaction, by highest file name and then highest line number."""
    return latest(accepted_lines, ["transaction_id"], LINE_KEY)


def to_ledger(transactions: DataFrame) -> DataFrame:
    """Normalise transactions for the ledger: replace NaN with null, then deduplicate and partition by ID."""
    return transactions.select(
        [nan_to_null(field) for field in transactions.schema]
    ).dropDuplicates(["transaction_id"])


def detect_ledger_changes(ledger: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming transactions that are new or differ from the ledger, projected to the ledger's columns.

    ``change_type`` marks inserts and updates, and ``previous`` holds the replaced row. The ledger is first
    filtered to the incoming IDs with a broadcast or bucketed semi join, so a ledger bucketed by ID is scanned once
    and never shuffled. ``incoming`` must have one row per ID and should already be materialised.
    """
    record = struct(*ledger.columns)
    ids = broadcast_if_small(incoming.select("transaction_id"))
    existing = ledger.join(ids, "transaction_id", "left_semi").select(
        "transaction_id", record.alias("previous")
    )
    return (
        incoming.select(*ledger.columns)
        .join(existing, "transaction_id", "left")
        .filter(~record.eqNullSafe(col("previous")))
        .withColumn(
            "change_type",
            when(col("previous").isNull(), "inserted").otherwise("updated"),
        )
    )


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert materialised ``detect_ledger_changes`` output into the ledger, with a ``change_type`` on every row."""
    unchanged = ledger.join(
        broadcast_if_small(changes.select("transaction_id")),
        "transaction_id",
        "left_anti",
    )
    return unchanged.withColumn("change_type", lit("unchanged")).unionByName(
        changes.drop("previous")
    )
