"""Batch and streaming validation of raw scoring and loan requests."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.functions.csv_fields import finite_number
from riskloom.functions.values import number, null_to_zero
from riskloom.operators import screening
from riskloom.schemas import UNREADABLE_LINE
from riskloom.settings import AMOUNT_FEATURES, LOAN_NUMERIC_FIELDS, WIDE_FEATURES

SINGLE_ENDPOINT = "/predict/single"

# Required fields of a scoring item and their minimum allowed values.
FIELD_MINIMUMS = {"Recency": 0, "Frequency": 1, "Monetary": 0}

REQUIRED_LOAN_FIELDS = (
    "customer_id",
    *(name for name in LOAN_NUMERIC_FIELDS if name != "amount_std"),
)

_JSON_NUMBER = r"\A-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Parse fields as strings so numbers and numeric strings are treated alike; other values fail _JSON_NUMBER.
_ITEM_FIELDS = ", ".join(f"{key}: string" for key in FIELD_MINIMUMS)


def get_dedup_columns(requests: DataFrame) -> list[str]:
    """Return the deduplication key columns. Corrupt records can only be identified by their raw text."""
    return [
        name for name in ("request_id", UNREADABLE_LINE) if name in requests.columns
    ]


def _parse_json_with_sentinel(body: Column, fields_ddl: str) -> Column:
    """Parse ``body`` into an array of its JSON object and a sentinel, provided it is exactly one JSON value.

    ``from_json`` ignores trailing content after the first value. The parser only reaches the sentinel if the
    body is well formed. The sentinel is a hash of the body, so it cannot be forged within the payload.
    """
    wrapped_json = concat(
        lit("["), body, lit(',{"_seal":'), xxhash64(body).cast("string"), lit("}]")
    )
    return from_json(
        wrapped_json, f"array<struct<{fields_ddl}, _seal: string>>", _STRICT_JSON
    )


def _extract_parsed_object(parsed_col: str) -> Column:
    sentinel = xxhash64("body").cast("string")
    return when(
        (array_size(parsed_col) == 2) & (get(parsed_col, 1)["_seal"] == sentinel),
        get(parsed_col, 0),
    )


def _with_raw_items(requests: DataFrame) -> DataFrame:
    """Add ``raw_items`` with each item's fields as strings, or null if the body has an invalid structure."""
    body = col("body")
    is_single = col("endpoint") == SINGLE_ENDPOINT
    parsed = requests.withColumns(
        {
            "single": when(is_single, _parse_json_with_sentinel(body, _ITEM_FIELDS)),
            "batch": when(
                ~is_single,
                _parse_json_with_sentinel(
                    body, f"features: array<struct<{_ITEM_FIELDS}>>"
                ),
            ),
        }
    )
    single_items = array(_extract_parsed_object("single").dropFields("_seal"))
    batch_items = _extract_parsed_object("batch")["features"]
    has_valid_structure = (array_size("listed") > 0) & forall("listed", isnotnull)
    return parsed.withColumn(
        "listed", when(is_single, single_items).otherwise(batch_items)
    ).select(
        *requests.columns, when(has_valid_structure, col("listed")).alias("raw_items")
    )


def _parse_numeric_fields(raw_item: Column) -> Column:
    return struct(
        *(
            finite_number(raw_item[key], _JSON_NUMBER).alias(key.lower())
            for key in FIELD_MINIMUMS
        )
    )


def _is_valid(item: Column) -> Column:
    return reduce(
        operator.and_,
        (item[key.lower()] >= minimum for key, minimum in FIELD_MINIMUMS.items()),
    )


def _build_violations(raw_items: Column, items: Column) -> Column:
    """Build the array of (item_no, field_name, reason) violations for a rejected request."""

    def build_violation(item_no: Column, field_name: str, reason: Column) -> Column:
        return struct(
            item_no.alias("item_no"),
            lit(field_name).alias("field_name"),
            reason.alias("reason"),
        )

    def check_field(item: Column, item_no: Column, key: str) -> Column:
        value = item[key.lower()]
        null_reason = when(raw_items[item_no][key].isNull(), "missing").otherwise(
            "not_number"
        )
        return build_violation(
            item_no,
            key,
            when(value.isNull(), null_reason).when(
                value < FIELD_MINIMUMS[key], "too_small"
            ),
        )

    checks = transform(
        items,
        lambda item, item_no: array(
            *(check_field(item, item_no, key) for key in FIELD_MINIMUMS)
        ),
    )
    failed_checks = F.filter(
        flatten(checks), lambda result: result["reason"].isNotNull()
    )
    return coalesce(
        failed_checks, array(build_violation(lit(-1), "body", lit("bad_body")))
    )


def validate_score_payloads(requests: DataFrame) -> DataFrame:
    """Validate raw JSON scoring requests, rejecting the whole request if any item is invalid.

    Accepted requests have parsed ``items`` with recency, frequency and monetary values. Rejected requests keep
    their body and list ``violations`` by item and field: bad_body, missing, not_number or too_small.
    """
    raw_items = col("raw_items")
    items = col("items")
    is_rejected = col("is_rejected")
    rejection_details = struct(
        *requests.columns, _build_violations(raw_items, items).alias("violations")
    )
    return (
        _with_raw_items(requests)
        .withColumn("items", transform(raw_items, _parse_numeric_fields))
        .withColumn("is_rejected", ~forall(items, _is_valid).eqNullSafe(True))
        .select(
            "request_id",
            "received_at",
            when(~is_rejected, items).alias("items"),
            *screening.build_validation_columns(is_rejected, rejection_details),
        )
    )


def explode_request_items(validated_requests: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per item, numbered from 0. Rejected requests keep a single row."""
    items = validated_requests.select(
        "*", posexplode_outer("items").alias("item_no", "item")
    )
    return items.select(
        "request_id",
        "item_no",
        "received_at",
        "item.*",
        screening.STATUS,
        screening.REJECTION,
    )


def violations(rejected_requests: DataFrame) -> DataFrame:
    """Explode rejected scoring requests into one row per violation."""
    return rejected_requests.select("request_id", inline("violations"))


def validate_loan_requests(requests: DataFrame) -> DataFrame:
    """Check each loan request for ``missing_fields`` and populate all 26 model features.

    NaN counts as missing. ``amount_std`` is optional, and features absent from the request schema default to 0.
    """
    request_fields = {
        "customer_id": col("customer_id"),
        **{name: number(name) for name in LOAN_NUMERIC_FIELDS},
    }
    missing_fields = array_compact(
        array(
            *(
                when(request_fields[name].isNull(), name)
                for name in REQUIRED_LOAN_FIELDS
            )
        )
    )
    zero = lit(0.0)
    return requests.withColumn("missing_fields", missing_fields).select(
        "request_id",
        "received_at",
        "customer_id",
        "missing_fields",
        *(
            (
                null_to_zero(request_fields[name]) if name in request_fields else zero
            ).alias(name)
            for name in WIDE_FEATURES
        ),
        *screening.build_validation_columns(
            array_size("missing_fields") > 0,
            struct(*requests.columns, "missing_fields"),
        ),
    )


def build_loan_model_inputs(validated_requests: DataFrame) -> DataFrame:
    """Build the risk and amount model feature arrays for each loan request; both are null if it was rejected."""
    is_accepted = col(screening.STATUS) == screening.ACCEPTED
    return validated_requests.select(
        "request_id",
        "missing_fields",
        when(is_accepted, array(*WIDE_FEATURES)).alias("risk_features"),
        when(is_accepted, array(*AMOUNT_FEATURES)).alias("amount_features"),
    )
