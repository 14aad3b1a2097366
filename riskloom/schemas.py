"""Declared schemas of the input tables. Timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TRANSACTIONS = struct(
    transaction_id=TEXT,
    batch_id=TEXT,
    subscription_id=TEXT,
    customer_id=TEXT,
    currency_code=TEXT,
    country_code=INT,
    provider_id=TEXT,
    product_id=TEXT,
    product_category=TEXT,
    channel_id=TEXT,
    amount=DOUBLE,
    txn_value=DOUBLE,
    transaction_start_time=TIME,
    pricing_strategy=INT,
    fraud_result=INT,
)

# Transaction columns required to compute RFM, the customer summary and the 26 wide features.
RFM_INPUTS = ("customer_id", "amount", "transaction_start_time")
SUMMARY_INPUTS = ("customer_id", "amount", "txn_value")
WIDE_INPUTS = (
    *RFM_INPUTS,
    "txn_value",
    "channel_id",
    "product_category",
    "pricing_strategy",
)

# The header name of each transaction column in CSV files.
CSV_HEADERS = {
    "transaction_id": "TransactionId",
    "batch_id": "BatchId",
    "subscription_id": "SubscriptionId",
    "customer_id": "CustomerId",
    "currency_code": "CurrencyCode",
    "country_code": "CountryCode",
    "provider_id": "ProviderId",
    "product_id": "ProductId",
    "product_category": "ProductCategory",
    "channel_id": "ChannelId",
    "amount": "Amount",
    "txn_value": "Value",
    "transaction_start_time": "TransactionStartTime",
    "pricing_strategy": "PricingStrategy",
    "fraud_result": "FraudResult",
}

EXPORT_LINES = struct(file_name=TEXT, line_no=LONG, line_text=TEXT)

PROFILES = struct(
    customer_id=TEXT,
    recency=DOUBLE,
    frequency=DOUBLE,
    monetary=DOUBLE,
    transaction_hour=INT,
    transaction_day=INT,
    transaction_month=INT,
    transaction_year=INT,
    channel_id=TEXT,
    product_category=TEXT,
    pricing_strategy=TEXT,
    provider_id=TEXT,
    risk_label=INT,
    loan_amount=DOUBLE,
)

SCORE_REQUESTS = struct(request_id=LONG, received_at=TIME, endpoint=TEXT, body=TEXT)

LOAN_REQUESTS = struct(
    request_id=LONG,
    received_at=TIME,
    customer_id=TEXT,
    total_transactions=LONG,
    total_amount=DOUBLE,
    average_amount=DOUBLE,
    amount_std=DOUBLE,
    amount_min=DOUBLE,
    amount_max=DOUBLE,
    total_value=DOUBLE,
    value_mean=DOUBLE,
)

# Corrupt-record column for requests read from JSON Lines: the raw text of a line that failed to parse.
UNREADABLE_LINE = "unreadable_line"


def get_required_columns(request_schema: StructType) -> list[str]:
    """Return the required columns of a request table: all except the optional ``amount_std``."""
    return [name for name in request_schema.names if name != "amount_std"]


PREDICTIONS = struct(
    prediction_id=LONG,
    served_at=TIME,
    customer_id=TEXT,
    model_name=TEXT,
    model_version=TEXT,
    status_code=INT,
    latency_ms=INT,
    risk_probability=DOUBLE,
)

FEEDBACK = struct(feedback_id=LONG, prediction_id=LONG, reported_at=TIME, outcome=INT)

RUN_LOG = struct(
    entry_id=LONG,
    run_id=TEXT,
    logged_at=TIME,
    kind=TEXT,
    entry_key=TEXT,
    entry_value=DOUBLE,
)

TERMS = ArrayType(
    struct(
        feature=TEXT,
        category=TEXT,
        fill=DOUBLE,
        center=DOUBLE,
        spread=DOUBLE,
        weight=DOUBLE,
        transform=TEXT,
    )
)
CENTROIDS = ArrayType(ArrayType(DOUBLE))

# A classification node predicts positives / samples; a regression node predicts its mean.
NODES = ArrayType(
    struct(
        feature=TEXT,
        threshold=DOUBLE,
        left_child=INT,
        right_child=INT,
        samples=LONG,
        positives=LONG,
        mean=DOUBLE,
    )
)

MODEL_VERSIONS = struct(
    model_id=LONG,
    model_name=TEXT,
    model_version=INT,
    stage=TEXT,
    run_id=TEXT,
    intercept=DOUBLE,
    terms=TERMS,
    centroids=CENTROIDS,
    auc_score=DOUBLE,
)

FOREST_TREES = struct(tree_id=LONG, model_id=LONG, nodes=NODES)
