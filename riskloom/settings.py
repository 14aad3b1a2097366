"""Risk modelling constants: feature lists, model names and training defaults."""

SEED = 42
TEST_SHARE = 0.2
SEGMENT_COUNT = 3
KMEANS_STARTS = 10
KMEANS_MAX_ITERATIONS = 300
LOGISTIC_MAX_ITERATIONS = 1000
FOREST_TREES = 100
FOREST_DEPTH = 10
HISTOGRAM_BINS = 50

# Names of models in the registry.
LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
PREPARATION = "preparation"
SEGMENTS = "segments"
WIDE_RISK = "wide_risk"
LOAN_AMOUNT = "loan_amount"
PROFILE_RISK = "profile_risk"
FRAUD = "fraud"
WIDE_FOREST = "wide_forest"
# RFM scoring models, in order of serving priority.
RISK_MODELS = (RANDOM_FOREST, LOGISTIC_REGRESSION)

# Stages of a registered model version.
PRODUCTION = "Production"
ARCHIVED = "Archived"
UNSTAGED = "None"

# The product category whose negative amounts are loans and whose positive amounts are repayments.
FINANCIAL_SERVICES = "financial_services"

# Channels, product categories and pricing strategies with a count column in the wide feature set.
CHANNELS = (1, 2, 3, 5)
PRODUCT_CATEGORIES = (
    "airtime",
    "data_bundles",
    "financial_services",
    "movies",
    "other",
    "ticket",
    "transport",
    "tv",
    "utility_bill",
)
PRICING_STRATEGIES = (0, 1, 2, 4)

# Count feature -> (transaction column, counted value).
COUNT_FEATURES = {
    **{f"channel_{code}_sum": ("channel_id", f"ChannelId_{code}") for code in CHANNELS},
    **{
        f"category_{name}_sum": ("product_category", name)
        for name in PRODUCT_CATEGORIES
    },
    **{
        f"pricing_{code}_sum": ("pricing_strategy", code) for code in PRICING_STRATEGIES
    },
}

RFM = ("recency", "frequency", "monetary")
LABELLED_RFM = (*RFM, "risk_label")
DATE_PARTS = (
    "transaction_hour",
    "transaction_day",
    "transaction_month",
    "transaction_year",
)
PROFILE_NUMERIC_FEATURES = (*RFM, *DATE_PARTS)
CATEGORICAL_FEATURES = (
    "channel_id",
    "product_category",
    "pricing_strategy",
    "provider_id",
)
PROFILE_FEATURES = (*PROFILE_NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Numeric customer features supplied in a loan request.
LOAN_NUMERIC_FIELDS = (
    "total_transactions",
    "total_amount",
    "average_amount",
    "amount_std",
    "amount_min",
    "amount_max",
    "total_value",
    "value_mean",
)
WIDE_FEATURES = (*LOAN_NUMERIC_FIELDS, "transaction_hour_mean", *COUNT_FEATURES)
AMOUNT_FEATURES = tuple(
    name
    for name in WIDE_FEATURES
    if name not in ("total_amount", "total_value", "value_mean")
)
