"""Rules that map a risk probability to a label, a credit score and a category."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, when

from riskloom.functions.values import number
from riskloom.settings import FINANCIAL_SERVICES

# Credit score range, high-risk probability threshold and risk category names.
LOWEST_SCORE, HIGHEST_SCORE = 300, 850
HIGH_RISK_THRESHOLD = 0.5
HIGH_RISK, LOW_RISK = "High Risk", "Low Risk"
PARTS_PER_MILLION = 1_000_000


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability. Extreme values saturate at exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-log_odds))


def is_high_risk(probability: Column) -> Column:
    """Check whether the probability is strictly above ``HIGH_RISK_THRESHOLD``."""
    return probability > HIGH_RISK_THRESHOLD


def risk_label(probability: Column) -> Column:
    """Return 1 for high risk and 0 for low risk."""
    return is_high_risk(probability).cast("int")


def risk_category(probability: Column) -> Column:
    """Return the risk category name, or null if the probability is null."""
    return when(is_high_risk(probability), HIGH_RISK).when(
        probability.isNotNull(), LOW_RISK
    )


def credit_score(probability: Column) -> Column:
    """Map the probability linearly to a score from 850 (at 0) to 300 (at 1), truncated to an integer."""
    return (LOWEST_SCORE + (1 - probability) * (HIGHEST_SCORE - LOWEST_SCORE)).cast(
        "int"
    )


def to_parts_per_million(probability: Column) -> Column:
    """Round the probability to integer parts per million, so that floating-point noise can't break ties."""
    return F.round(probability * PARTS_PER_MILLION).cast("int")


def has_valid_label(label_col: str = "risk_label") -> Column:
    """Check whether the label is 0 or 1, as required for training."""
    return col(label_col).isin(0, 1)


def is_financial_service() -> Column:
    """Check whether a transaction is in the financial services category (loans and repayments)."""
    return col("product_category") == FINANCIAL_SERVICES


def loan_transaction_type() -> Column:
    """Return ``loan`` for a negative financial services amount, ``repayment`` for a positive one, else null."""
    amount = number("amount")
    return when(
        is_financial_service(), when(amount < 0, "loan").when(amount > 0, "repayment")
    )
