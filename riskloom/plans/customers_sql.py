"""DuckDB reference SQL for the customer queries."""

from riskloom.plans.shared_sql import CUSTOMER_ACTIVITY, PROFILES, TXNS
from riskloom.settings import COUNT_FEATURES


def build_aggregates_sql(transactions: str) -> str:
    """Build the SQL that aggregates a transactions table by customer."""
    return f"""
    SELECT customer_id, count(*) AS total_transactions,
        coalesce(sum(amount), 0) AS total_amount, coalesce(avg(amount), 0) AS average_amount,
        coalesce(stddev_samp(amount), 0) AS amount_std,
        coalesce(min(amount), 0) AS amount_min, coalesce(max(amount), 0) AS amount_max,
        coalesce(sum(txn_value), 0) AS value_sum, coalesce(avg(txn_value), 0) AS value_mean
    FROM {transactions} WHERE customer_id IS NOT NULL GROUP BY customer_id
    """


CUSTOMER_RFM = f"SELECT * EXCLUDE (last_seen_at) FROM {CUSTOMER_ACTIVITY}"

RFM_WITH_PRICING_STRATEGY = f"""
SELECT * FROM ({CUSTOMER_RFM}) LEFT JOIN (
    SELECT customer_id, pricing_strategy FROM wallet_txns WHERE pricing_strategy IS NOT NULL
    GROUP BY customer_id, pricing_strategy
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, pricing_strategy) = 1
) USING (customer_id)
"""

RFM_MONTHLY_SNAPSHOTS = f"""
SELECT snapshot_month, customer_id,
    (epoch_us(as_of) - epoch_us(max(transaction_start_time))) // 86400000000 AS recency,
    count(*) AS frequency, coalesce(sum(amount), 0) AS monetary
FROM {TXNS} JOIN (
    SELECT date_trunc('month', transaction_start_time)::DATE AS snapshot_month,
        max(transaction_start_time) AS as_of
    FROM wallet_txns GROUP BY 1
) ON transaction_start_time <= as_of
WHERE customer_id IS NOT NULL GROUP BY snapshot_month, customer_id, as_of
"""

BUILD_CUSTOMER_AGGREGATES = build_aggregates_sql(TXNS)

_COUNT_EXPRESSIONS = ", ".join(
    f"(count(*) FILTER ({column} = {value!r}))::DOUBLE AS {name}"
    for name, (column, value) in COUNT_FEATURES.items()
)

CUSTOMER_WIDE_FEATURES = f"""
SELECT customer_id, total_transactions::DOUBLE AS total_transactions, total_amount, average_amount,
    amount_std, amount_min, amount_max, value_sum AS total_value, value_mean, habits.* EXCLUDE (customer_id)
FROM ({BUILD_CUSTOMER_AGGREGATES}) JOIN (
    SELECT customer_id, coalesce(avg(hour(transaction_start_time)), 0) AS transaction_hour_mean, {_COUNT_EXPRESSIONS}
    FROM wallet_txns GROUP BY customer_id
) AS habits USING (customer_id)
"""

CUSTOMER_FRAUD_FLAG = """
SELECT customer_id, coalesce(max(fraud_result), 0) AS fraud_result_max
FROM wallet_txns WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_LOAN_BALANCES = f"""
SELECT customer_id, count(*) FILTER (amount < 0) AS loans, count(*) FILTER (amount > 0) AS repayments,
    coalesce(sum(-amount) FILTER (amount < 0), 0) AS borrowed,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS repaid,
    borrowed - repaid AS open_balance,
    max(transaction_start_time) FILTER (amount < 0) AS last_loan_at
FROM (SELECT DISTINCT * FROM {TXNS})
WHERE product_category = 'financial_services' AND customer_id IS NOT NULL AND amount <> 0
GROUP BY customer_id
"""

TRANSACTION_DATE_PARTS = """
SELECT DISTINCT transaction_id, customer_id,
    hour(transaction_start_time)::INT AS transaction_hour, day(transaction_start_time)::INT AS transaction_day,
    month(transaction_start_time)::INT AS transaction_month,
    year(transaction_start_time)::INT AS transaction_year
FROM wallet_txns
"""

REFRESH_CUSTOMER_PROFILES = f"""
WITH stored AS {PROFILES}, fresh AS ({CUSTOMER_RFM})
SELECT customer_id, fresh.recency::DOUBLE AS recency, fresh.frequency::DOUBLE AS frequency, fresh.monetary,
    risk_label, loan_amount,
    CASE WHEN stored.customer_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type
FROM fresh LEFT JOIN stored USING (customer_id)
UNION ALL
SELECT customer_id, recency, frequency, monetary, risk_label, loan_amount, 'kept'
FROM stored ANTI JOIN fresh USING (customer_id)
"""
