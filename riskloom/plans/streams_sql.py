"""DuckDB reference SQL for the streaming queries' results after all input has been processed."""

from riskloom.plans.ledger_sql import LAST_DELIVERED_VERSIONS
from riskloom.plans.scoring_sql import DECIDE_LOAN_REQUESTS, FOREST_PREDICTIONS
from riskloom.plans.shared_sql import CUSTOMER_ACTIVITY, TXNS

STREAM_SCORE_REQUESTS = FOREST_PREDICTIONS

STREAM_LOAN_DECISIONS = f"""
SELECT customer_id, request_id, risk_probability, credit_score, optimal_loan_amount, risk_category
FROM ({DECIDE_LOAN_REQUESTS}) JOIN (SELECT DISTINCT request_id, received_at FROM loan_requests) USING (request_id)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, request_id DESC) = 1
"""

STREAM_INGEST_EXPORTS = LAST_DELIVERED_VERSIONS

STREAM_CUSTOMER_RFM = f"SELECT * FROM {CUSTOMER_ACTIVITY}"

STREAM_DAILY_CATEGORY_TOTALS = f"""
SELECT transaction_start_time::DATE AS txn_date, product_category, count(*) AS txn_count,
    coalesce(sum(amount) FILTER (amount > 0), 0) AS positive_total,
    coalesce(sum(amount) FILTER (amount < 0), 0) AS negative_total,
    count(*) FILTER (fraud_result = 1) AS fraud_count
FROM (SELECT DISTINCT * FROM {TXNS}) WHERE transaction_start_time IS NOT NULL GROUP BY ALL
"""

STREAM_SERVICE_METRICS = """
SELECT time_bucket(INTERVAL 15 MINUTE, served_at) - to_minutes(minutes_back) AS period_start,
    count(*) AS requests, count(*) FILTER (status_code <> 200) AS errors,
    avg(latency_ms) AS mean_latency_ms, max(latency_ms) AS max_latency_ms,
    count(*) FILTER (if(isnan(risk_probability), NULL, risk_probability) > 0.5) AS high_risk
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM (SELECT DISTINCT * FROM prediction_log))
GROUP BY period_start
"""

STREAM_FEEDBACK_MATCHES = """
SELECT DISTINCT feedback_id, prediction_id, model_name, model_version, risk_probability, outcome,
    (outcome = 1) = (risk_probability > 0.5) AS is_correct
FROM outcome_feedback JOIN prediction_log USING (prediction_id)
WHERE outcome IN (0, 1) AND NOT isnan(risk_probability)
    AND reported_at BETWEEN served_at AND served_at + INTERVAL 720 HOUR
"""
