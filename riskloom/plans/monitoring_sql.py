"""DuckDB reference SQL for the exact monitoring queries."""

from riskloom.plans.customers_sql import RFM_MONTHLY_SNAPSHOTS
from riskloom.plans.shared_sql import (
    CREDIT_SCORE,
    CUSTOMER_ACTIVITY,
    LABELLED_PROFILES,
    forest_scores_sql,
    linear_scores_sql,
    production,
    unpivot_sql,
)
from riskloom.plans.training_sql import ASSIGN_SAVED_SEGMENTS
from riskloom.settings import RFM

PREDICTIONS_WITH_OUTCOMES = """(
    SELECT *, risk_probability AS p, date_trunc('week', served_at)::DATE AS week_start
    FROM (SELECT DISTINCT * FROM prediction_log WHERE NOT isnan(risk_probability)) LEFT JOIN (
        SELECT prediction_id, outcome FROM outcome_feedback WHERE outcome IN (0, 1)
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY reported_at DESC, feedback_id DESC) = 1
    ) USING (prediction_id)
)"""

SERVED_ROC_AUC = f"""
SELECT model_name, model_version,
    count(*) FILTER (outcome = 1) AS positives, count(*) FILTER (outcome = 0) AS negatives,
    (sum(mid_rank * outcome) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM {PREDICTIONS_WITH_OUTCOMES} WHERE outcome IS NOT NULL
    WINDOW up AS (PARTITION BY model_name, model_version ORDER BY p)
) GROUP BY model_name, model_version
"""

SERVED_ROC_CURVE = f"""
WITH steps AS (
    SELECT model_name, model_version, p AS threshold, sum(outcome) AS pos, sum(1 - outcome) AS neg
    FROM {PREDICTIONS_WITH_OUTCOMES} WHERE outcome IS NOT NULL GROUP BY ALL
),
corners AS (
    SELECT model_name, model_version, threshold,
        sum(neg) OVER down / sum(neg) OVER whole AS fpr, sum(pos) OVER down / sum(pos) OVER whole AS tpr
    FROM steps
    WINDOW whole AS (PARTITION BY model_name, model_version),
        down AS (PARTITION BY model_name, model_version ORDER BY threshold DESC)
    QUALIFY sum(pos) OVER whole > 0 AND sum(neg) OVER whole > 0 AND (
        row_number() OVER down = 1 OR (pos = lead(pos) OVER down AND neg = lead(neg) OVER down) IS NOT TRUE
    )
)
SELECT model_name, model_version,
    row_number() OVER (PARTITION BY model_name, model_version ORDER BY threshold DESC) AS point_no,
    threshold, fpr, tpr
FROM corners
UNION ALL SELECT DISTINCT model_name, model_version, 0, NULL, 0, 0 FROM corners
"""

FEEDBACK_ACCURACY = f"""
SELECT week_start, model_name, model_version, count(*) AS predictions,
    count(*) FILTER (p > 0.5 AND outcome = 1) AS true_positives,
    count(*) FILTER (p > 0.5 AND outcome = 0) AS false_positives,
    count(*) FILTER (p <= 0.5 AND outcome = 0) AS true_negatives,
    count(*) FILTER (p <= 0.5 AND outcome = 1) AS false_negatives,
    count(*) FILTER (outcome IS NULL) AS pending,
    (true_positives + true_negatives) / nullif(count(outcome), 0) AS accuracy
FROM {PREDICTIONS_WITH_OUTCOMES} GROUP BY week_start, model_name, model_version
"""

CREDIT_SCORE_BANDS = f"""
SELECT least({CREDIT_SCORE} // 50 * 50, 800) AS band_start, count(*) AS predictions,
    count(*) FILTER (p > 0.5) AS high_risk, avg({CREDIT_SCORE}) AS mean_score, avg(p) AS mean_probability,
    count(outcome) AS with_outcome, avg(outcome) AS bad_rate
FROM {PREDICTIONS_WITH_OUTCOMES} GROUP BY band_start
"""

SERVICE_METRICS_DAILY = """
SELECT served_on, model_name, model_version, count(*) AS requests,
    count(*) FILTER (status_code <> 200) AS errors, errors / requests AS error_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY served_on) AS usage_share,
    avg(latency_ms) AS mean_latency_ms, quantile_cont(latency_ms::DOUBLE, 0.95) AS p95_latency_ms
FROM (SELECT DISTINCT *, served_at::DATE AS served_on FROM prediction_log)
GROUP BY served_on, model_name, model_version
"""

FEATURE_DRIFT_REPORT = f"""
WITH samples AS (
    SELECT *, true AS is_baseline FROM {unpivot_sql(LABELLED_PROFILES, RFM)} WHERE v IS NOT NULL
    UNION ALL SELECT *, false FROM {unpivot_sql(CUSTOMER_ACTIVITY, RFM)} WHERE v IS NOT NULL
),
features AS (
    SELECT series, count(v) FILTER (is_baseline) AS n, count(v) FILTER (NOT is_baseline) AS m,
        list_sort(list(v) FILTER (is_baseline)) AS sorted
    FROM unnest({list(RFM)}) AS names(series) LEFT JOIN samples USING (series) GROUP BY series
),
deciles AS (
    SELECT series, n, m, list_distinct([sorted[(step * n + 9) // 10] FOR step IN range(1, 10)]) AS cuts
    FROM features
),
shares AS (
    SELECT series, len([cut FOR cut IN cuts IF cut < v]) AS bin_no,
        greatest(count(*) FILTER (is_baseline) / max(n), 0.0001) AS b,
        greatest(count(*) FILTER (NOT is_baseline) / max(m), 0.0001) AS c
    FROM samples JOIN deciles USING (series) WHERE n > 0 AND m > 0 GROUP BY series, bin_no
)
SELECT series AS feature, n AS baseline_count, m AS current_count, (len(cuts) + 1)::INT AS bins,
    sum((c - b) * ln(c / b)) AS psi
FROM deciles LEFT JOIN shares USING (series) GROUP BY ALL
"""

_SNAPSHOT_COLUMNS = "snapshot_month, customer_id, idle"

BACKTEST_RISK_MODELS = f"""
WITH book AS MATERIALIZED (
    SELECT *, NOT EXISTS (
        FROM wallet_txns WHERE customer_id = snapshots.customer_id
            AND date_trunc('month', transaction_start_time) = snapshot_month + INTERVAL 1 MONTH
    ) AS idle
    FROM ({RFM_MONTHLY_SNAPSHOTS}) AS snapshots
    WHERE last_day(snapshot_month + INTERVAL 1 MONTH) <= (SELECT max(transaction_start_time) FROM wallet_txns)
),
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM (
        {forest_scores_sql("book", _SNAPSHOT_COLUMNS, production("random_forest"))}
        UNION ALL BY NAME {linear_scores_sql("book", _SNAPSHOT_COLUMNS, production("logistic_regression"))}
    )
    WINDOW up AS (PARTITION BY snapshot_month, model_id ORDER BY round(p * 1000000))
)
SELECT snapshot_month, model_name, count(*) AS customers, count(*) FILTER (idle) AS idle_customers,
    count(*) FILTER (p > 0.5) AS high_risk, count(*) FILTER (p > 0.5 AND idle) AS high_risk_idle,
    (sum(mid_rank) FILTER (idle) - idle_customers * (idle_customers + 1) / 2)
        / nullif(idle_customers * (customers - idle_customers), 0) AS roc_auc
FROM ranked JOIN saved_models USING (model_id) GROUP BY snapshot_month, model_name
"""

VALIDATE_PROXY_LABELS = f"""
SELECT *, went_bad / nullif(with_outcome, 0) AS bad_rate,
    bad_rate * sum(with_outcome) OVER () / nullif(sum(went_bad) OVER (), 0) AS lift,
    went_bad / nullif(sum(went_bad) OVER (), 0) AS bad_share
FROM (
    SELECT cluster, risk_label, count(*) AS customers, count(outcome) AS with_outcome,
        count(*) FILTER (outcome = 1) AS went_bad
    FROM ({ASSIGN_SAVED_SEGMENTS}) LEFT JOIN (
        SELECT customer_id, outcome FROM {PREDICTIONS_WITH_OUTCOMES} WHERE outcome IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY served_at DESC, prediction_id DESC) = 1
    ) USING (customer_id)
    GROUP BY cluster, risk_label
)
"""
