"""DuckDB reference SQL for the scoring queries."""

from riskloom.plans.customers_sql import CUSTOMER_WIDE_FEATURES
from riskloom.plans.registry_sql import PROMOTE_BEST_MODELS
from riskloom.plans.shared_sql import (
    CREDIT_SCORE,
    CUSTOMER_ACTIVITY,
    LEFT_SPLIT_PREDICATE,
    LABELLED_PROFILES,
    PROFILES,
    forest_scores_sql,
    linear_scores_sql,
    prepared,
    prepared_rfm_sql,
    production,
    tree_nodes_sql,
)
from riskloom.settings import (
    AMOUNT_FEATURES,
    CATEGORICAL_FEATURES,
    LOAN_NUMERIC_FIELDS,
    PROFILE_NUMERIC_FEATURES,
    RFM,
    WIDE_FEATURES,
)

_FOREST = production("random_forest")
_LOGISTIC = production("logistic_regression")
_ITEM_KEY = "request_id, item_no"

_REQUESTS = """(
    SELECT request_id, received_at,
        CASE WHEN len(items) > 0 AND list_bool_and([json_type(i) IS NOT DISTINCT FROM 'OBJECT' FOR i IN items])
            THEN items END AS items
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
            CASE WHEN endpoint = '/predict/single' THEN [doc]
                WHEN json_type(doc, '$.features') = 'ARRAY' THEN json_extract(doc, '$.features[*]') END AS items
        FROM (SELECT DISTINCT * FROM score_requests)
    )
)"""

_VALIDATED_FIELDS = rf"""(
    SELECT *, json_extract_string(item, field_name) AS text,
        CASE WHEN regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN try_cast(text AS DOUBLE) END AS number,
        CASE WHEN text IS NULL THEN 'missing'
            WHEN isfinite(number) IS NOT TRUE THEN 'not_number'
            WHEN number < (field_name = 'Frequency')::INT THEN 'too_small' END AS reason
    FROM (
        SELECT *, unnest(['Recency', 'Frequency', 'Monetary']) AS field_name FROM (
            SELECT request_id, received_at, (generate_subscripts(items, 1) - 1)::INT AS item_no,
                unnest(items) AS item
            FROM {_REQUESTS}
        )
    )
)"""

VALIDATE_SCORE_REQUESTS = f"""
SELECT request_id, item_no, field_name, reason FROM {_VALIDATED_FIELDS} WHERE reason IS NOT NULL
UNION ALL SELECT request_id, -1, 'body', 'bad_body' FROM {_REQUESTS} WHERE items IS NULL
"""

ACCEPTED_REQUEST_ITEMS = f"""
SELECT request_id, item_no, received_at,
    {", ".join(f"max(number) FILTER (field_name = '{name.title()}') AS {name}" for name in RFM)}
FROM {_VALIDATED_FIELDS} ANTI JOIN ({VALIDATE_SCORE_REQUESTS}) USING (request_id) GROUP BY ALL
"""

FOREST_PREDICTIONS = f"""
WITH items AS MATERIALIZED ({ACCEPTED_REQUEST_ITEMS})
SELECT {_ITEM_KEY}, received_at, p AS risk_probability, 1 - p AS low_risk_probability, (p > 0.5)::INT AS risk_label
FROM {forest_scores_sql("items", f"{_ITEM_KEY}, received_at", _FOREST)}
"""

SCORE_BATCH_REQUESTS = f"""
WITH items AS MATERIALIZED ({ACCEPTED_REQUEST_ITEMS}),
serving AS ({_FOREST} UNION ALL {_LOGISTIC} ORDER BY model_name DESC LIMIT 1)
SELECT {_ITEM_KEY}, p AS risk_probability, 1 - p AS low_risk_probability, (p > 0.5)::INT AS risk_label,
    model_name, model_version
FROM ({forest_scores_sql("items", _ITEM_KEY, "serving")} UNION ALL BY NAME {linear_scores_sql("items", _ITEM_KEY, "serving")})
JOIN serving USING (model_id)
"""

PROMOTE_AND_SERVE = f"""
WITH items AS MATERIALIZED ({ACCEPTED_REQUEST_ITEMS}),
candidates AS (
    SELECT model_name, max(model_version) AS model_version, if(stage = 'None', 'unstaged', 'production') AS chosen_from
    FROM ({PROMOTE_BEST_MODELS})
    WHERE model_name IN ('random_forest', 'logistic_regression') AND stage IN ('Production', 'None') GROUP BY ALL
),
serving AS (
    FROM saved_models JOIN candidates USING (model_name, model_version) ORDER BY chosen_from, model_name DESC LIMIT 1
),
answers AS (
    SELECT request_id, list(p ORDER BY item_no) AS risk_probabilities,
        list((p > 0.5)::INT ORDER BY item_no) AS risk_labels,
        model_name, model_version::VARCHAR AS model_version, chosen_from
    FROM ({forest_scores_sql("items", _ITEM_KEY, "serving")} UNION ALL BY NAME {linear_scores_sql("items", _ITEM_KEY, "serving")})
    JOIN serving USING (model_id) GROUP BY ALL
)
SELECT request_id,
    CASE WHEN request_id NOT IN (SELECT request_id FROM items) THEN 422 WHEN model_name IS NULL THEN 503 ELSE 200 END
        AS status_code,
    answers.* EXCLUDE (request_id)
FROM (SELECT DISTINCT request_id FROM score_requests) LEFT JOIN answers USING (request_id)
"""

_LOAN_INPUT_EXPRESSIONS = ", ".join(
    f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE) AS {name}"
    for name in LOAN_NUMERIC_FIELDS
)
_REQUIRED_FIELDS = [
    name for name in ("customer_id", *LOAN_NUMERIC_FIELDS) if name != "amount_std"
]

_IMPUTED_LOAN_REQUESTS = f"""(
    SELECT * REPLACE (coalesce(amount_std, 0) AS amount_std),
        {", ".join(f"0::DOUBLE AS {name}" for name in WIDE_FEATURES if name not in LOAN_NUMERIC_FIELDS)},
        [gap FOR gap IN [{", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in _REQUIRED_FIELDS)}] IF gap NOT NULL]
            AS missing_fields
    FROM (SELECT DISTINCT request_id, received_at, customer_id, {_LOAN_INPUT_EXPRESSIONS} FROM loan_requests)
)"""

COMPLETE_LOAN_FEATURES = f"""
SELECT request_id, missing_fields,
    CASE WHEN missing_fields = [] THEN [{", ".join(WIDE_FEATURES)}] END AS risk_features,
    CASE WHEN missing_fields = [] THEN [{", ".join(AMOUNT_FEATURES)}] END AS amount_features
FROM {_IMPUTED_LOAN_REQUESTS}
"""


def _loan_decisions_sql(applicants_sql: str, key: str) -> str:
    return f"""
    WITH applicants AS MATERIALIZED ({applicants_sql})
    SELECT {key}, p AS risk_probability, {CREDIT_SCORE} AS credit_score,
        CASE WHEN p > 0.5 THEN 0 ELSE offer END AS optimal_loan_amount,
        CASE WHEN p > 0.5 THEN 'High Risk' ELSE 'Low Risk' END AS risk_category
    FROM {linear_scores_sql("applicants", key, production("wide_risk"), WIDE_FEATURES)} JOIN (
        SELECT {key}, linear AS offer
        FROM {linear_scores_sql("applicants", key, production("loan_amount"), WIDE_FEATURES)}
    ) USING ({key})
    """


DECIDE_LOAN_REQUESTS = _loan_decisions_sql(
    f"FROM {_IMPUTED_LOAN_REQUESTS} WHERE missing_fields = []",
    "request_id, customer_id",
)

CUSTOMER_LOAN_OFFERS = _loan_decisions_sql(CUSTOMER_WIDE_FEATURES, "customer_id")

SCORE_CUSTOMER_PROFILES = f"""
WITH serving AS (
    FROM saved_models WHERE model_name = 'profile_risk' AND stage IN ('Production', 'None')
    ORDER BY stage DESC, model_version DESC LIMIT 1
)
SELECT customer_id, p AS risk_probability, {CREDIT_SCORE} AS credit_score, p > 0.5 AS is_high_risk, model_version
FROM {linear_scores_sql(PROFILES, "customer_id", "serving", (*PROFILE_NUMERIC_FEATURES, *CATEGORICAL_FEATURES))}
JOIN serving USING (model_id)
"""

SCORE_SAVED_LOGISTIC = f"""
SELECT customer_id, linear AS log_odds, p AS risk_probability, (p > 0.5)::INT AS risk_label
FROM {linear_scores_sql(CUSTOMER_ACTIVITY, "customer_id", _LOGISTIC)}
"""

# Each feature coalition is a bitmask (`known`). Its Shapley weight depends on how many other features it contains.
_SHAP_EXPRESSIONS = ", ".join(
    f"sum(v * if(known & {bit} > 0, 1, -1) / if(bit_count(known & ~{bit}) = 1, 6, 3)) AS {name}_effect"
    for name, bit in zip(RFM, (1, 2, 4))
)

EXPLAIN_RISK_SCORES = f"""
WITH RECURSIVE nodes AS MATERIALIZED {tree_nodes_sql(_FOREST)},
edges AS MATERIALIZED (
    SELECT parent.tree_id, parent.node, parent.feature, parent.threshold, child.node AS child,
        child.node = parent.left_child AS is_left, child.samples / parent.samples AS share,
        CASE parent.feature WHEN 'recency' THEN 1 WHEN 'frequency' THEN 2 ELSE 4 END AS feature_bit
    FROM nodes AS parent
    JOIN nodes AS child ON child.tree_id = parent.tree_id AND child.node IN (parent.left_child, parent.right_child)
),
walk AS (
    SELECT customer_id, recency, frequency, monetary, unnest(range(8)) AS known, tree_id, 0::BIGINT AS node,
        1 / (SELECT count(DISTINCT tree_id) FROM nodes) AS weight
    FROM {prepared_rfm_sql(PROFILES, "customer_id", _FOREST)} JOIN forest_trees USING (model_id)
    UNION ALL
    SELECT customer_id, recency, frequency, monetary, known, tree_id, child,
        weight * if(known & feature_bit > 0, 1, share)
    FROM walk JOIN edges USING (tree_id, node) WHERE known & feature_bit = 0 OR is_left = ({LEFT_SPLIT_PREDICATE})
),
worth AS (
    SELECT customer_id, known, sum(weight * positives / samples) AS v
    FROM walk JOIN nodes USING (tree_id, node) WHERE feature IS NULL GROUP BY ALL
)
SELECT customer_id, p AS risk_probability, {CREDIT_SCORE} AS credit_score, * EXCLUDE (customer_id, p)
FROM (
    SELECT customer_id, max(v) FILTER (known = 7) AS p, max(v) FILTER (known = 0) AS base_value, {_SHAP_EXPRESSIONS}
    FROM worth GROUP BY customer_id
)
"""

EXPLAIN_LOAN_DECISIONS = f"""
WITH complete AS (FROM {_IMPUTED_LOAN_REQUESTS} WHERE missing_fields = [])
SELECT request_id, p AS risk_probability, {CREDIT_SCORE} AS credit_score, * EXCLUDE (request_id, p)
FROM (
    SELECT request_id, 1 / (1 + exp(least(-intercept - sum(weight * z), 700))) AS p,
        'log_odds' AS effect_scale, intercept + sum(weight * z) AS explained_value, intercept AS base_value,
        {", ".join(f"sum(weight * z) FILTER (feature = '{name}') AS {name}_effect" for name in WIDE_FEATURES)}
    FROM {prepared("complete", "request_id", production("wide_risk"), WIDE_FEATURES)} GROUP BY request_id, intercept
)
"""

PORTFOLIO_RISK_ASSESSMENT = f"""
WITH rfm AS {CUSTOMER_ACTIVITY}, valid AS (FROM rfm WHERE recency IS NOT NULL AND monetary >= 0)
SELECT (SELECT count(*) FROM rfm) AS customers, (SELECT count(*) FROM rfm) - count(*) AS rejected,
    count(*) AS scored, count(*) FILTER (p > 0.5) AS high_risk,
    high_risk / nullif(scored, 0) AS high_risk_share, avg(p) AS mean_probability
FROM {forest_scores_sql("valid", "customer_id", _FOREST)}
"""

MODEL_PERFORMANCE_REPORT = f"""
WITH labelled AS {LABELLED_PROFILES},
steps AS (
    SELECT model_name, round(p * 1000000)::INT AS threshold_ppm, risk_label
    FROM (
        {forest_scores_sql("labelled", "customer_id, risk_label", _FOREST)}
        UNION ALL BY NAME {linear_scores_sql("labelled", "customer_id, risk_label", _LOGISTIC)}
    ) JOIN saved_models USING (model_id)
    UNION ALL VALUES ('random_forest', 1000001, NULL), ('logistic_regression', 1000001, NULL)
),
points AS (
    SELECT DISTINCT model_name, threshold_ppm,
        count(*) FILTER (risk_label = 0) OVER down
            / (SELECT nullif(count(*), 0) FROM labelled WHERE risk_label = 0) AS fpr,
        count(*) FILTER (risk_label = 1) OVER down
            / (SELECT nullif(count(*), 0) FROM labelled WHERE risk_label = 1) AS tpr
    FROM steps WINDOW down AS (PARTITION BY model_name ORDER BY threshold_ppm DESC)
)
SELECT * EXCLUDE (trapezoid), sum(trapezoid) OVER (PARTITION BY model_name) AS auc
FROM (
    SELECT *, (fpr - lag(fpr) OVER down) * (tpr + lag(tpr) OVER down) / 2 AS trapezoid
    FROM points WINDOW down AS (PARTITION BY model_name ORDER BY threshold_ppm DESC)
)
"""

RISK_MIGRATION_MATRIX = f"""
SELECT
    CASE WHEN was.p IS NULL THEN 'Absent' WHEN was.p > 0.5 THEN 'High Risk' ELSE 'Low Risk' END AS old_category,
    CASE WHEN now.p IS NULL THEN 'Absent' WHEN now.p > 0.5 THEN 'High Risk' ELSE 'Low Risk' END AS new_category,
    count(*) AS customers, avg(now.p - was.p) AS mean_change
FROM {forest_scores_sql(PROFILES, "customer_id", _FOREST)} AS was
FULL JOIN {forest_scores_sql(CUSTOMER_ACTIVITY, "customer_id", _FOREST)} AS now USING (customer_id)
GROUP BY ALL
"""

CHAMPION_CHALLENGER = f"""
WITH rfm AS {CUSTOMER_ACTIVITY},
live AS (FROM saved_models WHERE model_name IN ('random_forest', 'logistic_regression') AND stage <> 'Archived'),
scores AS MATERIALIZED (
    {forest_scores_sql("rfm", "customer_id", "live")} UNION ALL BY NAME {linear_scores_sql("rfm", "customer_id", "live")}
),
champion AS (SELECT customer_id, p AS q FROM scores SEMI JOIN {_FOREST} USING (model_id))
SELECT model_name, model_version, count(p) AS customers, count(*) FILTER (p > 0.5) AS high_risk,
    count(*) FILTER (p > 0.5 AND q <= 0.5) AS newly_high, count(*) FILTER (p <= 0.5 AND q > 0.5) AS newly_low,
    avg(abs(p - q)) AS mean_abs_gap
FROM live LEFT JOIN (scores JOIN champion USING (customer_id)) USING (model_id) GROUP BY ALL
"""
