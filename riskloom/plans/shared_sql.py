"""Shared fragments of the DuckDB reference SQL that the named queries are tested against."""

from riskloom.settings import RFM

TXNS = """(
    SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount, if(isnan(txn_value), NULL, txn_value) AS txn_value)
    FROM wallet_txns
)"""

PROFILES = """(
    SELECT * REPLACE (
        if(isnan(recency), NULL, recency) AS recency, if(isnan(frequency), NULL, frequency) AS frequency,
        if(isnan(monetary), NULL, monetary) AS monetary, if(isnan(loan_amount), NULL, loan_amount) AS loan_amount
    )
    FROM customer_profiles
)"""

LABELLED_PROFILES = f"(SELECT * FROM {PROFILES} WHERE risk_label IN (0, 1))"

CUSTOMER_ACTIVITY = f"""(
    SELECT customer_id,
        (epoch_us((SELECT max(transaction_start_time) FROM wallet_txns))
            - epoch_us(max(transaction_start_time))) // 86400000000 AS recency,
        count(*) AS frequency,
        coalesce(sum(amount), 0) AS monetary,
        max(transaction_start_time) AS last_seen_at
    FROM {TXNS} WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

CREDIT_SCORE = "trunc(300 + (1 - p) * 550)::INT"


def unpivot_sql(
    relation: str, columns: tuple[str, ...], sql_type: str = "DOUBLE", keep: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` into (series, v), preceded by the comma-terminated ``keep`` columns."""
    selects = (
        f"SELECT {keep} '{name}' AS series, {name}::{sql_type} AS v FROM wide"
        for name in columns
    )
    return f"(WITH wide AS (FROM {relation}) {' UNION ALL '.join(selects)})"


def bin_no(value: str, low: str, high: str) -> str:
    """Build SQL for the value's zero-based index among 50 equal-width bins."""
    bin_index = f"least(floor(50 * ({value} - {low}) / ({high} - {low})), 49)"
    return f"(CASE WHEN {high} = {low} THEN 0 ELSE {bin_index} END)::INT"


def production(model_name: str) -> str:
    """Build SQL that selects a model's latest Production version."""
    return f"""(
        FROM saved_models WHERE model_name = '{model_name}' AND stage = 'Production'
        ORDER BY model_version DESC LIMIT 1
    )"""


def prepared(
    relation: str, key: str, models: str, features: tuple[str, ...] = RFM
) -> str:
    """Build SQL for the encoded, imputed and scaled feature value ``z`` per key, model and term."""
    return f"""(
        SELECT {key}, model_id, intercept, term_no, t.feature, t.weight,
            (coalesce(
                CASE WHEN t.category IS NULL THEN try_cast(v AS DOUBLE) ELSE (v = t.category)::DOUBLE END, t.fill
            ) - t.center) / t.spread AS z
        FROM {unpivot_sql(relation, features, "VARCHAR", f"{key},")}
        JOIN (
            SELECT model_id, intercept, unnest(terms) AS t, generate_subscripts(terms, 1) AS term_no
            FROM {models}
        ) ON series = t.feature
    )"""


def linear_scores_sql(
    relation: str, key: str, models: str, features: tuple[str, ...] = RFM
) -> str:
    """Build SQL for the ``linear`` predictor and the probability ``p`` per key and linear model."""
    return f"""(
        SELECT {key}, model_id, intercept + sum(weight * z) AS linear,
            1 / (1 + exp(least(-linear, 700))) AS p
        FROM {prepared(relation, key, models, features)}
        WHERE intercept IS NOT NULL GROUP BY {key}, model_id, intercept
    )"""


def tree_nodes_sql(models: str) -> str:
    """Build SQL that unnests the models' trees into one row per node."""
    return f"""(
        SELECT model_id, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
        FROM forest_trees SEMI JOIN {models} USING (model_id)
    )"""


def prepared_rfm_sql(relation: str, key: str, models: str) -> str:
    """Build SQL for the preprocessed recency, frequency and monetary values per key and model."""
    pivot_columns = ", ".join(
        f"max(z) FILTER (feature = '{name}') AS {name}" for name in RFM
    )
    return f"(SELECT {key}, model_id, {pivot_columns} FROM {prepared(relation, key, models)} GROUP BY ALL)"


LEFT_SPLIT_PREDICATE = """CASE feature WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency ELSE monetary END
    <= threshold"""


def forest_scores_sql(relation: str, key: str, models: str) -> str:
    """Build SQL that traverses every tree to compute the probability ``p`` per key and RFM forest."""
    return f"""(
        WITH RECURSIVE nodes AS MATERIALIZED {tree_nodes_sql(models)},
        walk AS (
            SELECT {key}, model_id, recency, frequency, monetary, tree_id, 0 AS node
            FROM {prepared_rfm_sql(relation, key, models)} JOIN forest_trees USING (model_id)
            UNION ALL
            SELECT {key}, model_id, recency, frequency, monetary, tree_id,
                CASE WHEN {LEFT_SPLIT_PREDICATE} THEN left_child ELSE right_child END
            FROM walk JOIN nodes USING (model_id, tree_id, node) WHERE feature IS NOT NULL
        )
        SELECT {key}, model_id, avg(positives / samples) AS p
        FROM walk JOIN nodes USING (model_id, tree_id, node) WHERE feature IS NULL GROUP BY ALL
    )"""
