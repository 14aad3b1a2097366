"""DuckDB reference SQL for the feature preprocessing queries."""

from riskloom.jobs.preparation import FLAG_NAMES
from riskloom.plans.shared_sql import (
    CUSTOMER_ACTIVITY,
    LABELLED_PROFILES,
    PROFILES,
    TXNS,
)
from riskloom.settings import CATEGORICAL_FEATURES, PROFILE_NUMERIC_FEATURES, RFM


def _mode_sql(column: str, relation: str) -> str:
    return f"(SELECT {column} FROM {relation} WHERE {column} NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _standardise_sql(column: str, relation: str) -> str:
    scale_expr = (
        f"CASE WHEN min({column}) < max({column}) THEN stddev_pop({column}) ELSE 1 END"
    )
    return f"({column} - (SELECT avg({column}) FROM {relation})) / (SELECT {scale_expr} FROM {relation})"


def _flags(column: str, sql_type: str) -> str:
    return f"[(known IS NOT DISTINCT FROM {column})::{sql_type} FOR known IN {column}_values]"


_CATEGORY_LISTS = ", ".join(
    f"""(SELECT coalesce(list_sort(list(DISTINCT {name})), []) FROM {LABELLED_PROFILES} WHERE {name} NOT NULL)
        AS {name}_values"""
    for name in CATEGORICAL_FEATURES
)

IMPUTE_MEDIAN = f"""
WITH txns AS {TXNS}
SELECT DISTINCT transaction_id,
    coalesce(t.amount, (SELECT median(amount) FROM txns)) AS amount,
    coalesce(t.txn_value, (SELECT median(txn_value) FROM txns)) AS txn_value,
    t.amount IS NULL OR t.txn_value IS NULL AS was_imputed
FROM txns AS t
"""

IMPUTE_MOST_FREQUENT = f"""
SELECT DISTINCT transaction_id,
    {", ".join(f"coalesce({name}, {_mode_sql(name, 'wallet_txns')}) AS {name}" for name in CATEGORICAL_FEATURES)}
FROM wallet_txns
"""

STANDARD_SCALE = f"""
WITH rfm AS {CUSTOMER_ACTIVITY}
SELECT customer_id, {", ".join(f"{_standardise_sql(name, 'rfm')} AS {name}_z" for name in RFM)} FROM rfm
"""

ONE_HOT_ENCODE = f"""
SELECT customer_id,
    {", ".join(f"{_flags(name, 'INT')} AS {alias}" for name, alias in zip(CATEGORICAL_FEATURES, FLAG_NAMES))}
FROM (SELECT *, {_CATEGORY_LISTS} FROM customer_profiles)
"""

PREPARE_FEATURE_VECTORS = f"""
WITH labelled AS {LABELLED_PROFILES},
filled AS (
    SELECT customer_id, risk_label, {_CATEGORY_LISTS},
        {", ".join(f"coalesce({name}, (SELECT median({name}) FROM labelled)) AS {name}" for name in PROFILE_NUMERIC_FEATURES)},
        {", ".join(f"coalesce({name}, {_mode_sql(name, 'labelled')}) AS {name}" for name in CATEGORICAL_FEATURES)}
    FROM {PROFILES}
),
train AS (FROM filled WHERE risk_label IN (0, 1))
SELECT customer_id,
    [z FOR z IN scaled IF z NOT NULL] || {" || ".join(_flags(name, "DOUBLE") for name in CATEGORICAL_FEATURES)} AS features
FROM (SELECT *, [{", ".join(_standardise_sql(name, "train") for name in PROFILE_NUMERIC_FEATURES)}] AS scaled FROM filled)
"""
