"""DuckDB reference SQL for the exact profiling queries."""

from pyspark.sql.types import StructField

from riskloom import schemas
from riskloom.jobs.profiling import CATEGORICAL_COLUMNS
from riskloom.plans.customers_sql import BUILD_CUSTOMER_AGGREGATES
from riskloom.plans.shared_sql import (
    LABELLED_PROFILES,
    PROFILES,
    TXNS,
    bin_no,
    unpivot_sql,
)
from riskloom.settings import LOAN_NUMERIC_FIELDS, PROFILE_NUMERIC_FEATURES

_QUARTILES = "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75"
_NUMERIC_COLUMNS = ("amount", "txn_value", "pricing_strategy")
_NULL_PADDED_TXNS = f"({TXNS} UNION ALL BY NAME SELECT NULL::DOUBLE AS amount)"
_HISTOGRAM_SERIES = unpivot_sql(
    f"(SELECT amount, log10(if(txn_value > 0, txn_value, NULL)) AS log_value FROM {_NULL_PADDED_TXNS})",
    ("amount", "log_value"),
)
_TXN_SUBSETS = """(VALUES ('all'), ('loan'), ('repayment')) AS lists(side)"""
_SUBSET_PREDICATE = """side = 'all' OR product_category = 'financial_services'
    AND (side = 'loan' AND amount < 0 OR side = 'repayment' AND amount > 0)"""


def _correlations_sql(relation: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
            CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
        FROM {relation} WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
        for a in columns
        for b in columns
    )


def _histograms_sql(relation: str) -> str:
    return f"""(
        WITH ranges AS (SELECT series, min(v) AS lo, max(v) AS hi FROM {relation} GROUP BY series)
        SELECT series, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start,
            lo + (bin_no + 1) * (hi - lo) / 50 AS bin_end, coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges) LEFT JOIN (
            SELECT series, {bin_no("v", "lo", "hi")} AS bin_no, count(v) AS n
            FROM {relation} JOIN ranges USING (series) GROUP BY ALL
        ) USING (series, bin_no)
    )"""


def _missing_count_sql(field: StructField) -> str:
    value_expr = (
        f"if(isnan({field.name}), NULL, {field.name})"
        if field.dataType == schemas.DOUBLE
        else field.name
    )
    return f"count(*) - count({value_expr})"


def _column_profile_sql(column_no: int, field: StructField) -> str:
    name = field.name
    is_timestamp = field.dataType == schemas.TIME
    distinct_values_expr = f"coalesce(list_sort(list(DISTINCT {name}::VARCHAR) FILTER ({name} IS NOT NULL)), [])"
    timestamp_expr = name if is_timestamp else "NULL::TIMESTAMP"
    return f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no,
        '{field.dataType.simpleString().removesuffix("_ntz")}' AS data_type,
        count(*) AS total_rows, 15 AS total_columns, {_missing_count_sql(field)} AS missing_count,
        {distinct_values_expr if name in CATEGORICAL_COLUMNS else "NULL::VARCHAR[]"} AS distinct_values,
        min({timestamp_expr}) AS earliest, max({timestamp_expr}) AS latest
    FROM wallet_txns"""


_AMOUNT_FENCES = f"""(
    SELECT p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high
    FROM (SELECT {_QUARTILES} FROM (SELECT amount AS v FROM {TXNS}))
)"""

EDA_REPORT = f"""
SELECT 'summary' AS figure, series, item, round_even(stat, 2) AS stat_value
FROM (
    SELECT series, count(v)::DOUBLE AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
        {_QUARTILES}, max(v) AS max
    FROM {unpivot_sql(_NULL_PADDED_TXNS, _NUMERIC_COLUMNS)} GROUP BY series
) UNPIVOT INCLUDE NULLS (stat FOR item IN (count, mean, std, min, p25, p50, p75, max))
UNION ALL
SELECT 'counts', series, v, count(*)
FROM {unpivot_sql(TXNS, ("product_category", "channel_id", "provider_id", "fraud_result"), "VARCHAR")}
WHERE v IS NOT NULL GROUP BY series, v
UNION ALL
SELECT 'correlation', column_a, column_b, correlation FROM ({_correlations_sql(TXNS, (*_NUMERIC_COLUMNS, "fraud_result"))})
UNION ALL
SELECT 'histogram', series, bin_no::VARCHAR, n FROM {_histograms_sql(_HISTOGRAM_SERIES)}
UNION ALL
SELECT 'box', 'amount', 'low_whisker',
    least(min(amount) FILTER (amount >= (SELECT low FROM {_AMOUNT_FENCES})), quantile_cont(amount, 0.25))
FROM {TXNS}
UNION ALL
SELECT 'box', 'amount', 'high_whisker',
    greatest(max(amount) FILTER (amount <= (SELECT high FROM {_AMOUNT_FENCES})), quantile_cont(amount, 0.75))
FROM {TXNS}
"""

INSPECT_TRANSACTIONS = " UNION ALL ".join(
    _column_profile_sql(column_no, field)
    for column_no, field in enumerate(schemas.TRANSACTIONS, start=1)
)

INSPECT_FINANCIAL_SERVICES = f"""
SELECT side, count(v) AS amount_count, avg(v) AS amount_mean, stddev_samp(v) AS amount_std,
    min(v) AS amount_min, {_QUARTILES}, max(v) AS amount_max
FROM {_TXN_SUBSETS}
LEFT JOIN (SELECT *, amount AS v FROM {TXNS} WHERE product_category = 'financial_services') ON {_SUBSET_PREDICATE}
GROUP BY side
"""

PREVIEW_TRANSACTIONS = f"""
SELECT side AS list_name,
    (row_number() OVER (PARTITION BY side ORDER BY transaction_start_time NULLS LAST, transaction_id))::INT
        AS row_no,
    transaction_id, customer_id, product_category, amount, transaction_start_time
FROM {_TXN_SUBSETS} JOIN (SELECT DISTINCT * FROM {TXNS}) ON {_SUBSET_PREDICATE}
QUALIFY row_no <= 5
"""

TOP_CATEGORY_VALUES = f"""
SELECT series AS column_name, (row_number() OVER (PARTITION BY series ORDER BY count(*) DESC, v))::INT AS rank_no,
    v AS column_value, count(*) AS row_count
FROM {unpivot_sql(TXNS, ("provider_id", "product_id", "product_category", "channel_id", "fraud_result"), "VARCHAR")}
WHERE v IS NOT NULL GROUP BY series, v QUALIFY rank_no <= 10
"""

FRAUD_CLASS_SHARES = """
SELECT fraud_result, count(*) AS row_count,
    count(*) / (SELECT count(fraud_result) FROM wallet_txns) AS row_share,
    count(*) / (SELECT nullif(count(*), 0) FROM wallet_txns WHERE fraud_result = 0) AS ratio_to_clean
FROM wallet_txns WHERE fraud_result IS NOT NULL GROUP BY fraud_result
"""

MISSING_VALUE_REPORT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {_missing_count_sql(field)} AS missing_count,
        100 * missing_count / count(*) AS missing_percent
    FROM {table} HAVING missing_count > 0"""
    for table, schema in (
        ("wallet_txns", schemas.TRANSACTIONS),
        ("customer_profiles", schemas.PROFILES),
        ("loan_requests", schemas.LOAN_REQUESTS),
    )
    for field in schema
)

TRANSACTION_HISTOGRAMS = (
    f"SELECT * EXCLUDE (n), n AS transactions FROM {_histograms_sql(_HISTOGRAM_SERIES)}"
)

DENSITY_CURVES = f"""
WITH kernels AS (
    SELECT series, count(v) AS n, stddev_samp(v) * pow(nullif(n, 0), -0.2) AS h, min(v) AS lo, max(v) AS hi
    FROM {_HISTOGRAM_SERIES} GROUP BY series HAVING lo < hi
),
grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point_no FROM kernels)
),
curves AS (
    SELECT series, point_no, x,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi())) * n * (hi - lo) / 50) AS height
    FROM grid JOIN {_HISTOGRAM_SERIES} USING (series) GROUP BY ALL
)
SELECT series, point_no, x, CASE WHEN height < 1e-9 THEN 0 ELSE height END AS scaled_count FROM curves
"""

AMOUNT_OUTLIERS = f"""
SELECT DISTINCT transaction_id, customer_id, amount, CASE WHEN amount < low THEN 'low' ELSE 'high' END AS side
FROM {TXNS} JOIN {_AMOUNT_FENCES} ON amount < low OR amount > high
"""

DESCRIBE_BY_CATEGORY = f"""
SELECT product_category, series AS column_name, count(v) AS value_count, avg(v) AS mean_value,
    stddev_samp(v) AS std_value, min(v) AS min_value, {_QUARTILES}, max(v) AS max_value
FROM {unpivot_sql(TXNS, _NUMERIC_COLUMNS, keep="product_category,")} WHERE product_category IS NOT NULL GROUP BY ALL
"""

BOX_PLOT_BY_CHANNEL = f"""
WITH amounts AS (SELECT channel_id, amount AS v FROM {TXNS} WHERE amount IS NOT NULL),
boxes AS (
    SELECT channel_id, {_QUARTILES}, p25 - 1.5 * (p75 - p25) AS low, p75 + 1.5 * (p75 - p25) AS high
    FROM amounts GROUP BY channel_id
)
SELECT channel_id, count(*) AS amount_count, p25 AS q1, p50 AS q2, p75 AS q3,
    least(min(v) FILTER (v >= low), p25) AS low_whisker, greatest(max(v) FILTER (v <= high), p75) AS high_whisker,
    count(*) FILTER (v < low) AS low_outliers, count(*) FILTER (v > high) AS high_outliers
FROM amounts JOIN boxes USING (channel_id) GROUP BY channel_id, p25, p50, p75
"""

CUSTOMER_FEATURE_HISTOGRAMS = f"""
SELECT series AS feature, bin_no, bin_start, bin_end, n AS customers
FROM {_histograms_sql(unpivot_sql(f"({BUILD_CUSTOMER_AGGREGATES})", LOAN_NUMERIC_FIELDS[:5]))}
"""

RFM_SCATTER_DENSITY = f"""
WITH points AS (
    FROM (
        SELECT 'recency_frequency' AS plot, recency AS x, frequency AS y, risk_label FROM {LABELLED_PROFILES}
        UNION ALL SELECT 'frequency_monetary', frequency, monetary, risk_label FROM {LABELLED_PROFILES}
    ) WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT plot, {bin_no("x", "x0", "x1")} AS x_bin, {bin_no("y", "y0", "y1")} AS y_bin, risk_label,
    count(*) AS customers
FROM points JOIN (
    SELECT plot, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM points GROUP BY plot
) USING (plot) GROUP BY ALL
"""

RISK_LABEL_PROFILE = f"""
WITH labelled AS {LABELLED_PROFILES}
SELECT risk_label, count(*) AS customers, count(*) / (SELECT count(*) FROM labelled) AS customer_share,
    count(*) / (SELECT nullif(count(*), 0) FROM labelled WHERE risk_label = 0) AS ratio_to_low_risk,
    avg(recency) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
FROM labelled GROUP BY risk_label
"""

PROFILE_CORRELATIONS = f"""
WITH profiles AS {PROFILES} {_correlations_sql("profiles", (*PROFILE_NUMERIC_FEATURES, "risk_label", "loan_amount"))}
"""
