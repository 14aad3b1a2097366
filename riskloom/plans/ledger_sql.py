"""DuckDB reference SQL for the export ingestion and ledger queries."""

from riskloom.plans.customers_sql import build_aggregates_sql
from riskloom.plans.shared_sql import TXNS
from riskloom.schemas import CSV_HEADERS

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_COLUMNS = ", ".join(CSV_HEADERS)
_RAW_FIELD_EXPRESSIONS = ", ".join(
    f"vals[list_position(header, '{header}')] AS {name}"
    for name, header in CSV_HEADERS.items()
)
_BAD_NUMBER = " OR ".join(
    [
        rf"NOT (regexp_full_match({name}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        f" AND coalesce(isfinite(try_cast({name} AS DOUBLE)), {name} IS NULL))"
        for name in ("amount", "txn_value")
    ]
    + [
        rf"NOT (regexp_full_match({name}, '[+-]?\d+') AND (try_cast({name} AS INT) IS NULL) = ({name} IS NULL))"
        for name in ("country_code", "pricing_strategy", "fraud_result")
    ]
)
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"
)

VALIDATED_EXPORT_LINES = f"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)
        ] END AS fields
        FROM txn_export_lines
    ),
    headers AS (
        SELECT file_name, fields AS header FROM split
        WHERE line_no = 1 AND len(list_distinct(fields)) = len(fields)
            AND list_has_all(fields, ['TransactionId', 'CustomerId', 'Amount', 'TransactionStartTime'])
    ),
    texts AS (
        SELECT *, [
            CASE WHEN f NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None') THEN f END FOR f IN fields
        ] AS vals, {_RAW_FIELD_EXPRESSIONS}
        FROM split LEFT JOIN headers USING (file_name)
    )
    SELECT *,
        try_strptime(transaction_start_time[:19], '%Y-%m-%dT%H:%M:%S') - to_minutes(coalesce(
            try_cast(transaction_start_time[20] || '1' AS INT) * (
                try_cast(transaction_start_time[21:22] AS INT) * 60 + try_cast(transaction_start_time[24:25] AS INT)
            ), 0)) AS utc,
        CASE WHEN line_no = 1 THEN 'header'
            WHEN line_text = '' THEN 'empty_lines'
            WHEN header IS NULL THEN 'bad_header'
            WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_fields'
            WHEN transaction_id IS NULL THEN 'missing_id'
            WHEN {_BAD_NUMBER} THEN 'bad_number'
            WHEN transaction_start_time IS NOT NULL
                AND (utc IS NULL OR NOT regexp_full_match(transaction_start_time, '{_TIMESTAMP_PATTERN}')) THEN 'bad_time'
            ELSE 'accepted' END AS outcome
    FROM texts
)"""

INGEST_TXN_EXPORTS = f"""
SELECT * REPLACE (
    try_cast(country_code AS INT) AS country_code, try_cast(pricing_strategy AS INT) AS pricing_strategy,
    try_cast(fraud_result AS INT) AS fraud_result,
    try_cast(amount AS DOUBLE) AS amount, try_cast(txn_value AS DOUBLE) AS txn_value
)
FROM (
    SELECT file_name, line_no, {_COLUMNS}
    FROM (SELECT * REPLACE (utc AS transaction_start_time) FROM {VALIDATED_EXPORT_LINES})
    WHERE outcome = 'accepted'
)
"""

_OUTCOMES = (
    "empty_lines",
    "bad_header",
    "bad_fields",
    "missing_id",
    "bad_number",
    "bad_time",
    "accepted",
)

EXPORT_QUALITY_REPORT = f"""
SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines,
    {", ".join(f"count(*) FILTER (outcome = '{name}') AS {name}" for name in _OUTCOMES)},
    accepted - count(DISTINCT transaction_id) FILTER (outcome = 'accepted') AS repeated_ids
FROM {VALIDATED_EXPORT_LINES} GROUP BY file_name
"""

LAST_DELIVERED_VERSIONS = f"""
SELECT {_COLUMNS}, file_name, line_no FROM ({INGEST_TXN_EXPORTS})
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name DESC, line_no DESC) = 1
"""

MERGE_TXN_EXPORTS = f"""
WITH stored AS (SELECT DISTINCT * FROM {TXNS}),
delivered AS MATERIALIZED (SELECT {_COLUMNS} FROM ({LAST_DELIVERED_VERSIONS})),
changed AS (FROM delivered EXCEPT FROM stored)
SELECT *, 'unchanged' AS change_type FROM stored ANTI JOIN changed USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM changed SEMI JOIN stored USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM changed ANTI JOIN stored USING (transaction_id)
"""

UPDATE_CUSTOMER_AGGREGATES = f"""
SELECT * EXCLUDE (old_count), total_transactions - coalesce(old_count, 0) AS added_transactions
FROM ({build_aggregates_sql(f"({MERGE_TXN_EXPORTS})")}) LEFT JOIN (
    SELECT customer_id, count(DISTINCT transaction_id) AS old_count FROM wallet_txns GROUP BY customer_id
) USING (customer_id)
"""
