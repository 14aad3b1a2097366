"""Access to the data directory, which stores the input tables and model registry under standard names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import schemas
from riskloom.sources.readers import read_table

SCHEMAS = {
    "wallet_txns": schemas.TRANSACTIONS,
    "txn_export_lines": schemas.EXPORT_LINES,
    "customer_profiles": schemas.PROFILES,
    "score_requests": schemas.SCORE_REQUESTS,
    "loan_requests": schemas.LOAN_REQUESTS,
    "prediction_log": schemas.PREDICTIONS,
    "outcome_feedback": schemas.FEEDBACK,
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read(
    spark: SparkSession,
    data_dir: str,
    table: str,
    required_columns: Sequence[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Read a table from the data directory using ``read_table`` and the table's declared schema."""
    return read_table(
        spark,
        get_table_path(data_dir, table),
        SCHEMAS[table],
        required_columns,
        keep_others,
    )
