"""Validation result columns: every row has a ``status``, and rejected rows have details in ``rejection``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

STATUS, REJECTION = "status", "rejection"
ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"


def build_validation_columns(
    is_rejected: Column, details: Column, is_skipped: Column | None = None
) -> list[Column]:
    """Build the ``status`` and ``rejection`` columns. ``details`` is a struct of the fields to quarantine."""
    status = when(is_rejected, REJECTED)
    if is_skipped is not None:
        status = status.when(is_skipped, SKIPPED)
    return [
        status.otherwise(ACCEPTED).alias(STATUS),
        when(is_rejected, details).alias(REJECTION),
    ]


def has_validation_columns(schema: StructType) -> bool:
    """Return whether the schema contains both validation columns."""
    return {STATUS, REJECTION} <= set(schema.names)


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows without the validation columns."""
    return validated_df.filter(col(STATUS) == ACCEPTED).drop(STATUS, REJECTION)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their rejection reasons."""
    return validated_df.filter(col(STATUS) == REJECTED).select(f"{REJECTION}.*")
