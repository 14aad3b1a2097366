"""Column helpers for numeric casting, null handling and equal-width binning."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    from_json,
    least,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build one literal from a possibly nested list. ``lit`` would need a JVM call and an expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def number(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null, so that aggregates and comparisons skip it."""
    return expr(f"nanvl(double({quoted(name)}), NULL)")


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null in a floating-point column. Columns of other types are returned unchanged."""
    if isinstance(field.dataType, DoubleType | FloatType):
        return number(field.name).alias(field.name)
    return col(quoted(field.name))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return zeroifnull(value)


def bin_index(value: Column, low: Column, high: Column, num_bins: int) -> Column:
    """Return the zero-based equal-width bin index. The last bin includes ``high``; a zero-width range gives 0."""
    index = least(floor(num_bins * (value - low) / (high - low)), lit(num_bins - 1))
    return when(high > low, index).otherwise(0).cast("int")
