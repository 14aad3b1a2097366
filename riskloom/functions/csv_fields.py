"""Strict CSV line parsing and type casting.

Spark's CSV parser repairs malformed quoting and trims or coerces values. Exports need strict validation, so
these functions return null for malformed input, allowing the line to be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

from riskloom import schemas

# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_INTEGER_PATTERN = r"\A[+-]?\d++\z"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN})\z"


def split_line(line: Column) -> Column:
    """Split a line into fields, or return null if its quoting is malformed. Most lines take the unquoted fast path."""
    fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")),
        _unquote,
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), fields
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and null tokens with null. The length check skips the comparison for most values."""
    return when(
        (octet_length(text) > max(map(len, NULL_TOKENS))) | ~text.isin(*NULL_TOKENS),
        text,
    )


def finite_number(text: Column, pattern: str = _DECIMAL_PATTERN) -> Column:
    """Parse ``text`` as a double, returning null if it doesn't match ``pattern`` or overflows."""
    value = text.try_cast("double")
    return when(text.rlike(pattern) & (F.abs(value) < float("inf")), value)


def integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, accepting only digits and an optional sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``+HH:mm`` or ``-HH:mm`` into a UTC timestamp."""
    local_ts = substring(text, 1, 19).try_cast(schemas.TIME)
    offset = substring(text, 20, 6)
    utc_ts = when(offset == "Z", local_ts).otherwise(
        local_ts - offset.try_cast("interval hour to minute")
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), utc_ts)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to one of the data types in the transaction schema."""
    if data_type == schemas.TEXT:
        return text
    return {
        schemas.DOUBLE: finite_number,
        schemas.INT: integer,
        schemas.TIME: utc_time,
    }[data_type](text)
