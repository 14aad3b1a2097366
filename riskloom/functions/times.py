"""Date arithmetic on UTC ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    extract,
    lit,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    when,
)


def parse_utc(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp to UTC, or null if invalid. Values without a zone are assumed UTC."""
    epoch_micros = unix_micros(text.try_cast("timestamp"))
    utc_ts = timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return when(text.rlike(r":\d.*[A-Z+-]"), utc_ts).otherwise(
        text.try_cast("timestamp_ntz")
    )


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from ``start`` to ``end``: 23 hours count as 0, even across midnight."""
    return extract(lit("DAY"), end - start).cast("bigint")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_date(timestamp), "week")
