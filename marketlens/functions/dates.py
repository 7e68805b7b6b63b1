"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.sql_text import Sql, quoted

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for use in job timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal, using midnight for a date. ``lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def date_of(timestamp_col: str) -> Column:
    """Extract the calendar date from a timestamp column."""
    return F.expr(f"date({quoted(timestamp_col)})")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month, as a date."""
    return F.trunc(date_of(timestamp_col), "month")


def _seconds(start: Sql, end: Sql) -> Sql:
    return f"CAST({end} - {start} AS decimal(18,6))"


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact wall-clock seconds between two timestamp columns, as a decimal."""
    return F.expr(_seconds(quoted(start_col), quoted(end_col)))


def whole_days_between(start_col: str, end_col: str) -> Column:
    """Return the number of 24-hour days between two timestamp columns, rounded down (-6 hours gives -1)."""
    return F.expr(
        f"int(floor(bigint(floor({_seconds(quoted(start_col), quoted(end_col))})) / {SECONDS_PER_DAY}))"
    )


def epoch_seconds(timestamp_expr: Sql) -> Sql:
    """Return fractional seconds since 1970-01-01 00:00:00, without time zone conversion."""
    return _seconds("TIMESTAMP_NTZ '1970-01-01'", timestamp_expr)
