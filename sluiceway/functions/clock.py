"""Time helpers. Timestamps are stored as naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, timestamp_add, to_date, trunc, unix_micros


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_now_literal() -> Column:
    """Return the current UTC time as a literal, so retried tasks write the same timestamp."""
    return lit(utc_now().isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def add_days(timestamp_col: str, days: int) -> Column:
    """Add the given number of 24-hour days to a timestamp column."""
    return timestamp_add("DAY", lit(days), timestamp_col)


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the date its week starts (Monday)."""
    return trunc(to_date(timestamp_col), "week")
