"""Date helpers that work in UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as a yyyyMM integer, e.g. 202503."""
    day = utc_day(timestamp)
    return F.year(day) * 100 + F.month(day)


def in_month(column: str, year_month: int) -> Column:
    """Build a range filter for a ``utc_month`` that can be pushed down to the Parquet scan."""
    year, month = divmod(year_month, 100)
    start = datetime(year, month, 1, tzinfo=UTC)
    end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
    return (F.col(column) >= start) & (F.col(column) < end)


def format_long_date(date: Column) -> Column:
    """Format a date for display, e.g. '05 Jan 2024'."""
    return F.date_format(date, "dd MMM yyyy")
