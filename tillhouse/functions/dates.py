"""Calendar attributes and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the warehouse stores timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return (seconds_between(timestamp_ntz_literal(EPOCH), timestamp) * 1_000_000).cast(
        "bigint"
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, e.g. ``2024-03``."""
    return F.date_format(date_col, "yyyy-MM")


def iso_weekday(date_col: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def format_feed_date(date_col: Column | str) -> Column:
    """Format a date to match the feed: month/day/year without leading zeros."""
    month, day_of_month, year = (
        extract(date_col).cast("string") for extract in (F.month, F.dayofmonth, F.year)
    )
    return F.concat(month, F.lit("/"), day_of_month, F.lit("/"), year)


def order_date_attributes() -> dict[str, Column]:
    """Return the dashboard columns derived from ``order_date`` and ``ship_date``, keyed by name."""
    return {
        "order_year": F.year("order_date"),
        "order_quarter": F.quarter("order_date"),
        "order_month": month_start("order_date"),
        "delivery_days": F.datediff("ship_date", "order_date"),
    }
