"""Epoch-aligned UTC periods, independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_number(timestamp: Column | str, length: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(length))


def period_start(period_index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_number`."""
    return F.timestamp_micros(period_index * to_micros(length))


def truncate(timestamp: Column | str, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its period."""
    return period_start(period_number(timestamp, length), length)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def cutoff_date(run_date: date | None, days: int) -> date:
    """Return the exclusive start of a ``days``-day lookback from ``run_date`` (today if ``None``).

    The date is computed eagerly, so the cutoff stays fixed if a job runs past midnight.
    """
    return (run_date or date.today()) - timedelta(days=days)
