"""UTC date and time expressions, computed from epoch seconds to be independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal. Dates are treated as midnight UTC and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return expr(f"timestamp_micros({(value - EPOCH) // timedelta(microseconds=1)})")


def utc_day_start(day: str) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return expr(f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
    )


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return expr(
        f"pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR}"
    )


def format_iso_timestamp(timestamp: str) -> Column:
    """A timestamp as UTC text like 2025-03-01T08:05:09, without fractions of a second."""
    timestamp_ntz = f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return expr(f"replace(string({timestamp_ntz}), ' ', 'T')")


def add_seconds(timestamp: str, seconds: str | int) -> Column:
    """Add elapsed seconds to a timestamp. Unlike Spark's day intervals, this is unaffected by daylight saving time."""
    return expr(
        f"timestamp_micros(unix_micros({timestamp}) + bigint(({seconds}) * 1000000L))"
    )
