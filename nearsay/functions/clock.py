"""UTC date and time helpers, computed from epoch time to be independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the timestamp's bucket index since the epoch, for buckets of width ``seconds``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return F.timestamp_seconds(time_bucket(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to the timestamp, unaffected by daylight saving time transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)
