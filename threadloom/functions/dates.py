"""UTC date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def truncate_to_utc_hour(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(SECONDS_PER_HOUR)))


def truncate_to_utc_week(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    utc_date = to_utc_date(unix_seconds(timestamp))
    return date_sub(utc_date, weekday(utc_date))


def parse_strict_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for any other format or an invalid date."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
