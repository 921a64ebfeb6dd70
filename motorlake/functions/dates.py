"""Date arithmetic that is overflow-safe and independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    make_date,
    month,
    unix_date,
    unix_seconds,
    when,
    year,
)

MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days
SECONDS_PER_DAY = 86_400


def add_days(start: Column, *offsets: Column) -> Column:
    """Add non-negative day offsets to a date. Return null if any input is null or the result is past year 9999."""
    epoch_day = sum(offsets, unix_date(start).cast("bigint"))
    return when(epoch_day <= MAX_EPOCH_DAY, date_from_unix_date(epoch_day.cast("int")))


def date_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return year(day) * 10_000 + month(day) * 100 + F.day(day)


def date_of_key(key: Column) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
