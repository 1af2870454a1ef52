"""Date and time helpers that use arithmetic on Unix seconds to stay independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

UTC = "UTC"
EPOCH = date(1970, 1, 1)

# The last second of the year 9999. Larger values are usually milliseconds sent instead of seconds.
MAX_TIMESTAMP = 253_402_300_799

# 1970-01-01 was a Thursday, three days after the start of its week.
EPOCH_WEEKDAY = 3


def has_valid_time() -> Column:
    """Check whether the event timestamp falls within the years 1970 to 9999."""
    return F.col("timestamp").between(0, MAX_TIMESTAMP)


def local_epoch_seconds(time_zone: str = UTC) -> Column:
    """Return the event's wall-clock time in `time_zone` as seconds since 1970, or null if it is invalid."""
    seconds = F.when(has_valid_time(), F.col("timestamp"))
    if time_zone == UTC:
        return seconds
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(seconds), time_zone))


def period_number(value: Column | str, length: int) -> Column:
    """Return the zero-based index of the period of size `length` that contains `value`."""
    return F.floor((F.col(value) if isinstance(value, str) else value) / length)


def period_start(value: Column | str, length: int) -> Column:
    """Return the start of the period of size `length` that contains `value`."""
    return period_number(value, length) * length


def event_day(time_zone: str = UTC) -> Column:
    """Return the event date as days since 1970-01-01, or null if the timestamp is invalid."""
    return period_number(local_epoch_seconds(time_zone), DAY)


def day_to_date(epoch_day: Column | str) -> Column:
    """Convert days since 1970-01-01 to a date."""
    return F.date_from_unix_date(epoch_day)


def seconds_to_date(seconds: Column | str) -> Column:
    """Convert a valid timestamp in Unix seconds to a UTC date."""
    return day_to_date(period_number(seconds, DAY))


def event_date(time_zone: str = UTC) -> Column:
    """Return the event date, or null if the timestamp is invalid."""
    return seconds_to_date(local_epoch_seconds(time_zone))


def explode_date_range(column: str, back: int, ahead: int) -> Column:
    """Generate one row per date from `back` days before to `ahead` days after `column`, inclusive."""
    return F.explode(
        F.array(*(F.date_add(column, offset) for offset in range(-back, ahead + 1)))
    )


def hour_of_day(seconds: Column) -> Column:
    """Return the hour (0 to 23) of a wall-clock time given in seconds."""
    return F.pmod(period_number(seconds, HOUR), F.lit(24))


def hour_label(hour: Column) -> Column:
    """Format an hour as a zero-padded string, '00' to '23'."""
    return F.lpad(hour.cast("string"), 2, "0")


def weekday(epoch_day: Column) -> Column:
    """Return the ISO weekday of an epoch day, from 1 (Monday) to 7 (Sunday)."""
    return (F.pmod(epoch_day + EPOCH_WEEKDAY, F.lit(7)) + 1).cast("int")


def week_number(epoch_day: Column) -> Column:
    """Convert an epoch day to a week index counted from the epoch. Weeks start on Monday."""
    return period_number(epoch_day + EPOCH_WEEKDAY, 7)


def week_to_monday(week: Column) -> Column:
    """Convert a week index to the date of that week's Monday."""
    return day_to_date(week * 7 - EPOCH_WEEKDAY)


def date_to_epoch_day(day: date) -> int:
    """Convert a date to days since 1970-01-01."""
    return (day - EPOCH).days


def is_in_date_range(start: date, end: date, column: str = "timestamp") -> Column:
    """Check whether the UTC date of `column` (Unix seconds) is in [`start`, `end`]. Supports predicate pushdown."""
    return F.col(column).between(
        date_to_epoch_day(start) * DAY, (date_to_epoch_day(end) + 1) * DAY - 1
    )
