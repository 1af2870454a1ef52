"""Column expressions for parsing access-log fields. Malformed values yield null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.clock import HOUR, MINUTE


def split_request(line: Column) -> Column:
    """Split the line into fields on runs of spaces and tabs."""
    return F.regexp_extract_all(line, F.lit(r"[^ \t]+"), 0)


def null_if_dash(field: Column) -> Column:
    """Replace '-', the server's placeholder for a missing value, with null."""
    return F.nullif(field, F.lit("-"))


def parse_date(field: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid or before 1970."""
    return F.when(
        field.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (field >= "1970"),
        field.try_cast("date"),
    )


def parse_time_of_day(field: Column) -> Column:
    """Parse an HH:mm:ss time (00:00:00 to 23:59:59) into seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(field, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    is_valid_time = field.rlike(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(is_valid_time, hours * HOUR + minutes * MINUTE + seconds)


def parse_traffic(field: Column) -> Column:
    """Parse a response size of 1 to 10 ASCII digits."""
    return F.when(field.rlike(r"\A[0-9]{1,10}\z"), field.try_cast("bigint"))


def video_id(url: Column) -> Column:
    """Extract the ID from the first '/video/<digits>' match, as a string to preserve leading zeros."""
    return F.get(F.regexp_extract_all(url, F.lit("/video/([0-9]+)"), 1), 0)


def extract_site_section(url: Column) -> Column:
    """Extract the first path segment of an HTTP(S) URL: empty for the home page, null for non-HTTP(S) URLs."""
    return F.get(
        F.regexp_extract_all(url, F.lit(r"\Ahttps?://[^/?#]*/?([^/?#]*)"), 1), 0
    )
