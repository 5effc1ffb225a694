"""Date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# The patterns validate the format and time ranges; the casts then reject invalid calendar dates.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_UTC_OFFSET_PATTERN = "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)"
_DATE_ONLY_PATTERN = rf"\A{_DATE_PATTERN}\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN} {_TIME_PATTERN} {_UTC_OFFSET_PATTERN}\z"
)


def parse_date(text: Column) -> Column:
    """Parse a date in the exact format ``2024-03-01``; null if invalid."""
    return F.when(text.rlike(_DATE_ONLY_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Read a real time written exactly like ``2024-03-01 08:00:00 +0100``; else null."""
    return F.when(text.rlike(_OFFSET_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def written_date(text: Column) -> Column:
    """Extract the wearer's local date from a valid timestamp string, as parsing loses the offset."""
    return F.when(
        text.rlike(_OFFSET_TIMESTAMP_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_quarter(instant: Column) -> Column:
    """Return the UTC calendar quarter of a timestamp, e.g. ``2024Q1``."""
    date = utc_date(instant)
    return F.concat_ws("Q", F.year(date), F.quarter(date))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds between two timestamps, including fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(date, F.weekday(date))
