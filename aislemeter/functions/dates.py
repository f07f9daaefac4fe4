"""Strict date parsing and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_sub,
    lit,
    make_dt_interval,
    replace,
    substring_index,
    translate,
    unix_seconds,
    weekday,
    when,
)

from aislemeter.functions.text import matches

DASHED_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_COMPACT_DATE_PATTERN = "(?!0000)[0-9]{8}"
_COMPACT_TIME_PATTERN = "(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def _parse_leading_date(text: Column) -> Column:
    return concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")


def parse_dashed_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string. Return null unless the entire string is a valid date."""
    return when(matches(text, DASHED_DATE_PATTERN), text.try_cast("date"))


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd string. Return null unless the entire string is a valid date."""
    return when(matches(text, _COMPACT_DATE_PATTERN), _parse_leading_date(text))


def parse_stamp_date(text: Column) -> Column:
    """Extract the date from a yyyyMMdd_HHmmss string. Return null unless the entire string is a valid timestamp."""
    return when(
        matches(text, f"{_COMPACT_DATE_PATTERN}_{_COMPACT_TIME_PATTERN}"),
        _parse_leading_date(text),
    )


def format_compact_date(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(day.cast("string"), lit("-"))


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a timestamp_ntz as yyyyMMdd_HHmmss. Avoids `date_format`, which shifts times that fall in a DST gap."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " -:", "_")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two timestamp_ntz values, as a decimal."""
    return (end - start).cast("decimal(18, 6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp_ntz to exact seconds since the Unix epoch, as a decimal."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def truncate_to_utc_second(timestamp: Column) -> Column:
    """Convert a timestamp to a timestamp_ntz in UTC, truncated to the second."""
    return lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=unix_seconds(timestamp)
    )


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return date_sub(day, weekday(day))
