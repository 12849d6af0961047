"""Wall-clock time arithmetic.

Timestamps are `timestamp_ntz`. This module avoids Spark's `date_trunc`, `timestamp_diff` and
`to_timestamp`, which use the session time zone and give wrong results around DST transitions.
"""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    find_in_set,
    lit,
    lower,
    regexp_replace,
    rint,
    substring,
    substring_index,
    translate,
    trim,
    trunc,
    try_make_timestamp_ntz,
    when,
)

WEEK = timedelta(days=7)
SECONDS_PER_DAY = 86_400

# Feed timestamps look like "2025 Jan 05 12:30:00 AM", with English month names.
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_FEED_TIME = r"^(?!0000)\d{4} \w{3} \d\d?+ (?:1[0-2]|0?[1-9]):\d\d:[0-5]\d [AaPp][Mm]\z"

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d"
_ISO_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"{_ISO_DATE}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,3}})?(?:Z|{_ISO_OFFSET})?\z"
_ZULU_TIME = rf"{_ISO_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?Z\z"


def timestamp_ntz_literal(ts: datetime) -> Column:
    """Create a timestamp literal that is independent of the session and system time zones."""
    if ts.tzinfo is not None:
        raise ValueError(f"Expected a wall-clock time without a zone, got {ts}")
    return expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


def day_of(column: str = "ts") -> Column:
    return col(column).cast("date")


def week_of(column: str = "ts") -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(day_of(column), "week")


def month_of(column: str = "ts") -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(column), "month")


def truncate_to_hour(column: str = "ts") -> Column:
    return day_of(column).cast("timestamp_ntz") + F.hour(column) * lit(
        timedelta(hours=1)
    )


def time_of_day(column: str = "ts") -> Column:
    """Return the interval since midnight."""
    return col(column) - day_of(column).cast("timestamp_ntz")


def is_on_days(days: Sequence[date], column: str) -> Column:
    """Check whether the timestamp or date in `column` falls on one of `days`."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"CAST({column} AS DATE) IN ({date_literals})" if days else "false")


def time_bucket_index(width: timedelta, column: str = "ts") -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    since_year_one = col(column) - timestamp_ntz_literal(datetime.min)
    return call_function("div", since_year_one, lit(width))


def interval_to_seconds(interval: Column) -> Column:
    return interval.cast("decimal(18,6)").cast("double")


def interval_to_minutes(interval: Column) -> Column:
    return _interval_to_microseconds(interval) / 60e6


def interval_to_hours(interval: Column) -> Column:
    return _interval_to_microseconds(interval) / 3600e6


def _interval_to_microseconds(interval: Column) -> Column:
    return rint(interval_to_seconds(interval) * 1e6)


def parse_feed_time(text: Column) -> Column:
    """Parse a timestamp in the feed's 12-hour format, returning null if it is invalid.

    Case and surrounding spaces are ignored, and leading zeros on the day and hour are optional.
    In a valid string, every component is at a fixed offset from the start or the end.
    """
    text = trim(text)

    def extract_text(position: int, length: int) -> Column:
        # Slice bytes to avoid scanning the string for character offsets.
        return substring(text.cast("binary"), position, length).cast("string")

    def extract_int(position: int, length: int) -> Column:
        return extract_text(position, length).try_cast("int")

    month = find_in_set(lower(extract_text(6, 3)), lit(_MONTHS))
    is_pm = extract_text(-2, 1).isin("P", "p").cast("int")
    hour = extract_int(-11, 2) % 12 + 12 * is_pm
    ts = try_make_timestamp_ntz(
        extract_int(1, 4),
        month,
        extract_int(10, 2),
        hour,
        extract_int(-8, 2),
        extract_int(-5, 2),
    )
    return when(text.rlike(_FEED_TIME), ts)


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp with optional milliseconds and offset to UTC, or null if invalid."""
    local_ts = regexp_replace(text, rf"(?:Z|{_ISO_OFFSET})\z", "").try_cast(
        "timestamp_ntz"
    )
    offset_text = substring(text, -6, 6)
    utc_offset = when(
        offset_text.rlike(_ISO_OFFSET), offset_text.try_cast("interval hour to minute")
    )
    return when(
        text.rlike(_ISO_TIME), local_ts - coalesce(utc_offset, lit(timedelta(0)))
    )


def parse_zulu_time(text: Column) -> Column:
    """Parse an ISO timestamp that ends in `Z`, returning null if it is invalid."""
    ts = substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    return when(text.rlike(_ZULU_TIME), ts)


def format_zulu_time(ts: Column) -> Column:
    return concat(translate(ts.cast("string"), " ", "T"), lit("Z"))


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def monday(day: date) -> date:
    return day - timedelta(days=day.weekday())


def add_months(ts: datetime, months: int) -> datetime:
    """Add calendar months, clamping the day to the last day of the target month."""
    year, month = divmod(ts.year * 12 + ts.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return ts.replace(year=year, month=month + 1, day=min(ts.day, last_day))
