"""Date and time expressions that are independent of the session time zone."""

import re
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    make_dt_interval,
    regexp_replace,
    substring,
    trunc,
    try_to_date,
    weekday,
    when,
    window,
)

from cadencia.functions.columns import ColumnOrName, as_column

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# yyyy-MM-dd, optionally followed by a space or a T and a time of day. Year 0000 is rejected.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?:[ T]|\z)"


def parse_event_date(text: ColumnOrName, date_format: str | None = None) -> Column:
    """Parse `text` as a date, discarding the time of day. Invalid dates become null.

    Text that does not start with an ISO date needs a Spark datetime pattern in `date_format`.
    """
    text = as_column(text)
    if date_format:
        return try_to_date(text, date_format)
    return when(text.rlike(ISO_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def parse_numeric_date(text: ColumnOrName, date_format: str) -> Column:
    """Parse a date with delimited yyyy, MM and dd fields in any order, such as dd/MM/yyyy.

    The text is rewritten as ISO and passed to `parse_event_date`. Unlike Spark's datetime
    patterns, the format must match exactly, so this can be used for format detection.
    """
    regex = re.sub(
        "yyyy|MM|dd", lambda m: rf"(?<{m[0]}>\d{{{len(m[0])}}})", re.escape(date_format)
    )
    iso_text = regexp_replace(text, rf"\A{regex}", "${yyyy}-${MM}-${dd}")
    return when(as_column(text).rlike(rf"\A{regex}"), parse_event_date(iso_text))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def day_name(day: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday(day))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing `day`."""
    return trunc(day, "week")


def to_local_time(timestamp: ColumnOrName, offset_minutes: ColumnOrName) -> Column:
    """Convert a UTC timestamp to the viewer's local time using the given offset."""
    return as_column(timestamp) + make_dt_interval(mins=as_column(offset_minutes))


def epoch() -> Column:
    """Return the Unix epoch (1970-01-01 00:00:00) as a `timestamp_ntz`."""
    return lit("1970-01-01").cast("timestamp_ntz")


def time_window_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the timestamp's tumbling window. Null-timestamp rows are dropped."""
    return window(timestamp, f"{duration // timedelta(microseconds=1)} microseconds")[
        "start"
    ]
