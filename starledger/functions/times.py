"""Timestamp parsing and formatting. All functions use UTC regardless of the session time zone."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    format_string,
    greatest,
    hour,
    lit,
    minute,
    second,
    struct,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from starledger.functions.text import matches_fully

MINUTE = 60
HOUR = 3_600
DAY = 86_400

EPOCH_MILLIS = "epoch_millis"
STAGE_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Date formats accepted by the review index, in addition to epoch milliseconds.
CALENDAR_FORMATS = (
    "yyyy/MM/dd HH:mm:ss",
    "yyyy/MM/dd HH:mm:ss.SSS",
    "yyyy/MM/dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd",
)


def is_epoch_seconds(text: Column) -> Column:
    """Return whether ``text`` is valid epoch seconds: one to ten ASCII digits only."""
    return matches_fully(text, "[0-9]{1,10}")


def from_epoch_seconds(text: Column) -> Column:
    """Parse an epoch seconds string into a timestamp, returning null if it is invalid."""
    return when(is_epoch_seconds(text), timestamp_seconds(text.try_cast("long")))


def _matches_date_format(text: Column, date_format: str) -> Column:
    pattern = re.sub("[A-Za-z]", "[0-9]", date_format.replace(".", r"\."))
    return matches_fully(text, f"(?!0000){pattern}")


def _parse_calendar_timestamp(text: Column) -> Column:
    datetime_text = when(text.contains(" "), text).otherwise(
        concat(text, lit(" 00:00:00"))
    )
    return concat(translate(datetime_text, "/", "-"), lit("Z")).try_cast(
        "timestamp_ltz"
    )


def parse_staging_timestamp(text: Column) -> Column:
    """The instant of a real date and time written exactly ``yyyy-MM-dd HH:mm:ss``, else null."""
    return when(
        _matches_date_format(text, STAGE_FORMAT), _parse_calendar_timestamp(text)
    )


def parse_document_date(text: Column) -> Column:
    """Return a ``(parsed_time, matched_format)`` struct, or null if no supported format matches."""
    calendar_format = coalesce(
        *[when(_matches_date_format(text, fmt), fmt) for fmt in CALENDAR_FORMATS]
    )
    calendar_ts = _parse_calendar_timestamp(text)
    millis_ts = timestamp_millis(
        when(matches_fully(text, "-?[0-9]{1,13}"), text.try_cast("long"))
    )

    def build_result(timestamp: Column, format_name: Column) -> Column:
        result = struct(
            timestamp.alias("parsed_time"), format_name.alias("matched_format")
        )
        return when(format_name.isNotNull() & timestamp.isNotNull(), result)

    return coalesce(
        build_result(millis_ts, lit(EPOCH_MILLIS)),
        build_result(calendar_ts, calendar_format),
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of ``period_seconds`` from the epoch to ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its UTC minute, hour or other fixed period."""
    return timestamp_seconds(period_number(timestamp, period_seconds) * period_seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def review_month() -> Column:
    """Derive ``review_month`` by truncating ``review_date_time`` to the first day of its UTC month."""
    return trunc(to_utc_date("review_date_time"), "month").alias("review_month")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """``instant`` written ``yyyy-MM-dd HH:mm:ss``, followed by a fraction if it has one."""
    return to_utc_ntz(timestamp).cast("string")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a string produced by :func:`format_utc_timestamp`."""
    return concat(text, lit("Z")).cast("timestamp_ltz")


def format_log_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` for log lines, day first and without zero padding: ``1/4/2024 0:7:59``."""
    utc_ts = to_utc_ntz(timestamp)
    extractors = (dayofmonth, F.month, F.year, hour, minute, second)
    return format_string(
        "%d/%d/%d %d:%d:%d", *[extract(utc_ts) for extract in extractors]
    )


def shift_month(month: dt.date, offset: int) -> dt.date:
    """Return the first day of the month ``offset`` months after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return dt.date(year, month_index + 1, 1)


def start_of_day(day: dt.date) -> Column:
    """Return the timestamp of midnight UTC on ``day``."""
    return timestamp_seconds(lit(calendar.timegm(day.timetuple())))


def is_reviewed_in_months(
    first_month: dt.date, last_month: dt.date | None = None
) -> Column:
    """Return whether ``review_date_time`` is in ``first_month`` (through ``last_month``, if given).

    Uses a simple range predicate so Parquet scans can skip files and row groups via pushdown.
    """
    start = shift_month(first_month, 0)
    end = shift_month(last_month or first_month, 1)
    review_ts = col("review_date_time")
    return (review_ts >= start_of_day(start)) & (review_ts < start_of_day(end))


def recency_weight(
    timestamp: Column | str, as_of_date: dt.date, half_life_days: float
) -> Column:
    """Return an exponential decay weight: 1 at ``as_of_date``, halved per half-life of age, never 0."""
    age_seconds = unix_seconds(start_of_day(as_of_date)) - unix_seconds(timestamp)
    return greatest(F.pow(0.5, age_seconds / (half_life_days * DAY)), lit(1e-12))
