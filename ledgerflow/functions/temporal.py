"""Date and timestamp parsing. Values without a time zone are treated as UTC, regardless of the session time zone."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.columns import ColumnOrName, column

DATE_PATTERN = "yyyy-MM-dd"
TIMESTAMP_PATTERN = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86_400

_LENIENT_DATE_PATTERN = r"\A\d{4}-\d\d?-\d\d?"
_LENIENT_DATETIME_PATTERN = _LENIENT_DATE_PATTERN + r"[ T]\d\d?:\d\d?"


def parse_date(
    text: ColumnOrName, pattern: str = DATE_PATTERN, strict: bool = False
) -> Column:
    """Parse a date that matches ``pattern`` exactly. Invalid input returns null, or fails the job if ``strict``."""
    text = column(text)
    if pattern == DATE_PATTERN:
        # A regex check plus a cast is faster than the pattern parser.
        parsed = F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
    else:
        date = F.try_to_date(text, pattern)
        parsed = F.when(_has_unsigned_year(date), date)
    return _raise_if_unparsed(parsed, text, pattern) if strict else parsed


def parse_timestamp(
    text: ColumnOrName, pattern: str = TIMESTAMP_PATTERN, strict: bool = False
) -> Column:
    """Parse a timestamp that matches ``pattern`` exactly. Invalid input returns null, or fails the job if ``strict``."""
    text = column(text)
    if pattern == TIMESTAMP_PATTERN:
        parsed = F.when(
            text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"),
            _append_suffix(text, "Z").try_cast("timestamp"),
        )
    elif pattern == DATE_PATTERN:
        parsed = F.timestamp_seconds(
            F.unix_date(parse_date(text)).cast("long") * SECONDS_PER_DAY
        )
    else:
        zoned_text, zoned_pattern = (
            (text, pattern)
            if _has_timezone_field(pattern)
            else (_append_suffix(text, "Z"), pattern + "X")
        )
        timestamp = F.try_to_timestamp(zoned_text, F.lit(zoned_pattern))
        parsed = F.when(_has_unsigned_year(utc_date(timestamp)), timestamp)
    return _raise_if_unparsed(parsed, text, pattern) if strict else parsed


def parse_loose_timestamp(text: ColumnOrName) -> Column:
    """Parse year-month-day with optional zero padding, time, fractional seconds and zone. Other input returns null.

    A plain cast would also accept ``1234`` as a year and ``12:30`` as a time on the current date.
    """
    text = F.trim(column(text))
    return (
        F.when(
            text.rlike(_LENIENT_DATETIME_PATTERN + r":\d\d?(\.\d*)?\z"),
            _append_suffix(text, "Z"),
        )
        .when(
            text.rlike(_LENIENT_DATE_PATTERN + r"\z"),
            _append_suffix(text, "T00:00:00Z"),
        )
        .when(
            text.rlike(_LENIENT_DATETIME_PATTERN + r"\z"), _append_suffix(text, ":00Z")
        )
        .when(text.rlike(_LENIENT_DATETIME_PATTERN + r":[\d.]+ ?[A-Z+-]"), text)
        .when(
            text.rlike(_LENIENT_DATETIME_PATTERN + r" ?[A-Z+-]"),
            F.regexp_replace(text, _LENIENT_DATETIME_PATTERN, "$0:00"),
        )
        .try_cast("timestamp")
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column(timestamp)) / SECONDS_PER_DAY).cast("int")
    )


def resolve_run_time(run_time: datetime | None = None) -> datetime:
    """Return ``run_time`` in UTC, defaulting to the current time."""
    if run_time is None:
        return datetime.now(UTC)
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def run_time_literal(run_time: datetime | None = None) -> Column:
    """Return the result of ``resolve_run_time`` as a timestamp literal."""
    return F.lit(resolve_run_time(run_time).isoformat()).cast("timestamp")


def _append_suffix(text: Column, suffix: str) -> Column:
    return F.concat(text, F.lit(suffix))


def _has_unsigned_year(date: Column) -> Column:
    """Check that the year is 0-9999, since Spark's pattern parser also accepts signed years such as +12024."""
    return F.year(date).between(0, 9999)


def _has_timezone_field(pattern: str) -> bool:
    return re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)) is not None


def _raise_if_unparsed(parsed: Column, text: Column, pattern: str) -> Column:
    error_message = F.concat(
        F.lit("Text '"), text, F.lit(f"' does not fit the pattern {pattern}")
    )
    return F.when(text.isNotNull(), F.coalesce(parsed, F.raise_error(error_message)))
