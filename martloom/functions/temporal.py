"""Date and timestamp helpers.

Timestamps are ``timestamp_ntz``. Spark's ``timestampdiff``, ``date_trunc`` and ``date_format``
convert such values using the session time zone, which shifts them around DST transitions, so the
expressions here avoid those functions.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    dayofweek,
    lit,
    month,
    regexp_extract,
    replace,
    rpad,
    trunc,
    when,
    year,
)

from martloom.functions.text import TIMESTAMP_SECOND_PATTERN

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_utc_instant(text: Column) -> Column:
    """Parse an ISO 8601 string ending in ``Z`` as a UTC ``timestamp_ntz``; null for anything else."""
    timestamp_text = regexp_extract(
        text, rf"\A({TIMESTAMP_SECOND_PATTERN}(?:\.[0-9]+)?)Z\z", 1
    )
    return timestamp_text.try_cast("timestamp_ntz")


def format_utc_instant(moment: Column) -> Column:
    """Format a UTC timestamp as ISO 8601, with six fractional digits (omitted if zero) and a ``Z`` suffix."""
    text = replace(moment.cast("string"), lit(" "), lit("T"))
    width = len("YYYY-MM-DDTHH:MM:SS.ffffff")
    return concat(
        when(text.contains("."), rpad(text, width, "0")).otherwise(text), lit("Z")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional minutes."""
    return seconds_between(start, end).cast("double") / 60


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (dayofweek(day) - 1).cast("bigint")


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or Sunday; false for null."""
    return coalesce(day_of_week(day).isin(0, 6), lit(False))


def calendar_columns(day: Column) -> list[Column]:
    """Return the marts' date dimension columns: year, month, day, day_of_week and is_weekend."""
    return [
        year(day).cast("bigint").alias("year"),
        month(day).cast("bigint").alias("month"),
        dayofmonth(day).cast("bigint").alias("day"),
        day_of_week(day).alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
    ]


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the start of its day, week (Monday), month, quarter or year."""
    if grain not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown grain: {grain!r}")
    return day if grain == "day" else trunc(day, grain)


def month_number(day: Column) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return (year(day) * 12 + month(day)).cast("bigint")
