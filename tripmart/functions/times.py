"""Time column expressions. All assume a UTC session (see ``tripmart.session``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of instants in the raw layer: UTC, whole seconds.
RAW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc_text(c: Column | str) -> Column:
    """Instant to UTC text ``yyyy-MM-dd HH:mm:ss``, the fraction dropped (not rounded)."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, RAW_TIME_FORMAT)


def utc_wall_second(c: Column | str) -> Column:
    """Instant to a UTC wall-clock ``timestamp_ntz`` truncated to the second."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("second", col).cast("timestamp_ntz")


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of an instant or wall-clock value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(col)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Length of ``[start, end]`` in minutes, as a double, exact to the microsecond."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e.cast("timestamp")) - F.unix_micros(s.cast("timestamp"))) / 60e6


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Length of ``[start, end]`` in hours, as a double."""
    return minutes_between(start, end) / 60.0


def days_before(c: Column, days: int) -> Column:
    """``c`` minus ``days`` whole days, keeping the time of day."""
    return c - F.make_dt_interval(F.lit(days))
