"""Exact arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone.

Durations are integer microseconds throughout the library, e.g. ``10 * SECOND``.
"""

from time import time_ns

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def now() -> int:
    """Return the current epoch microseconds, truncated to milliseconds to match log timestamps."""
    return time_ns() // 1_000_000 * MILLISECOND


def interval(duration: int) -> Column:
    """Convert a duration in microseconds to an interval literal."""
    return F.expr(f"INTERVAL {duration} MICROSECONDS")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return F.call_function(
        "div", F.call_function("`-`", timestamp, F.expr(_EPOCH)), interval(1)
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the epoch to a timestamp."""
    return F.expr(_EPOCH) + interval(1) * micros


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: Column | str, duration: int) -> Column:
    """Return the index of the epoch-aligned period ``[start, end)`` containing the timestamp."""
    return floor_div(to_micros(timestamp), duration)


def period_start(timestamp: Column | str, duration: int) -> Column:
    return from_micros(period_index(timestamp, duration) * duration)


def period_end(timestamp: Column | str, duration: int) -> Column:
    return from_micros((period_index(timestamp, duration) + 1) * duration)


def micros_to_millis(duration: Column) -> Column:
    """Convert a duration from microseconds to milliseconds, truncating towards zero."""
    return F.call_function("div", duration, F.lit(MILLISECOND))


def millis_between(start: Column | str, end: Column | str) -> Column:
    return micros_to_millis(to_micros(end) - to_micros(start))


def format_timestamp_millis(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSS`` without the time zone conversion of ``date_format``."""
    seconds = F.substring_index(timestamp.cast("string"), ".", 1)
    millis = micros_to_millis(F.pmod(to_micros(timestamp), F.lit(SECOND)))
    return F.concat(seconds, F.lit("."), F.lpad(millis.cast("string"), 3, "0"))
