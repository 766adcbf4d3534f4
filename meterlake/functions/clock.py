"""Arithmetic on wall-clock timestamps (TIMESTAMP_NTZ), independent of the session time zone.

Spark's `date_trunc`, `date_format` and `timestampdiff` interpret their input in the session time
zone, which shifts timestamps that fall in a daylight saving time gap. These helpers avoid that.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def wall_clock(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Return a DATE literal. Plain `lit` uses Java's legacy calendar, which skips some dates."""
    return F.lit(day.isoformat()).cast("date")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide `dividend` by `divisor` using exact integer division."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_to(value: Column, unit: Column | int) -> Column:
    """Round `value` down to a multiple of `unit`."""
    return value - F.pmod(value, F.lit(unit))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return integer_divide(
        as_column(end) - as_column(start), F.expr("INTERVAL '0.000001' SECOND")
    )


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01 00:00 in wall-clock time."""
    return micros_between(wall_clock(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of `epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, wall_clock(_EPOCH))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_MINUTE


def date_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(timestamp).cast("date")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), date_of(timestamp).cast("timestamp_ntz")
    )


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's month, a cheaper grouping key than `month_label`."""
    return F.trunc(date_of(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp or date as 'yyyy-MM'."""
    return F.substring_index(date_of(timestamp).cast("string"), "-", 2)
