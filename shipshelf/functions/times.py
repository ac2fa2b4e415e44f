"""Exact timestamp arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = timedelta(seconds=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def floor_to_units(microseconds: Column, unit: timedelta = SECOND) -> Column:
    """Convert microseconds to a whole number of ``unit`` intervals, rounding towards negative infinity."""
    unit_micros = lit(to_micros(unit))
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed whole seconds from ``start`` to ``end``, rounding towards negative infinity."""
    return floor_to_units(micros_between(start, end))


def add_duration(timestamp: Column, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp``, treating a day as exactly 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def window_start(timestamp: Column, window_duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    return timestamp_micros(
        floor_to_units(unix_micros(timestamp), window_duration)
        * to_micros(window_duration)
    )


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor_to_units(unix_micros(timestamp), DAY).cast("int"))
