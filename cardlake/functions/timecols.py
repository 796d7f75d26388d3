"""Time arithmetic on timestamps without zone, independent of the session zone.

Business times are ``timestamp_ntz``. Converting them through a zoned
timestamp would shift them by the session's zone rules, so distances are
taken with ``timestamp_diff`` from a fixed zone-free epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _epoch() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def floor_div(value: Column, step: int) -> Column:
    """Integer floor division of a long column by a positive constant."""
    return ((value - F.pmod(value, F.lit(step))) / F.lit(step)).cast("long")


def epoch_bucket(ts: Column, step_micros: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts`` (order-preserving)."""
    return floor_div(epoch_micros(ts), step_micros)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds, microseconds as the fraction."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / MICROS_PER_SECOND


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / MICROS_PER_HOUR
