"""Wall-clock time arithmetic.

``date_trunc``, ``date_format`` and ``timestamp_diff`` interpret a ``timestamp_ntz`` in the session
time zone, which shifts timestamps in the DST gap. These expressions ignore the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_CENTIMINUTE = 600_000


def minutes_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in minutes, rounded half away from zero to two decimals."""
    # Interval division rounds to whole microseconds in integer arithmetic, giving one microsecond
    # per hundredth of a minute. Casting to long keeps only whole seconds, so scale back up first.
    centiminutes = (end - start) / _MICROS_PER_CENTIMINUTE * _MICROS_PER_SECOND
    return centiminutes.cast("long") / 100.0


def micros_to_timestamp(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return (
        F.expr("timestamp_ntz '1970-01-01'") + F.expr("interval 1 microsecond") * micros
    )


def timestamp_at_hour(day: Column, hour: Column) -> Column:
    """Return the ``timestamp_ntz`` at the start of ``hour`` on ``day``."""
    return day.cast("timestamp_ntz") + F.expr("interval 1 hour") * hour


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp_at_hour(timestamp.cast("date"), F.hour(timestamp))


def month_label(timestamp: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``YYYY-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def month_start(month: Column) -> Column:
    """Return the first day of a ``YYYY-MM`` month, or null if it cannot be parsed as a date."""
    return month.try_cast("date")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column) -> Column:
    """Return whether a date or ``timestamp_ntz`` falls on a Saturday or Sunday."""
    return F.weekday(day) >= 5


def day_type(weekend_flag: Column) -> Column:
    """Map a weekend flag to its display label."""
    return F.when(weekend_flag, "Weekend").otherwise("Weekday")
