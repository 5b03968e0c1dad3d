"""Decimal semantics for amounts stored as doubles.

Fares and distances are decimal quantities: a mean of 10.015 must round to 10.02, and a sum must not
depend on row order. Casting every value to ``decimal`` achieves this but costs several times as
much as the scan, so these helpers use plain double arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A few ULPs: enough to correct a tie that floating-point error left just below the midpoint,
# but too small to affect the first 14 significant digits.
_ROUNDING_CORRECTION = 1 + 4e-15

# Spark formats doubles in this magnitude range without scientific notation.
_PLAIN_RANGE = (1e-3, 1e7)

# Enough optional decimal places for the smallest double.
_PLAIN_PATTERN = "0." + "#" * 340


def round_half_away(value: Column, places: int = 0) -> Column:
    """Round ``value`` to ``places`` decimal places, with ties away from zero.

    ``F.round`` would round 1.65 / 8 down, because it evaluates to 0.2062499... instead of 0.20625.
    """
    scale = 10.0**places
    # Adding zero turns -0.0 into 0.0.
    return F.rint(value * (scale * _ROUNDING_CORRECTION)) / scale + 0.0


def to_fixed_point(column: str, places: int = 2) -> Column:
    """Scale ``column`` to fixed-point units, such as dollars to cents with the default ``places``.

    Doubles add integers exactly up to 2**53 and never overflow. A value with more decimal places
    keeps its fractional part, so setting ``places`` too low does not truncate it.
    """
    scale = 10.0**places
    scaled = F.col(column) * scale
    rounded = F.rint(scaled)
    return F.when(rounded / scale == F.col(column), rounded).otherwise(scaled)


def exact_sum(column: str, places: int = 2) -> Column:
    """Return the order-independent sum of a column with ``places`` decimal places."""
    return F.sum(to_fixed_point(column, places)) / 10.0**places


def exact_mean(column: str, places: int = 2) -> Column:
    """Return the order-independent mean of a column with ``places`` decimal places."""
    return F.avg(to_fixed_point(column, places)) / 10.0**places


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is null or zero."""
    return F.try_divide(part * 100.0, total)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or zero."""
    return percent(current - previous, previous)


def format_plain_decimal(value: Column) -> Column:
    """Format a double in its shortest form without an exponent: ``7``, ``0.5``, ``10000000``."""
    lower, upper = _PLAIN_RANGE
    magnitude = F.abs(value)
    # format_number alone would work, but the casts handle nearly every row and are twice as fast.
    return (
        F.when(
            (magnitude < upper) & (value == F.rint(value)),
            value.cast("long").cast("string"),
        )
        .when((magnitude < upper) & (magnitude >= lower), value.cast("string"))
        .otherwise(F.call_function("format_number", value, F.lit(_PLAIN_PATTERN)))
    )
