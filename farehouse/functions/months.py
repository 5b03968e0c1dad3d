"""Helpers for ``YYYY-MM`` months, the granularity at which files are delivered and replaced."""

from __future__ import annotations

import re
from datetime import date

from farehouse.errors import InvalidMonth

MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"
_MONTH_NAMES = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)


def validate_month(month: str | None) -> str:
    """Validate and return ``month``. Folder names and filters need it to be exactly ``YYYY-MM``."""
    if month is None or not re.fullmatch(MONTH_PATTERN, month):
        raise InvalidMonth(f"{month!r} is not a month written as YYYY-MM")
    return month


def month_name(month: str) -> str:
    """Return the lowercase English abbreviation of ``month``, regardless of locale."""
    return _MONTH_NAMES[int(validate_month(month)[-2:]) - 1]


def months_before(day: date, num_months: int) -> str:
    """Return the ``YYYY-MM`` month that is ``num_months`` before the month of ``day``."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - num_months, 12)
    return f"{year:04d}-{month_index + 1:02d}"
