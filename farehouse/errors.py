"""Errors that callers are expected to handle."""

from __future__ import annotations


class FarehouseError(Exception):
    """Base class for all farehouse errors."""


class InvalidMonth(FarehouseError, ValueError):
    """A month is not in ``YYYY-MM`` format."""


class FileRefused(FarehouseError):
    """A landed file failed validation. The message gives the reason."""


class FolderMissing(FarehouseError):
    """An input folder does not exist."""


class TableMissing(FarehouseError):
    """A stored table was read before anything was written to it."""


class WriteConflict(FarehouseError):
    """Two writers tried to commit the same version of a table."""


class RulesChanged(FarehouseError):
    """An update would mix rows validated under different rules."""


class ChecksFailed(FarehouseError):
    """At least one data quality check found invalid rows."""


class NotConverged(FarehouseError):
    """An iterative fit failed to converge and produced no result."""
