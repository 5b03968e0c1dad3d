"""Persisted build settings for a warehouse."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date

from farehouse.errors import WriteConflict
from farehouse.operators.dimensions import DEFAULT_CALENDAR, Calendar
from farehouse.operators.staging import DEFAULT_RULES, ValidityRules
from farehouse.sources.folders import Folder


@dataclass(frozen=True)
class Settings:
    """The rules and calendar used to build the materialized models.

    During a rebuild with new settings, ``pinned`` maps each table to its last version built with
    these settings, so readers always see a consistent snapshot.
    """

    rules: ValidityRules = DEFAULT_RULES
    calendar: Calendar = DEFAULT_CALENDAR
    pinned: Mapping[str, int] | None = None

    @classmethod
    def latest(cls, folder: Folder) -> Settings | None:
        """Load the latest settings from ``folder``, or return ``None`` if there are none."""
        filenames = folder.names()
        if not filenames:
            return None
        record = json.loads(folder.read_text(filenames[-1]))
        dates = {
            name: date.fromisoformat(value)
            for name, value in record["calendar"].items()
        }
        return cls(
            ValidityRules(**record["rules"]), Calendar(**dates), record["pinned"]
        )

    def save(self, folder: Folder) -> None:
        """Atomically write these settings to ``folder`` as a new version."""
        filename = f"{len(folder.names()) + 1:010d}.json"
        try:
            folder.create_text(
                filename, json.dumps(asdict(self), default=date.isoformat)
            )
        except FileExistsError as exc:
            if Settings.latest(folder) != self:
                raise WriteConflict(f"Another job has changed {folder.path}.") from exc
