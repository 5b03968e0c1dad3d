"""A warehouse for taxi trips, zones and weather, built and queried with PySpark."""

from farehouse.operators.dimensions import Calendar
from farehouse.operators.staging import ValidityRules
from farehouse.plans.build import build
from farehouse.plans.ingest import ingest
from farehouse.plans.models import Models
from farehouse.plans.refresh import refresh_month
from farehouse.plans.verify import require_checks, run_checks
from farehouse.plans.warehouse import Warehouse
from farehouse.runtime import get_session
from farehouse.sources.landing import open_landing

__all__ = [
    "Calendar",
    "Models",
    "ValidityRules",
    "Warehouse",
    "build",
    "get_session",
    "ingest",
    "open_landing",
    "refresh_month",
    "require_checks",
    "run_checks",
]
