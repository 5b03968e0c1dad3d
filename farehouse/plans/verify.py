"""Data quality checks for a built warehouse."""

from __future__ import annotations

import logging
from functools import cache

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from farehouse.errors import ChecksFailed
from farehouse.operators.checks import (
    Check,
    count_failures,
    count_key_failures,
    trip_assertions,
    flag_orphaned_keys,
)
from farehouse.operators.dimensions import PAYMENT_TYPES
from farehouse.operators.incremental import incremental_slice
from farehouse.operators.relational import union_all
from farehouse.plans.models import Models

log = logging.getLogger(__name__)

TRIP_MODELS = ("stg_yellow_trips", "fact_trips")

# Primary keys, which must be unique and non-null.
KEYS = (
    ("stg_zones", "zone_id"),
    ("stg_weather", "weather_hour"),
    ("fact_trips", "trip_id"),
    ("dim_zone", "zone_id"),
    ("dim_date", "date_id"),
    ("dim_payment", "payment_type_id"),
    ("dim_weather", "weather_hour"),
    ("mart_weather_impact", "weather_category"),
)

# Maps each fact table foreign key to the dimension key it references. Weather is optional.
FOREIGN_KEYS = {
    "pickup_zone_id": ("dim_zone", "zone_id"),
    "dropoff_zone_id": ("dim_zone", "zone_id"),
    "payment_type_id": ("dim_payment", "payment_type_id"),
    "pickup_date": ("dim_date", "date_id"),
}


def get_dimension_keys(models: Models) -> dict[str, DataFrame]:
    """Return the referenced dimension's key values for each fact table foreign key."""
    return {
        column: models[parent].select(key)
        for column, (parent, key) in FOREIGN_KEYS.items()
    }


def run_checks(models: Models, since: str | None = None) -> DataFrame:
    """Return one row per check with its ``failures`` count and ``passed`` flag. Read-only.

    The fact table is scanned twice, once for its primary key and once for all other checks, and
    every other model once. If ``since`` is set, trips from earlier source months are skipped, so
    the cost of a monthly check does not grow with the history.
    """

    @cache
    def read_model(model: str) -> DataFrame:
        return incremental_slice(models[model], since if model in TRIP_MODELS else None)

    def not_null(column: str) -> Check:
        return Check("not_null", column, F.count_if(F.isnull(column)))

    payment_type = F.col("payment_type_id")
    unknown_code_count = F.count_distinct(
        F.when(~payment_type.isin(*PAYMENT_TYPES), payment_type)
    )
    staging_checks = [
        not_null("trip_id"),
        not_null("pickup_datetime"),
        Check("accepted_values", "payment_type_id", unknown_code_count),
    ]
    fact_df, orphan_flags = flag_orphaned_keys(
        read_model("fact_trips"), get_dimension_keys(models)
    )
    fact_checks = [
        not_null("pickup_zone_id"),
        *(
            Check("relationships", key, F.count_if(flag))
            for key, flag in orphan_flags.items()
        ),
        *(
            Check(a.name, a.column, F.count_if(a.broken))
            for a in trip_assertions(models.rules)
        ),
    ]
    results = [
        *(count_key_failures(model, read_model(model), key) for model, key in KEYS),
        count_failures(
            "stg_yellow_trips", read_model("stg_yellow_trips"), staging_checks
        ),
        count_failures("fact_trips", fact_df, fact_checks),
    ]
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def failed_checks(models: Models, since: str | None = None) -> list[Row]:
    """Run all checks, then log and return the failures."""
    failures = sorted(run_checks(models, since).filter("not passed").collect())
    for check in failures:
        log.warning("check failed: %s", describe_failure(check))
    return failures


def require_checks(models: Models, since: str | None = None) -> None:
    """Run all checks and, if any fail, raise ``ChecksFailed`` listing every failure."""
    raise_for_failures(failed_checks(models, since))


def raise_for_failures(failures: list[Row]) -> None:
    """Raise ``ChecksFailed`` if ``failures``, a list of ``run_checks`` rows, is not empty."""
    if failures:
        raise ChecksFailed("; ".join(describe_failure(check) for check in failures))


def describe_failure(check: Row) -> str:
    """Format a ``run_checks`` row as a failure message."""
    return f"{check.check_name} on {check.model}.{check.column_name} ({check.failures} found)"
