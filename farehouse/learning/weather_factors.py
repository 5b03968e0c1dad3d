"""Estimate each weather category's demand multiplier, controlling for season and time of day.

Hourly trips are modelled as Poisson, with mean = month x (hour of day, day type) x category. Given
the other factors, a month's maximum-likelihood factor is the one that reproduces its total, so the
month effects can be profiled out. For each Newton step, Spark sums the per-month equations for the
53 remaining effects. Only that small system is solved on the driver, regardless of history length.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.errors import NotConverged
from farehouse.operators.dimensions import MILD, WEATHER_CATEGORIES
from farehouse.runtime import distribute_package, stored

_TIME_SLOTS = 48
_NUM_EFFECTS = _TIME_SLOTS + len(WEATHER_CATEGORIES)
_CONVERGENCE_TOLERANCE = 1e-6
# Drop a zero-trip stratum once its rate is this small relative to every stratum with trips.
_ZERO_TOLERANCE = 1e-9


def estimate_weather_factors(
    strata: DataFrame, baseline: str = MILD, max_steps: int = 200
) -> DataFrame:
    """Return hours, trips and the maximum-likelihood ``demand_factor`` for each weather category.

    ``strata`` comes from ``reports.weather.demand_strata``. The factor is relative to ``baseline``.
    It is 0 for a category without trips, and null if the category is confounded with month or time
    of day. Raises ``NotConverged`` if the fit does not converge within ``max_steps`` iterations.
    """
    category_index = F.array_position(
        F.lit(list(WEATHER_CATEGORIES)), F.col("weather_category")
    )
    effect_indices = {
        "slot": F.col("hour_of_day") + 24 * F.col("is_weekend").cast("int"),
        "category": _TIME_SLOTS - 1 + category_index,
    }
    strata = stored(strata.withColumns(effect_indices))
    factor = F.lit(None).cast("double")
    for name, value in _fit_factors(strata, baseline, max_steps).items():
        factor = F.when(F.col("weather_category") == name, value).otherwise(factor)
    totals = strata.groupBy("weather_category").agg(
        F.sum("hours").alias("hours"), F.sum("trips").alias("trips")
    )
    return totals.withColumn(
        "demand_factor", F.when(F.col("trips") == 0, 0.0).otherwise(factor)
    )


def _fit_factors(strata: DataFrame, baseline: str, max_steps: int) -> dict[str, float]:
    """Return the demand factor for each identifiable category."""
    trip_totals = _sum_over_months(
        strata, lambda month: month["trips"].to_numpy() @ _design_matrix(month)
    )
    baseline_index = _TIME_SLOTS + WEATHER_CATEGORIES.index(baseline)
    if not trip_totals.size or not trip_totals[0, baseline_index]:
        return {}
    effects = _fit_poisson(
        strata, np.where(trip_totals[0] > 0, 0.0, -np.inf), max_steps
    )

    # A ratio is identifiable if it is the same for all effects that give the same fitted means.
    identifiability = _sum_over_months(
        strata, partial(_identifiability_matrix, effects)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(identifiability)
    null_space = eigenvectors[:, eigenvalues < 1e-7]
    return {
        name: float(np.exp(effects[index] - effects[baseline_index]))
        for index, name in enumerate(WEATHER_CATEGORIES, _TIME_SLOTS)
        if np.allclose(null_space[index], null_space[baseline_index], atol=1e-6)
    }


def _fit_poisson(strata: DataFrame, effects: np.ndarray, max_steps: int) -> np.ndarray:
    """Fit the log effects with damped Newton steps that change each effect by at most 1."""
    for _ in range(max_steps):
        sums = _sum_over_months(strata, partial(_newton_terms, effects))
        gradient = sums[0]
        fitted = sums[1]
        hessian = sums[2:]
        # Precondition the system, since trip counts per level can range from a few to billions.
        scale = np.sqrt(np.where(fitted > 0, fitted, 1.0))
        eigenvalues, eigenvectors = np.linalg.eigh(hessian / np.outer(scale, scale))
        nonzero = eigenvalues > 1e-13
        step = (
            eigenvectors[:, nonzero]
            @ (gradient / scale @ eigenvectors[:, nonzero] / eigenvalues[nonzero])
            / scale
        )
        step_norm = np.abs(step).max()
        effects = effects + step / max(step_norm, 1.0)
        if step_norm < _CONVERGENCE_TOLERANCE:
            return effects
    raise NotConverged(f"The weather factors have not settled after {max_steps} steps.")


def _sum_over_months(
    strata: DataFrame, matrix_func: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Sum per-month matrices with one column per effect. A month has at most 240 strata."""

    def compute_matrix_entries(month: pa.Table) -> pa.Table:
        values = matrix_func(month).ravel()
        return pa.table({"position": np.arange(len(values)), "value": values})

    distribute_package(strata.sparkSession)
    monthly_entries = strata.groupBy("month").applyInArrow(
        compute_matrix_entries, "position long, value double"
    )
    sums = (
        monthly_entries.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    return sums.sort_by("position")["value"].to_numpy().reshape(-1, _NUM_EFFECTS)


def _design_matrix(month: pa.Table) -> np.ndarray:
    return sum(
        np.eye(_NUM_EFFECTS)[month[name].to_numpy()] for name in ("slot", "category")
    )


def _expected_shares(effects: np.ndarray, month: pa.Table) -> np.ndarray:
    """Return each stratum's expected share of the month's trips.

    With sparse data the optimum can lie at infinity, where some zero-trip strata have zero mean.
    They carry no information about the remaining effects and are dropped as their means vanish.
    """
    rates = np.exp(
        effects[month["slot"].to_numpy()] + effects[month["category"].to_numpy()]
    )
    has_trips = month["trips"].to_numpy() > 0
    is_active = has_trips | (
        rates > _ZERO_TOLERANCE * rates[has_trips].min(initial=np.inf)
    )
    weights = is_active * rates * month["hours"].to_numpy()
    return weights / (weights.sum() or 1.0)


def _newton_terms(effects: np.ndarray, month: pa.Table) -> np.ndarray:
    """Stack the month's log-likelihood gradient, fitted trips and negative Hessian row-wise."""
    design = _design_matrix(month)
    shares = _expected_shares(effects, month)
    trips = month["trips"].to_numpy()
    means = trips.sum() * shares
    centred = design - shares @ design
    return np.vstack(
        [(trips - means) @ centred, means @ design, centred.T * means @ centred]
    )


def _identifiability_matrix(effects: np.ndarray, month: pa.Table) -> np.ndarray:
    """Return a matrix whose null space is the effect changes this month cannot identify."""
    active_rows = _design_matrix(month)[_expected_shares(effects, month) > 0]
    differences = np.diff(active_rows, axis=0)
    return differences.T @ differences
