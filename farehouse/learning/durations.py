"""Predict trip duration from features available at pickup.

Traffic, weather and neighbourhood have multiplicative effects on duration, so the model is
log-linear. This also limits the influence of outliers, such as a meter left running.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.learning.features import fit, pickup_features, score
from farehouse.operators.staging import DEFAULT_RULES

# Assumed speed when there is no training data.
FALLBACK_MPH = 12.0


def fit_durations(trips_df: DataFrame, reg_param: float = 1e-3) -> PipelineModel | None:
    """Fit a ridge regression of log duration on trips joined with weather.

    ``reg_param`` shrinks rare zones towards the mean. For up to about two thousand zones, MLlib
    builds the normal equations in a single pass.
    """
    ridge = LinearRegression(regParam=reg_param, standardization=False)
    return fit(ridge, trips_df, pickup_features(), label=F.log("trip_minutes"))


def predict_durations(model: PipelineModel | None, trips_df: DataFrame) -> DataFrame:
    """Add a ``predicted_minutes`` column, clamped to the valid trip duration range."""
    if model is None:
        scored_df = trips_df
        minutes = F.col("trip_distance") / FALLBACK_MPH * 60
    else:
        scored_df = score(model, trips_df, pickup_features())
        minutes = F.exp("prediction")
    min_minutes = F.lit(DEFAULT_RULES.min_minutes)
    max_minutes = F.lit(DEFAULT_RULES.max_minutes)
    clamped_minutes = F.least(F.greatest(minutes, min_minutes), max_minutes)
    return scored_df.select(
        *trips_df.columns, clamped_minutes.alias("predicted_minutes")
    )
