"""Predict which card trips get a generous tip. Tip and total are excluded from the features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.errors import NotConverged
from farehouse.learning.features import (
    CategoricalFeature,
    Features,
    fit,
    pickup_features,
    score,
)
from farehouse.operators.dimensions import CARD_PAYMENT
from farehouse.operators.relational import join_dimension

GENEROUS_TIP_RATIO = 0.25


def label_card_trips(
    trips: DataFrame, zones: DataFrame, min_tip_ratio: float = GENEROUS_TIP_RATIO
) -> DataFrame:
    """Filter to trips paid by card and add the boolean label ``generous``.

    Also adds ``pickup_area`` (borough and service zone), a fallback feature for sparse zones.
    """
    areas = zones.select(
        F.col("zone_id").alias("pickup_zone_id"),
        F.to_json(F.array("borough", "service_zone")).alias("pickup_area"),
    )
    card_trips = trips.filter(F.col("payment_type_id") == CARD_PAYMENT)
    labelled = card_trips.withColumn("generous", F.col("tip_pct") >= min_tip_ratio)
    return join_dimension(labelled, areas, "pickup_zone_id")


def fit_tips(
    trips: DataFrame, reg_param: float = 3e-4, max_steps: int = 1000
) -> PipelineModel | None:
    """Fit a logistic regression on the output of ``label_card_trips`` joined with weather.

    ``reg_param`` is the L2 penalty, which shrinks rare zones towards their area. Raises
    ``NotConverged`` if the fit does not converge within ``max_steps`` iterations.
    """
    estimator = LogisticRegression(
        family="binomial",
        regParam=reg_param,
        standardization=False,
        maxIter=max_steps,
        tol=1e-4,
    )
    model = fit(estimator, trips, _tip_features(), label=F.col("generous"))
    if model and model.stages[-1].summary.totalIterations >= max_steps:
        raise NotConverged(f"The tip model has not settled after {max_steps} steps.")
    return model


def predict_tips(model: PipelineModel | None, trips: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of a generous tip, or 0.5 if ``model`` is ``None``."""
    if model is None:
        return trips.withColumn("probability", F.lit(0.5))
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return score(model, trips, _tip_features()).select(*trips.columns, probability)


def _tip_features() -> Features:
    return {
        **pickup_features(),
        "fare": F.log("fare_amount"),
        "minutes": F.log("trip_minutes"),
        "has_tolls": F.col("tolls_amount") > 0,
        "in_company": F.col("passenger_count") > 1,
        "area": CategoricalFeature(F.col("pickup_area")),
    }
