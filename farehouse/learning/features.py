"""Build MLlib feature vectors from trips.

Each categorical value seen in training gets its own coefficient. Unseen values, such as a new zone,
share one extra index, which regularization leaves at the mean.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.times import is_weekend
from farehouse.operators.relational import join_dimension
from farehouse.runtime import cached


@dataclass(frozen=True)
class CategoricalFeature:
    """A column to one-hot encode, with null treated as a category."""

    value: Column


Features = Mapping[str, Column | CategoricalFeature]


def with_weather(fact_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Add the ``weather_category`` of each trip's pickup hour, or null if it was not observed."""
    categories_df = weather_df.selectExpr(
        "weather_hour as pickup_hour", "weather_category"
    )
    return join_dimension(fact_df, categories_df, "pickup_hour")


def pickup_features() -> Features:
    """Return the features available at pickup: distance, origin, destination, time and weather."""
    pickup_time = F.col("pickup_datetime")
    log_miles = F.log("trip_distance")
    return {
        "miles": log_miles,
        "miles_squared": log_miles * log_miles,
        "time_slot": CategoricalFeature(
            F.hour(pickup_time) + is_weekend(pickup_time).cast("int") * 24
        ),
        "weather": CategoricalFeature(F.col("weather_category")),
        "from_zone": CategoricalFeature(F.col("pickup_zone_id")),
        "to_zone": CategoricalFeature(F.col("dropoff_zone_id")),
    }


def fit(
    estimator: Estimator, trips_df: DataFrame, features: Features, label: Column
) -> PipelineModel | None:
    """Fit the feature encoders and ``estimator`` on ``trips_df``, or return ``None`` if empty."""
    categorical_cols = [
        name
        for name, feature in features.items()
        if isinstance(feature, CategoricalFeature)
    ]
    index_cols = [f"{name}_index" for name in categorical_cols]
    one_hot_cols = {name: f"{name}_flags" for name in categorical_cols}
    stages = [
        StringIndexer(
            inputCols=categorical_cols, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=index_cols, outputCols=list(one_hot_cols.values()), dropLast=False
        ),
        VectorAssembler(
            inputCols=[one_hot_cols.get(n, n) for n in features], outputCol="features"
        ),
        estimator,
    ]
    with cached(
        trips_df.select(
            *_build_input_columns(features), label.cast("double").alias("label")
        )
    ) as train_df:
        return None if train_df.isEmpty() else Pipeline(stages=stages).fit(train_df)


def score(model: PipelineModel, trips_df: DataFrame, features: Features) -> DataFrame:
    """Add the output columns of ``model``, which must have been fitted on the same ``features``."""
    return model.transform(trips_df.select("*", *_build_input_columns(features)))


def _build_input_columns(features: Features) -> list[Column]:
    return [
        (
            F.ifnull(feature.value.cast("string"), F.lit("none")).alias(name)
            if isinstance(feature, CategoricalFeature)
            else F.zeroifnull(feature.cast("double")).alias(name)
        )
        for name, feature in features.items()
    ]
