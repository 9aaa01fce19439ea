"""A model that estimates at pickup how long a trip will take.

A linear model of the logarithm of the duration, so that a few very long trips don't
outweigh the rest. It is fitted in one pass over the trips: what comes back from the tasks is a
table of the products of its features, whose size is fixed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Places for the features; zones, hours and distance bands are hashed to them.
FEATURES = 2048
#: What is known at pickup. The distance stands for the length of the planned route.
KNOWN_AT_PICKUP = ["pu_location_id", "do_location_id", "tpep_pickup_datetime", "trip_distance"]

FEATURE_SQL = """
SELECT *, LN(trip_distance) AS log_distance, CAST(FLOOR(4 * LN(trip_distance)) AS INT) AS distance_band,
       CAST(pu_location_id AS STRING) AS pickup_zone, CAST(do_location_id AS STRING) AS dropoff_zone,
       CAST(HOUR(tpep_pickup_datetime) + 24 * CAST(WEEKDAY(CAST(tpep_pickup_datetime AS DATE)) >= 5 AS INT) AS STRING) AS day_hour
FROM __THIS__
"""


def fit_duration_model(trips: DataFrame, path: str) -> None:
    """Fit the model to staged ``trips`` and save it at ``path``, a new folder."""
    hashed = FeatureHasher(
        inputCols=["log_distance", "distance_band", "pickup_zone", "dropoff_zone", "day_hour"],
        categoricalCols=["distance_band"], outputCol="features", numFeatures=FEATURES,
    )
    line = LinearRegression(labelCol="log_duration", predictionCol="log_estimate", solver="normal", regParam=1e-4)
    known = trips.select(*KNOWN_AT_PICKUP, F.log1p("trip_duration").alias("log_duration"))
    Pipeline(stages=[SQLTransformer(statement=FEATURE_SQL), hashed, line]).fit(known).save(path)


def estimated_durations(trips: DataFrame, path: str) -> DataFrame:
    """``trips`` with ``predicted_duration`` in minutes, by the model saved at ``path``."""
    estimate = F.greatest(F.expm1("log_estimate"), F.lit(0.0))
    return PipelineModel.load(path).transform(trips).select(*trips.columns, estimate.alias("predicted_duration"))
