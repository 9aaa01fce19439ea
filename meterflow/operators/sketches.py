"""Approximate summaries with stated error bounds.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``), whose
rank error is at most ``1 / accuracy`` of the group size; distinct counts use
HyperLogLog++ (``approx_count_distinct``). Both are mergeable partial
aggregates, so a busy day is summarised on the map side and only sketches are
shuffled.

Heavy pickup zones are found with exact counts: the zone domain is bounded
(a few hundred zones), so a partial aggregate already shuffles no more than
one counter per zone per task, which is what a frequency sketch would ship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import day_start, month_start

# Rank error bound of the quantile sketch is 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def daily_fare_quantiles(staged: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per pickup day: exact trip count, approximate median and 90th percentile fare."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return (
        staged.groupBy(day_start("tpep_pickup_datetime").alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("total_trips"), q.alias("q"))
        .select("trip_date", "total_trips", F.col("q")[0].alias("fare_p50"), F.col("q")[1].alias("fare_p90"))
    )


def daily_distinct_routes(staged: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per pickup day: exact trip count and estimated distinct directed zone pairs."""
    route = F.struct("pu_location_id", "do_location_id")
    return staged.groupBy(day_start("tpep_pickup_datetime").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.approx_count_distinct(route, rsd).cast("bigint").alias("distinct_routes_est"),
    )


def zone_heavy_hitters(staged: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Pickup zones holding at least ``min_share`` of their month's trips."""
    counts = staged.groupBy(month_start("tpep_pickup_datetime").alias("trip_month"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("est_trips")
    )
    month_total = F.sum("est_trips").over(Window.partitionBy("trip_month"))
    return (
        counts.withColumn("__n", month_total)
        .filter(F.col("est_trips") >= F.lit(min_share) * F.col("__n"))
        .select("trip_month", "pu_location_id", "est_trips")
    )
