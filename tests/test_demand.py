"""Demand reports on made-up trips, beside the comparison of whole results in SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from meterflow.operators import demand
from meterflow.plans import jobs

T0 = dt.datetime(2024, 3, 31, 23, 57)
SCHEMA = "pu_location_id long, do_location_id long, vendor_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def test_sharing_reaches_300_seconds_and_across_midnight(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    row = lambda zone, s, vendor=1, stay=600: (zone, 9, vendor, at(s), at(s + stay))
    rows = [
        row(1, 0), row(1, 300), row(1, 600.000001),  # the last is a microsecond too late
        row(2, 0), row(2, 0), row(2, 0, None), row(2, 900),  # repeats are one trip, another vendor's is not
        row(3, 0, None), row(3, 0, None),
        row(4, 0), (4, 8, 1, at(10), at(90)),  # another route
    ]
    got = {r[0]: tuple(r)[1:3] for r in demand.shareable_trips(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (3, 2), 2: (4, 3), 3: (2, 0), 4: (2, 0)}


def test_sharing_equals_all_pairs(spark):
    dice = random.Random(1)
    rows = []
    for _ in range(600):
        start = T0 + dt.timedelta(seconds=dice.randrange(0, 60_000, 50))
        rows.append((dice.randrange(3), dice.randrange(2), dice.choice([1, 2, None]), start, start + dt.timedelta(seconds=dice.choice([60, 90]))))
    near = lambda a, b: a[:2] == b[:2] and a[2:] != b[2:] and abs((a[3] - b[3]).total_seconds()) <= 300
    expected = {z: (sum(r[0] == z for r in rows), sum(r[0] == z and any(near(r, o) for o in rows) for r in rows)) for z in range(3)}
    got = {r[0]: tuple(r)[1:3] for r in demand.shareable_trips(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected


def test_days_without_trips_are_flagged(spark):
    first = dt.datetime(2024, 1, 1)
    rows = [(first + dt.timedelta(days=d, hours=5),) for d in range(42) for _ in range({35: 0, 36: 9, 37: 2}.get(d, 4))]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz")
    got = [tuple(r)[1:] for r in demand.daily_volume_alerts(trips, first, first + dt.timedelta(days=42)).orderBy("trip_date").collect()]
    assert len(got) == 42 and got[27] == (4, None, "unknown") and got[28] == (4, 4.0, "normal")
    assert got[35:38] == [(0, 4.0, "low"), (9, 4.0, "high"), (2, 4.0, "normal")]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_the_forecast_beats_the_average_and_ignores_what_comes_later(spark, data_root, new_york, scale):
    staged = jobs.staged(spark, f"{data_root}/{scale}")
    period = (jobs.LOADED_FROM, jobs.FORECAST_FROM, jobs.LOADED_UNTIL)
    rows = demand.zone_demand_forecast(staged, *period).toPandas()
    past = staged.where("tpep_pickup_datetime >= TIMESTAMP_NTZ '2024-07-01' AND tpep_pickup_datetime < TIMESTAMP_NTZ '2025-05-01'")
    means = {r[0]: r[1] / 7296 for r in past.groupBy("pu_location_id").count().collect()}
    assert len(rows) == 744 * len(means) == len(rows.drop_duplicates(["pu_location_id", "hour_start"])) and rows["forecast_trips"].min() >= 0
    misses = lambda guess: ((guess - rows["actual_trips"]) ** 2).sum()
    assert misses(rows["forecast_trips"]) < misses(rows["pu_location_id"].map(means))
    blind = demand.zone_demand_forecast(past, *period).select(F.sum("forecast_trips"), F.sum("actual_trips")).first()
    assert blind[0] == pytest.approx(rows["forecast_trips"].sum()) and blind[1] == 0
