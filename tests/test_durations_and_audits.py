"""The duration model against the plain median, and small cases of the fleet and charge audits."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.operators import audits, demand, durations
from meterflow.plans import jobs
from meterflow.session import new_run_dir

T0 = dt.datetime(2024, 3, 31, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_estimates_beat_the_median_by_a_quarter(spark, data_root, new_york, scale):
    rows = jobs.trip_duration_model(spark, f"{data_root}/{scale}").toPandas()
    pickup = "tpep_pickup_datetime >= TIMESTAMP_NTZ '2024-07-01' AND tpep_pickup_datetime < TIMESTAMP_NTZ '2025-05-01'"
    median = jobs.staged(spark, f"{data_root}/{scale}").where(pickup).agg(F.median("trip_duration")).first()[0]
    missed = (rows["predicted_duration"] - rows["trip_duration"]).abs().sum()
    assert rows["predicted_duration"].min() >= 0 and missed <= 0.75 * (median - rows["trip_duration"]).abs().sum()


def test_unknown_zones_and_very_few_trips(spark):
    schema = "pu_location_id long, do_location_id long, tpep_pickup_datetime timestamp_ntz, trip_distance double, trip_duration double"
    path = f"{new_run_dir(spark, 'test-durations')}/model"
    durations.fit_duration_model(spark.createDataFrame([(1, 2, T0, 3.0, 10.0)], schema), path)
    ahead = spark.createDataFrame([(1, 2, T0, 3.0, 1.0), (900, -5, T0, 0.1, 1.0)], schema)
    assert all(r["predicted_duration"] >= 0 for r in durations.estimated_durations(ahead, path).collect())


def test_trips_that_meet_do_not_overlap(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    rows = [
        (1, at(-7200), at(900)),  # under way before the first hour
        (1, at(900), at(1800)), (1, at(900), at(1800)), (None, at(900), at(1800)),  # a repeat, and a trip without a vendor
        (2, at(1799.5), at(3600)), (2, at(3600), at(9000)),
    ]
    trips = spark.createDataFrame(rows, "vendor_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    got = demand.active_trips_hourly(trips, T0, at(4 * 3600)).orderBy("hour_start").collect()
    assert [(r["hour_start"], r["peak_trips"]) for r in got] == [(at(h * 3600), n) for h, n in enumerate([3, 1, 1, 0])]
    assert [r["avg_trips"] for r in got] == pytest.approx([(900 + 1800 + 1800.5) / 3600, 1, 0.5, 0])


def test_exactly_twice_the_usual_fare_is_not_listed(spark):
    fares = {1: [10.0, 10.0, 10.0, 20.0, 20.01], None: [5.0, 5.0, 30.0], 3: [99.0]}
    trips = [(code, fare) for code, group in fares.items() for fare in group]
    other = ["vendor_id", "pu_location_id", "do_location_id"]
    rows = spark.createDataFrame(trips, "ratecode_id long, fare_amount double").select(
        "*", *(F.lit(1).alias(c) for c in other), F.lit(T0).alias("tpep_pickup_datetime"), F.lit(T0).alias("tpep_dropoff_datetime"),
        F.lit(2.5).alias("trip_distance"), F.lit(9.99).alias("trip_duration"),
    )
    got = audits.overcharged_trips(rows).select("ratecode_id", "fare_amount", "usual_fare", "peers").orderBy("fare_amount").collect()
    assert [tuple(r) for r in got] == [(1, 20.01, 10.0, 5), (None, 30.0, 5.0, 3)]


def test_shifts_between_loads(spark):
    stamps = [None, T0, T0 + dt.timedelta(days=30)]
    values = [[1.0, 2.0, 3.0, 4.0], [3.0, 4.0, 5.0, None], [None]]
    rows = [{"fare_amount": v, S.LOAD_STAMP: s} for s, group in zip(stamps, values) for v in group]
    raw = spark.createDataFrame([tuple(r.get(c) for c in S.RAW_COLUMNS) for r in rows], S.RAW_SCHEMA)
    got = audits.batch_value_drift(raw).where("column_name = 'fare_amount'").orderBy("_etl_extract_dt").collect()
    assert [tuple(r)[2:4] for r in got] == [(0.0, 0.25), (0.25, 1.0)]
    assert got[0]["shift"] == pytest.approx(0.5) and got[1]["shift"] is None
