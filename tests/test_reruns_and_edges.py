"""Replayed loads, NULL-safe merges, stored check outcomes and odd inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.operators.regression import least_squares_fit
from meterflow.plans import raw_load
from meterflow.plans import staging_build as sb
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.conform import stamp_load


def _trips(spark, keys, stamp):
    fields = {f.name: f.dataType for f in S.RAW_SCHEMA.fields if f.name != S.LOAD_STAMP}
    rows = spark.createDataFrame(keys, "VendorID int, tpep_pickup_datetime string, tpep_dropoff_datetime string")
    typed = [F.col(n).cast(t).alias(n) if n in rows.columns else F.lit(None).cast(t).alias(n) for n, t in fields.items()]
    return stamp_load(rows.select(*typed), stamp).select(*S.RAW_SCHEMA.names)


MAY, JUNE = dt.datetime(2024, 5, 1), dt.datetime(2024, 6, 1)


def test_replaying_an_earlier_load_changes_nothing(spark):
    raw = Warehouse.fresh(spark, "replay").raw
    first = _trips(spark, [(None, "2024-04-01 08:00:00", "2024-04-01 08:10:00"), (1, None, None)], MAY)
    second = _trips(spark, [(2, "2024-05-01 08:00:00", "2024-05-01 08:10:00")], JUNE)
    for batch, stamp in ((first, MAY), (second, JUNE), (first, MAY), (second, JUNE)):
        raw_load.ingest(raw, batch, stamp)
    assert raw.read().count() == 3


def test_null_safe_load_finds_stored_trips_without_a_pickup(spark):
    raw = Warehouse.fresh(spark, "null-safe").raw
    keys = [(1, None, "2024-04-01 08:10:00"), (1, "2024-04-01 08:00:00", None)]
    for stamp in (MAY, JUNE):
        raw_load.ingest(raw, _trips(spark, keys, stamp), stamp, null_safe=True)
    assert raw.read().count() == 2


def test_failed_checks_are_stored_and_hold_the_views_back(spark, data_root):
    wh = Warehouse.fresh(spark, "checks")
    sb.full_build(wh.staging, spark.read.parquet(f"{data_root}/sf0.001/raw_trips.parquet"))
    result = sb.check_and_publish(spark, wh)
    stored = wh.checks.read()
    assert stored["status"] == ("passed" if result.passed else "failed")
    assert stored["failures"] == result.failures
    assert result.views_published == result.passed


def test_fit_is_null_without_a_unique_answer(spark):
    rows = [("distance", 5.0 + i, 0.1, float(i)) for i in range(9)]
    rows += [("fare", 0.1, float(i), float(i * i)) for i in range(9)]
    rows += [("exact", 3.0 + 2.0 * i + 0.5 * i * i, float(i), float(i * i)) for i in range(9)]
    fit = least_squares_fit(spark.createDataFrame(rows, "g string, y double, a double, b double"), "g", "y", "a", "b")
    got = {r["g"]: r for r in fit.collect()}
    assert got["distance"]["slope_1"] is None and got["distance"]["r2"] is None
    assert got["fare"]["r2"] is None and abs(got["fare"]["slope_1"]) < 1e-9
    assert abs(got["exact"]["slope_1"] - 2) < 1e-9 and abs(got["exact"]["slope_2"] - 0.5) < 1e-9
    assert "Join" not in fit._jdf.queryExecution().optimizedPlan().toString()
