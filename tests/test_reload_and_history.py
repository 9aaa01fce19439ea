"""Reloading a month, the history of runs, first loads and stamps, beside the comparison in SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.operators import marts
from meterflow.operators.staging import stage_trips
from meterflow.plans import history, jobs, raw_load, reload
from meterflow.plans import staging_build as sb
from meterflow.plans.warehouse import RawTable, StagingTable, Warehouse
from meterflow.streaming import ingest

OLD, NEW = jobs.REDELIVERED_BATCH, jobs.LOAD_STAMP


def bag(df, *drop) -> Counter:
    return Counter(repr(tuple(r)) for r in df.drop(*drop).collect())


@pytest.fixture()
def loaded(spark, data_root):
    """A warehouse with raw, staging and summary, and the re-delivered month."""
    folder = f"{data_root}/sf0.001"
    wh = jobs._seeded_raw(spark, folder, "test-reload")
    sb.full_build(wh.staging, wh.raw.read())
    summary = wh.store("final", "daily_summary_table")
    summary.write(marts.daily_summary(wh.staging.read()))
    return wh, jobs._redelivered(spark, folder), summary


def state(wh, summary):
    # Summed in another order, doubles may differ in their last places.
    days = summary.read().select("trip_date", "total_trips", F.round("avg_trip_distance", 6), F.round("total_revenue", 4))
    return bag(wh.raw.read()), bag(wh.staging.read()), bag(days)


def test_reload_replaces_the_month_everywhere_and_only_once(spark, loaded):
    wh, landed, summary = loaded
    others = bag(wh.raw.read().where(~F.col(S.LOAD_STAMP).eqNullSafe(F.lit(str(OLD)).cast("timestamp_ntz"))))
    reload.reload_month(wh, landed, OLD, NEW, summary)
    after = state(wh, summary)
    assert after[0] == others + bag(raw_load.prepare_batch([landed], NEW))
    assert after[1] == bag(stage_trips(wh.raw.read()))
    reload.reload_month(wh, landed, OLD, NEW, summary)
    assert state(wh, summary) == after
    sb.publish_views(spark, wh)
    assert spark.table("final.daily_summary").agg(F.sum("total_trips")).first()[0] == wh.staging.read().count()
    sb.incremental_update(wh, wh.raw)  # the reloaded month is staged already
    assert state(wh, summary) == after


@pytest.mark.parametrize("table, method", [(RawTable, "write_batches"), (StagingTable, "put")])
def test_a_failed_reload_leaves_the_old_month_and_a_rerun_finishes(loaded, monkeypatch, table, method):
    wh, landed, summary = loaded
    before = state(wh, summary)
    whole = getattr(table, method)

    def stopped(self, rows, *more):
        whole(self, rows, *more)
        raise OSError("stopped after the write")

    with monkeypatch.context() as patch:
        patch.setattr(table, method, stopped)
        with pytest.raises(OSError):
            reload.reload_month(wh, landed, OLD, NEW, summary)
    now = state(wh, summary)
    assert now[1:] == before[1:] and (table is StagingTable or now[0] == before[0])
    reload.reload_month(wh, landed, OLD, NEW, summary)
    assert bag(wh.staging.read()) == bag(stage_trips(wh.raw.read())) != before[1]
    assert sum(r["total_trips"] for r in summary.read().collect()) == wh.staging.read().count()


def test_a_failed_check_fails_its_own_run_only(spark, data_root):
    wh = Warehouse.fresh(spark, "test-history")
    trips = spark.read.parquet(f"{data_root}/sf0.001/landed_trips.parquet").where("VendorID IS NOT NULL AND unix_micros(CAST(tpep_dropoff_datetime AS TIMESTAMP)) - unix_micros(CAST(tpep_pickup_datetime AS TIMESTAMP)) > 2000000")
    good, bad = trips.limit(50), trips.limit(60).withColumn("VendorID", F.lit(None).cast("int"))
    spark.sql("DROP VIEW IF EXISTS final.daily_summary")
    assert not history.run_file(wh, "2025-04", bad, NEW) and not spark.catalog.tableExists("final.daily_summary")
    other = Warehouse.fresh(spark, "test-history")
    assert history.run_file(other, "2025-05", good, NEW) and spark.catalog.tableExists("final.daily_summary")
    assert not history.run_file(other, "2025-06", bad, NEW + dt.timedelta(hours=1))
    assert not history.run_file(other, "2025-06", bad, NEW + dt.timedelta(hours=1))  # run again
    rows = history.run_history(other).orderBy("file_month").collect()
    assert [(r["file_month"].month, r["appended_rows"], r["failed_columns"], r["status"]) for r in rows] == [(5, 50, [], "success"), (6, 60, ["vendor_id"], "failed")]
    assert spark.table("final.daily_summary").count() > 0


def test_first_load_takes_the_widest_types(spark, data_root):
    loaded = jobs.raw_first_load(spark, f"{data_root}/sf0.001")
    types = dict(loaded.dtypes)
    assert loaded.columns == S.RAW_COLUMNS
    assert [types[c] for c in ("VendorID", "passenger_count", "RatecodeID", "PULocationID", "payment_type", "tpep_pickup_datetime")] == ["bigint", "double", "double", "bigint", "bigint", "timestamp_ntz"]


def test_stamps_rise_and_stay(spark):
    table = Warehouse.fresh(spark, "test-stamps").raw
    table.create_if_absent(S.RAW_SCHEMA)
    assert ingest.stamp_of(table, "a", None) == dt.datetime(1970, 1, 1, 0, 0, 1)
    row = spark.createDataFrame([(1,)], "VendorID int").select("VendorID", *(F.lit(None).cast(f.dataType).alias(f.name) for f in S.RAW_SCHEMA.fields[1:]))
    table.write_batches(row.withColumn(S.LOAD_STAMP, F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")), "20250101T000000")
    assert ingest.stamp_of(table, "b", dt.datetime(2024, 12, 31)) == dt.datetime(2025, 1, 1, 0, 0, 1)
    assert ingest.stamp_of(table, "c", dt.datetime(2025, 3, 1, 5, 0, 0, 900)) == dt.datetime(2025, 3, 1, 5)
    assert ingest.stamp_of(table, "a", dt.datetime(2026, 1, 1)) == dt.datetime(1970, 1, 1, 0, 0, 1)
