"""Streaming jobs against their batch counterparts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from edge_rows import raw_edge_rows
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.operators.staging import stage_trips
from meterflow.plans import jobs
from meterflow.plans.staging_build import upsert_into_staging
from meterflow.plans.warehouse import Warehouse
from meterflow.session import shared_dir
from meterflow.streaming import jobs as stream_jobs
from meterflow.streaming.staging import arrival, start_staging_stream


def _bag(df, cols):
    return Counter(repr(tuple(r)) for r in df.select(*cols).collect())


def test_stream_ingest_equals_month_by_month_catch_up(spark, data_root):
    folder = f"{data_root}/sf0.001"
    streamed = stream_jobs.stream_raw_ingest(spark, folder)
    batch = jobs.raw_catch_up_by_month(spark, folder)
    assert _bag(streamed, S.RAW_SOURCE_COLUMNS) == _bag(batch, S.RAW_SOURCE_COLUMNS)
    raw = spark.read.parquet(f"{folder}/raw_trips.parquet")
    newest = raw.agg(F.max(S.LOAD_STAMP)).first()[0]
    new_rows = streamed.filter(F.col(S.LOAD_STAMP) > F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz"))
    stamps = [r[0] for r in new_rows.select(S.LOAD_STAMP).distinct().collect()]
    assert len(stamps) == 4
    assert new_rows.count() + raw.count() == streamed.count()


def test_stream_restart_stages_every_row_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    restarted = stream_jobs.stream_restart_checkpoint(spark, folder)
    expected = stage_trips(spark.read.parquet(f"{folder}/raw_trips.parquet"))
    assert _bag(restarted, S.STAGING_COLUMNS) == _bag(expected, S.STAGING_COLUMNS)


def test_streams_and_merges_share_the_staging_table(spark):
    wh = Warehouse.fresh(spark, "test-shared-staging")

    def stream(keys, stamp):
        rows = raw_edge_rows(spark).filter(F.col("VendorID").isin(keys))
        wh.raw.create_if_absent(S.RAW_SCHEMA)
        wh.raw.write_batches(rows.withColumn(S.LOAD_STAMP, F.lit(stamp).cast("timestamp_ntz")), stamp[:4])
        start_staging_stream(wh.raw, wh.staging, f"{wh.root}/_checkpoints/staging").awaitTermination()

    stream([1, 2], "2024-02-01 00:00:00")
    upsert_into_staging(wh, stage_trips(raw_edge_rows(spark).filter("VendorID IN (2, 3)")))
    stream([8], "2025-02-01 00:00:00")
    assert sorted(r["vendor_id"] for r in wh.staging.read().collect()) == [1, 2, 3, 8]


def test_hourly_windows_do_not_depend_on_micro_batches(spark, data_root):
    folder = f"{data_root}/sf0.001"
    one, eight = (stream_jobs.stream_hourly_windows_late(spark, folder, n) for n in (1, 8))
    exact = ["window_start", "window_end", "trips", "late_trips", "misdated_trips"]
    assert _bag(one, exact) == _bag(eight, exact)
    kept, late, misdated = eight.agg(F.sum("trips"), F.sum("late_trips"), F.sum("misdated_trips")).first()
    staged = stage_trips(spark.read.parquet(f"{folder}/raw_trips.parquet")).count()
    assert kept + late + misdated == staged
    assert late > 0 and kept > 0.9 * staged


def test_a_trip_is_late_or_misdated_by_its_own_load(spark):
    times = "TIMESTAMP_NTZ '2024-03-01 00:00:00' p, TIMESTAMP_NTZ '{}' l"
    for loaded, kind in (("2024-04-02 00:00:00", "kept"), ("2024-05-02 00:00:00", "late"), ("2024-02-02 00:00:00", "misdated")):
        row = spark.sql("SELECT " + times.format(loaded))
        assert row.select(arrival(F.col("p"), F.col("l"), "40 days")).first()[0] == kind


def test_restarted_stream_takes_many_files_in_few_batches(spark, tmp_path):
    stamp = F.expr("TIMESTAMP_NTZ '2024-03-01 00:00:00' + make_dt_interval(load)")
    loads = spark.range(48).select(F.col("id").cast("int").alias("load"))
    raw = raw_edge_rows(spark).crossJoin(loads).withColumn(S.LOAD_STAMP, stamp).drop("load")
    raw.coalesce(1).write.parquet(f"{tmp_path}/raw_trips.parquet")
    runs = Path(shared_dir(spark).removeprefix("file:"), "meterflow")
    before = set(runs.glob("stream-restart-*"))
    got = stream_jobs.stream_restart_checkpoint(spark, str(tmp_path))
    assert _bag(got, S.STAGING_COLUMNS) == _bag(stage_trips(raw), S.STAGING_COLUMNS)
    (made,) = set(runs.glob("stream-restart-*")) - before
    batches = [f for f in (made / "_checkpoints/staging/commits").iterdir() if f.name.isdigit()]
    assert 3 <= len(batches) <= 8
