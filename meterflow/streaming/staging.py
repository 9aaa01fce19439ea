"""The staging table and its summaries maintained from streams.

* :func:`start_staging_stream` follows the raw table as a stream of appended
  files, stages every row exactly as a batch build does, and adds each
  micro-batch to the staging table as a load of its own. A micro-batch replayed
  after a failure replaces its load, so each raw file is staged exactly once.
* :func:`start_daily_summary_stream` keeps per-day running totals in the
  state store (one entry per pickup day, no event-time cut-off, so a late trip
  updates its day whenever it arrives) and upserts the changed days into a
  versioned summary table after every micro-batch.
* :func:`start_hourly_window_stream` counts trips and revenue in hourly
  event-time windows, leaving out trips that were loaded too late.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.functions.timefns import epoch_seconds, from_epoch_seconds_sql
from meterflow.operators.staging import stage_trips
from meterflow.plans.staging_build import append_load
from meterflow.plans.warehouse import RawTable, StagingTable, VersionedStore


def staged_stream(raw: RawTable, files_per_batch: int | None = None) -> DataFrame:
    """Staging rows of the raw table, as a stream."""
    return stage_trips(raw.stream(files_per_batch))


def start_staging_stream(raw: RawTable, staging: StagingTable, checkpoint_dir: str, files_per_batch: int | None = None, available_now: bool = True):
    """Append staged rows of newly arrived raw files to the staging table.

    Loads are named after the checkpoint and the micro-batch. Batch jobs may
    merge into the same table between runs of the stream; restart a failed stream
    before that, as it replays its last micro-batch.
    """
    stream = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:12]
    writer = (
        staged_stream(raw, files_per_batch)
        .writeStream.foreachBatch(lambda batch, number: append_load(staging, batch, f"stream-{stream}-{number}"))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def stop_after_batches(query, batches: int, timeout_s: float = 600.0) -> None:
    """Stop a running query once it has committed ``batches`` micro-batches."""
    deadline = time.time() + timeout_s
    while time.time() < deadline and query.isActive:
        done = [p for p in query.recentProgress if p.get("numInputRows") is not None]
        if len(done) >= batches:
            break
        time.sleep(0.2)
    query.stop()


def _upsert_days(store: VersionedStore, changed: DataFrame) -> None:
    """Replace the changed days in the stored summary with their new totals."""
    changed = changed.select("trip_date", "total_trips", "avg_trip_distance", "total_revenue")
    if store.exists():
        kept = store.read().join(changed.select("trip_date"), "trip_date", "left_anti")
        store.write(kept.unionByName(changed))
    else:
        store.write(changed)


def start_daily_summary_stream(raw: RawTable, store: VersionedStore, checkpoint_dir: str, files_per_batch: int | None = None):
    """Keep the stored daily summary current from the staged stream."""
    daily = (
        staged_stream(raw, files_per_batch)
        .groupBy(F.col("tpep_pickup_datetime").cast("date").cast("timestamp_ntz").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.sum("total_amount").alias("total_revenue"),
        )
    )
    return (
        daily.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _batch_id: _upsert_days(store, batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def arrival(pickup: Column, loaded: Column, lateness: str) -> Column:
    """``kept``, ``late`` (picked up more than ``lateness`` before its load) or ``misdated`` (after it)."""
    late = pickup < loaded - F.expr(f"INTERVAL {lateness}")
    return F.when(pickup > loaded, "misdated").when(late, "late").otherwise("kept")


def start_hourly_window_stream(
    raw: RawTable,
    store: VersionedStore,
    checkpoint_dir: str,
    unstamped: dt.datetime | None,
    lateness: str = "40 days",
    files_per_batch: int | None = None,
):
    """Hourly trips and revenue by pickup time; trips that come late are counted apart.

    Each trip is judged by its own load stamp, not by how far the stream has
    come, so the result is the same however the files fall into micro-batches,
    and a pickup with a wrong future date makes no other trip late. A file is loaded
    after its month has ended: the usual lateness is a month and some days.
    Trips loaded before stamps existed are judged by ``unstamped``. The state
    holds one entry per hour; each micro-batch replaces the stored windows.
    """
    loaded = F.coalesce("_etl_extract_dt", F.lit(None if unstamped is None else unstamped.isoformat(sep=" ")).cast("timestamp_ntz"))
    kind = F.coalesce(arrival(F.col("tpep_pickup_datetime"), loaded, lateness), F.lit("kept"))
    start = F.expr(from_epoch_seconds_sql("hour * 3600"))
    windows = (
        staged_stream(raw, files_per_batch)
        .select(F.floor(epoch_seconds("tpep_pickup_datetime") / 3600).alias("hour"), kind.alias("kind"), "total_amount")
        .groupBy("hour")
        .agg(
            F.count_if(F.col("kind") == "kept").alias("trips"),
            F.sum(F.when(F.col("kind") == "kept", F.col("total_amount"))).alias("revenue"),
            F.count_if(F.col("kind") == "late").alias("late_trips"),
            F.count_if(F.col("kind") == "misdated").alias("misdated_trips"),
        )
        .select(
            start.alias("window_start"),
            (start + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "trips",
            "revenue",
            "late_trips",
            "misdated_trips",
        )
    )
    return (
        windows.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, _batch_id: store.write(batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
