"""Streaming jobs over a folder of trip inputs.

Each job builds its tables in a new warehouse under the cluster's shared
folder, runs its streaming query until the available input is drained
(``availableNow``), and returns the resulting table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.plans.jobs import LANDING_FIRST, LANDING_LAST
from meterflow.plans.raw_load import files_by_month
from meterflow.plans.warehouse import Warehouse
from meterflow.sources import landing
from meterflow.sources import tables as src
from meterflow.streaming import ingest
from meterflow.streaming import staging as st

# Raw files taken per micro-batch by the restart job until it is stopped, few
# enough that it stops with work left to resume.
RESTART_FILES_PER_BATCH = 4


def _raw_as_files(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A warehouse whose raw table holds the folder's raw trips as batch files.

    A stream follows the table's own files, so the rows are copied in, by one job.
    """
    wh = Warehouse.fresh(spark, label)
    wh.raw.seed(src.raw_trips(spark, data_dir))
    return wh


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed monthly files ingested into the raw table as a stream of arrivals."""
    wh = Warehouse.fresh(spark, "stream-raw")
    wh.raw.create_if_absent(S.RAW_SCHEMA)
    wh.raw.attach(src.table_path(data_dir, "raw_trips"))
    landing_root = f"{wh.root}/landing"
    manifest = landing.month_manifest(spark, LANDING_FIRST, LANDING_LAST)
    landing.land_months(
        src.landed_tables(spark, data_dir), manifest, src.landed_files(spark, data_dir), landing_root, overwrite=True
    ).collect()
    newest = wh.raw.newest_stamp()
    first = dt.datetime.now().replace(microsecond=0)
    if newest is not None and first <= newest:
        first = newest.replace(microsecond=0) + dt.timedelta(seconds=1)
    arrivals_dir = f"{wh.root}/_arrivals"
    ingest.announce_arrivals(spark, arrivals_dir, landing.landed_month_folders(spark, landing_root), first)
    q = ingest.start_raw_ingest_stream(wh.raw, arrivals_dir, f"{wh.root}/_checkpoints/raw_ingest")
    q.awaitTermination()
    return wh.raw.read()


def stream_raw_ingest_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed monthly files ingested as a stream, each stamped with its time in the landing listing."""
    wh = Warehouse.fresh(spark, "stream-stamps")
    wh.raw.create_if_absent(S.RAW_SCHEMA)
    wh.raw.attach(src.table_path(data_dir, "raw_trips"))
    tables = src.landed_tables(spark, data_dir)
    landing.land_delivered(tables, f"{wh.root}/landing")
    delivered = files_by_month(tables)
    listed = {r["path"]: r["modified_at"] for r in src.landed_files(spark, data_dir).select("path", "modified_at").collect()}
    times = {path.rsplit("/", 1)[-1]: listed.get(path) for path, _ in delivered}
    files = [(folder, name, month, times[name]) for folder, name, month in landing.landed_month_folders(spark, f"{wh.root}/landing")]
    ingest.announce(spark, f"{wh.root}/_arrivals", files)
    ingest.start_raw_ingest_stream(wh.raw, f"{wh.root}/_arrivals", f"{wh.root}/_checkpoints/raw_ingest").awaitTermination()
    return wh.raw.read()


def stream_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table maintained from the raw table read as a stream."""
    wh = _raw_as_files(spark, data_dir, "stream-staging")
    q = st.start_staging_stream(wh.raw, wh.staging, f"{wh.root}/_checkpoints/staging")
    q.awaitTermination()
    return wh.staging.read()


def stream_restart_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming staging job stopped part-way and restarted from its checkpoint.

    The restarted job takes raw files by their size, so that many files left make few micro-batches.
    """
    wh = _raw_as_files(spark, data_dir, "stream-restart")
    checkpoint = f"{wh.root}/_checkpoints/staging"
    first = st.start_staging_stream(wh.raw, wh.staging, checkpoint, RESTART_FILES_PER_BATCH, available_now=False)
    st.stop_after_batches(first, 2)
    second = st.start_staging_stream(wh.raw, wh.staging, checkpoint)
    second.awaitTermination()
    return wh.staging.read()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary kept current from staged trips arriving as a stream."""
    wh = _raw_as_files(spark, data_dir, "stream-daily")
    store = wh.store("final", "daily_summary_table")
    q = st.start_daily_summary_stream(wh.raw, store, f"{wh.root}/_checkpoints/daily")
    q.awaitTermination()
    return store.read().orderBy("trip_date")


def stream_hourly_windows_late(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly event-time windows of trips and revenue; trips loaded too late or dated after their load counted apart."""
    wh = _raw_as_files(spark, data_dir, "stream-windows")
    store = wh.store("final", "hourly_windows")
    earliest = src.raw_trips(spark, data_dir).agg(F.min(S.LOAD_STAMP)).first()[0]
    q = st.start_hourly_window_stream(wh.raw, store, f"{wh.root}/_checkpoints/windows", earliest, files_per_batch=files_per_batch)
    q.awaitTermination()
    return store.read()
