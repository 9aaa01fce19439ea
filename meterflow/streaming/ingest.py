"""Landed monthly files loaded into the raw table as they arrive.

The lander announces each landed file with a small arrival record (path,
name, month, landing time) in an arrivals folder. A Structured Streaming query
follows that folder; each micro-batch takes its arrival records (file paths
only, never trip rows) in month order and loads every announced file as its
own raw batch with the insert-only merge of :mod:`meterflow.plans.raw_load`.

Load stamps must rise, or the next staging run would miss a file. A file is stamped with
its landing time, or a second after the table's newest stamp if that is later. The stamp
is recorded before the load.

The stream's checkpoint records which arrival records were consumed, so a
restart neither skips nor repeats a file. A micro-batch replayed after a
failure finds its files' stamps and reloads them with the same ones, and a raw load rerun
with an unchanged stamp replaces its own batch, so replays add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.plans import raw_load
from meterflow.plans.warehouse import RawTable
from meterflow.sources.conform import conform_by_name, stamp_load

ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)


def announce_arrivals(spark: SparkSession, arrivals_dir: str, files: list[tuple[str, str, dt.date]], first_landed_at: dt.datetime) -> None:
    """Write one arrival record per landed file, in the order given, landed a second apart."""
    announce(spark, arrivals_dir, [(*file, first_landed_at + dt.timedelta(seconds=i)) for i, file in enumerate(files)])


def announce(spark: SparkSession, arrivals_dir: str, files: list[tuple[str, str, dt.date, dt.datetime | None]]) -> None:
    """Write one arrival record (folder, name, month, landing time if known) per landed file."""
    rows = [(*file, None if at is None else at.isoformat(sep=" ")) for *file, at in files]
    df = spark.createDataFrame(rows, "path string, file_name string, month date, landed_at string").withColumn(
        "landed_at", F.col("landed_at").cast("timestamp_ntz")
    )
    df.coalesce(1).write.mode("append").json(arrivals_dir)


def stamp_of(table: RawTable, path: str, landed_at: dt.datetime | None) -> dt.datetime:
    """The load stamp of an arrived file, in whole seconds; the same each time it is asked for."""
    known = table.arrivals.read() or {}
    if path not in known:
        newest = table.newest_stamp() or dt.datetime(1970, 1, 1)
        stamp = None if landed_at is None else landed_at.replace(microsecond=0)
        if stamp is None or stamp <= newest:
            stamp = newest.replace(microsecond=0) + dt.timedelta(seconds=1)
        known[path] = stamp.isoformat()
        table.arrivals.write(known)
    return dt.datetime.fromisoformat(known[path])


def load_arrivals(table: RawTable, arrivals: DataFrame) -> None:
    """Load each announced file as its own raw batch, in month order."""
    spark = arrivals.sparkSession
    for rec in arrivals.orderBy("month", "landed_at", "path").collect():
        delivered = spark.read.parquet(rec["path"])
        stamp = stamp_of(table, rec["path"], rec["landed_at"])
        batch = stamp_load(conform_by_name(delivered), stamp)
        raw_load.ingest(table, batch, stamp)


def start_raw_ingest_stream(table: RawTable, arrivals_dir: str, checkpoint_dir: str):
    """Follow the arrivals folder until it is drained, loading every new file."""
    spark = table.spark
    arrivals = spark.readStream.schema(ARRIVAL_SCHEMA).json(arrivals_dir)
    return (
        arrivals.writeStream.foreachBatch(lambda batch, _batch_id: load_arrivals(table, batch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
