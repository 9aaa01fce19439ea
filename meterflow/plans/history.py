"""The monthly load run file by file, with a stored record of how each run ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.staging import keep_condition
from meterflow.plans.raw_load import file_month, files_by_month, ingest
from meterflow.plans.staging_build import check_and_publish, incremental_update
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.conform import conform_by_name, stamp_load

RECORD = "file_month string, load_stamp string, appended_rows long, staged_rows long, failed_columns array<string>, status string"


def run_file(wh: Warehouse, month: str, rows: DataFrame, stamp: dt.datetime) -> bool:
    """One monthly load: raw merge, incremental staging, checks, and the views if all checks pass.

    The outcome is recorded either way. A failed check fails the run but undoes no load.
    Returns whether the run succeeded.
    """
    ingest(wh.raw, stamp_load(conform_by_name(rows), stamp), stamp)
    incremental_update(wh, wh.raw)
    checked = check_and_publish(wh.spark, wh)
    appended, staged = wh.raw.batch(stamp).agg(F.count("*"), F.count_if(keep_condition())).first()
    record = {"file_month": f"{month}-01", "load_stamp": stamp.isoformat(sep=" "), "appended_rows": appended, "staged_rows": staged}
    wh.history.write(record | {"failed_columns": sorted(checked.failures), "status": "success" if checked.passed else "failed"})
    return checked.passed


def run_files(wh: Warehouse, landed: list[DataFrame], first_stamp: dt.datetime, step: dt.timedelta) -> None:
    """One run per landed monthly file, in month order; a failed run doesn't stop the next."""
    for k, (path, rows) in enumerate(files_by_month(landed)):
        run_file(wh, file_month(path), rows, first_stamp + k * step)


def run_history(wh: Warehouse) -> DataFrame:
    """The last outcome of each run. A run repeated with the same stamp counts once."""
    records = wh.spark.read.schema(RECORD).json(wh.history.root).select("*", F.col("_metadata.file_name").alias("version"))
    last = records.groupBy("load_stamp").agg(F.max_by(F.struct(*records.columns), "version").alias("r"))
    return last.select(
        F.col("r.file_month").cast("date").alias("file_month"),
        F.col("load_stamp").cast("timestamp_ntz").alias("load_stamp"),
        *(f"r.{c}" for c in ("appended_rows", "staged_rows", "failed_columns", "status")),
    )
