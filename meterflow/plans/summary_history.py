"""Every version of the daily summary, so that figures reported earlier can be shown again.

A version of a day holds from the load that brought it (``valid_from``) until the next load
with trips on that day (``valid_to``). Sums are kept, so a new load is added to them
without reading earlier trips again. The history has a row per day and load that
touched it, and each change replaces it at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import day_start
from meterflow.operators.merge import ts_literal
from meterflow.plans.warehouse import VersionedStore

STAMP = "_etl_extract_dt"
STORED = "trip_date timestamp_ntz, total_trips long, total_distance double, total_revenue double, valid_from timestamp_ntz, valid_to timestamp_ntz"


def record_loads(store: VersionedStore, staged: DataFrame) -> bool:
    """Add the loads of ``staged`` that are newer than the history, each as versions of its own.

    Unstamped rows are the oldest load. Returns whether there was such a load; if not,
    nothing changes, so a load may be recorded again.
    """
    history = store.read() if store.exists() else staged.sparkSession.createDataFrame([], STORED)
    versions, newest = history.agg(F.count("*"), F.max("valid_from")).first()
    if versions:
        staged = staged.where(F.col(STAMP).isNotNull() if newest is None else F.col(STAMP) > ts_literal(newest))
    if staged.isEmpty() and store.exists():
        return False

    added = staged.groupBy(day_start("tpep_pickup_datetime").alias("trip_date"), F.col(STAMP).alias("valid_from")).agg(
        F.count("*").alias("total_trips"), F.sum("trip_distance").alias("total_distance"), F.sum("total_amount").alias("total_revenue")
    )
    sums = ["total_trips", "total_distance", "total_revenue"]
    current = F.col("valid_to").isNull()
    day = Window.partitionBy("trip_date").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    renewed = (
        history.where(current).drop("valid_to").unionByName(added)
        .select("trip_date", *(F.sum(c).over(so_far).alias(c) for c in sums), "valid_from", F.lead("valid_from").over(day).alias("valid_to"))
    )
    store.write(history.where(~current).unionByName(renewed))
    return True


def summary_versions(store: VersionedStore) -> DataFrame:
    """The history as the daily summary reports it; the current summary has no ``valid_to``."""
    mean = (F.col("total_distance") / F.col("total_trips")).alias("avg_trip_distance")
    return store.read().select("trip_date", "total_trips", mean, "total_revenue", "valid_from", "valid_to")
