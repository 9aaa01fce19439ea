"""Diagnostics over the raw table: missing values, repeated keys, late and dropped trips.

These reports make visible what the insert-only load and the staging filters
do silently. Each one is a scan plus a grouped aggregate; where rows must be
compared across tables, the comparison is restricted first to the keys that
can matter (repeated keys, or keys of one delivered file) by a semi join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.functions import day_start, month_start, whole_seconds
from meterflow.operators.merge import prune_to_batch_months
from meterflow.operators.staging import keep_condition


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share of every column, in table order, in one scan."""
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    )
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(cols)])
    )
    long = wide.select("__rows", stack.alias("p")).select("__rows", "p.*")
    return long.select(
        "column_name",
        F.col("null_rows").cast("bigint"),
        F.when(F.col("__rows") > 0, F.col("null_rows") / F.col("__rows")).alias("null_share"),
    )


def _key_present(keys: list[str]) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def duplicate_keys(raw: DataFrame, keys: list[str] = S.RAW_KEY) -> DataFrame:
    """Trip keys held by two or more raw rows: copies, distinct versions, stamps.

    A first aggregate over the key columns alone finds the repeated keys; only
    rows of those keys are then compared in full, with NULL equal to NULL.
    """
    keyed = raw.filter(_key_present(keys))
    per_key = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(S.LOAD_STAMP).alias("first_stamp"),
        F.max(S.LOAD_STAMP).alias("last_stamp"),
    )
    repeated = per_key.filter(F.col("copies") >= 2)
    rows = keyed.join(repeated.select(*keys), keys, "left_semi")
    versions = rows.groupBy(*keys).agg(F.count_distinct(F.struct(*[F.col(c) for c in raw.columns])).alias("versions"))
    return repeated.join(versions, keys, "inner").select(
        *keys, "copies", F.col("versions").cast("bigint"), "first_stamp", "last_stamp"
    )


def dropped_corrections(delivered: DataFrame, raw: DataFrame, keys: list[str] = S.RAW_KEY) -> DataFrame:
    """Delivered rows whose key is stored but whose values match no stored version.

    These are corrections an insert-only load drops. The stored side is first
    restricted to the delivery's pickup months and to its keys.
    """
    src = delivered.filter(_key_present(keys)).select(*S.RAW_SOURCE_COLUMNS)
    stored = prune_to_batch_months(raw.select(*S.RAW_SOURCE_COLUMNS), src, "tpep_pickup_datetime")
    stored = stored.join(src.select(*keys).distinct(), keys, "left_semi")
    versions = stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_versions"))
    right = stored.select(*[F.col(c).alias(f"__r_{c}") for c in S.RAW_SOURCE_COLUMNS])
    same_row = reduce(lambda a, b: a & b, [src[c].eqNullSafe(right[f"__r_{c}"]) for c in S.RAW_SOURCE_COLUMNS])
    changed = src.join(right, same_row, "left_anti")
    return changed.join(versions, keys, "inner").select(*keys, "fare_amount", "total_amount", "raw_versions")


def load_lag_profile(raw: DataFrame) -> DataFrame:
    """Per stamped batch: trips on time, late, dated after the load, and other.

    A batch's file month is the month before its stamp's month. The lag of a
    late trip is the whole days from its pickup date to the file month.
    """
    stamped = raw.filter(F.col(S.LOAD_STAMP).isNotNull())
    fm = F.add_months(month_start(S.LOAD_STAMP), -1)
    tagged = stamped.select(F.col(S.LOAD_STAMP).alias("_etl_extract_dt"), fm.alias("file_month"), "tpep_pickup_datetime")
    p = F.col("tpep_pickup_datetime")
    start = F.col("file_month").cast("timestamp_ntz")
    end = F.add_months(F.col("file_month"), 1).cast("timestamp_ntz")
    on_time = (p >= start) & (p < end)
    late = p < start
    after = p > F.col("_etl_extract_dt")
    return tagged.groupBy("_etl_extract_dt", "file_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(on_time).alias("on_time"),
        F.count_if(late).alias("late"),
        F.count_if(after).alias("after_load"),
        F.count_if(~F.coalesce(on_time | late | after, F.lit(False))).alias("other"),
        F.max(F.when(late, F.datediff(F.col("file_month"), p.cast("date")))).cast("int").alias("max_lag_days"),
    )


def batch_reconciliation(raw: DataFrame) -> DataFrame:
    """Per load batch (NULL stamps together): raw rows, staged rows, rejected rows."""
    kept = F.coalesce(keep_condition(), F.lit(False))
    return (
        raw.groupBy(F.col(S.LOAD_STAMP).alias("_etl_extract_dt"))
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(kept).alias("staged_rows"),
            F.min("tpep_pickup_datetime").alias("min_pickup"),
            F.max("tpep_pickup_datetime").alias("max_pickup"),
        )
        .withColumn("rejected_rows", F.col("raw_rows") - F.col("staged_rows"))
        .select("_etl_extract_dt", "raw_rows", "staged_rows", "rejected_rows", "min_pickup", "max_pickup")
    )


def restated_days(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Pickup days the latest raw batch changes, with counts before and after.

    The latest batch is found with a scalar subquery over the raw stamps, so
    the comparison stays inside one plan.
    """
    latest = raw.agg(F.max(whole_seconds(S.LOAD_STAMP))).scalar()
    is_new = F.coalesce(F.col("_etl_extract_dt") == latest, F.lit(False))
    daily = staged.groupBy(day_start("tpep_pickup_datetime").alias("trip_date")).agg(
        F.count_if(is_new).alias("new_trips"),
        F.count_if(~is_new).alias("trips_before"),
        F.coalesce(F.sum(F.when(~is_new, F.col("total_amount"))), F.lit(0.0)).alias("revenue_before"),
        F.count(F.lit(1)).alias("trips_after"),
        F.sum("total_amount").alias("revenue_after"),
    )
    return daily.filter(F.col("new_trips") > 0)
