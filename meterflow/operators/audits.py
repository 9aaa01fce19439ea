"""Audits of charges and of whole loads: fares out of line, and columns whose values shift.

Both count equal values first. Money and distances have two decimals, so far fewer
values than rows reach the windows that put them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import schema as S

#: Raw columns that hold numbers, codes included.
NUMERIC_COLUMNS = [name for name, kind in S.RAW_SOURCE_FIELDS if isinstance(kind, T.NumericType)]
#: A fare over this many times the usual one is listed.
OVERCHARGED = 2
#: Minutes of trip duration within which trips are comparable.
DURATION_STEP = 5


def overcharged_trips(staged: DataFrame) -> DataFrame:
    """Trips charged more than twice the usual fare of comparable trips, beside that fare.

    Trips compare if they have the same rate code (or none), the same whole miles and
    the same five minutes of duration. The usual fare is the middle one, the upper of
    two. Only groups with such a trip are joined back to the trips.
    """
    peers = ["ratecode_id", "miles", "spell"]
    trips = staged.select(
        "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "ratecode_id", "pu_location_id", "do_location_id",
        "trip_distance", "trip_duration", "fare_amount",
        F.floor("trip_distance").alias("miles"), F.floor(F.col("trip_duration") / DURATION_STEP).alias("spell"),
    )
    group = Window.partitionBy(*peers)
    fares = trips.groupBy(*peers, "fare_amount").agg(F.count("*").alias("n"))
    ranked = fares.withColumns({"peers": F.sum("n").over(group), "up_to": F.sum("n").over(group.orderBy("fare_amount"))})
    usual = (
        ranked.where(F.col("up_to") > F.floor(F.col("peers") / 2))
        .groupBy(*peers)
        .agg(F.min("fare_amount").alias("usual_fare"), F.max("fare_amount").alias("highest"), F.first("peers").alias("peers"))
        .where(F.col("highest") > OVERCHARGED * F.col("usual_fare"))
        .select(*(F.col(c).alias(f"its_{c}") for c in peers), "usual_fare", "peers")
    )
    same = [F.col(c).eqNullSafe(F.col(f"its_{c}")) for c in peers]
    over = F.col("fare_amount") > OVERCHARGED * F.col("usual_fare")
    return trips.join(usual, [*same, over]).drop("miles", "spell", *(f"its_{c}" for c in peers))


def batch_value_drift(raw: DataFrame) -> DataFrame:
    """How far each numeric column's values shift from one load to the next.

    One row per load except the first, and column. ``shift`` is the greatest difference between the
    shares of values up to any number (the Kolmogorov-Smirnov statistic): 0 for equal
    distributions, 1 if they don't overlap, NULL if either load has only NULLs there.
    Unstamped rows are the first load.
    """
    stamp = "_etl_extract_dt"
    values = raw.select(F.col(S.LOAD_STAMP).alias(stamp), *(F.col(c).cast("double").alias(c) for c in NUMERIC_COLUMNS))
    counts = values.unpivot([stamp], NUMERIC_COLUMNS, "column_name", "value").groupBy(stamp, "column_name", "value").agg(F.count("*").alias("n"))

    in_order = Window.partitionBy("column_name").orderBy(F.col(stamp).asc_nulls_first())
    null_share = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)) / F.sum("n")
    loads = counts.groupBy(stamp, "column_name").agg(null_share.alias("null_share"))
    loads = loads.withColumns(
        {"null_share_before": F.lag("null_share").over(in_order), "next": F.lead(stamp).over(in_order)}
    )

    # Each load's values count as its own, and as those before the next load's.
    now = F.struct(F.col(stamp).alias("of"), F.col("n").alias("now"), F.lit(0).cast("long").alias("before"))
    before = F.struct(F.col("next").alias("of"), F.lit(0).cast("long").alias("now"), F.col("n").alias("before"))
    follows = loads.select(F.col(stamp).alias("load"), F.col("column_name").alias("its_column"), "next")
    compared = (
        counts.where(F.col("value").isNotNull())
        .join(follows, F.col(stamp).eqNullSafe(F.col("load")) & (F.col("column_name") == F.col("its_column")))
        .select("its_column", "value", F.inline(F.array(now, before)))
        .where(F.col("of").isNotNull())
        .groupBy("of", "its_column", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    pair = Window.partitionBy("of", "its_column")
    share = lambda c: F.sum(c).over(pair.orderBy("value")) / F.nullif(F.sum(c).over(pair), F.lit(0))
    shifts = compared.select("of", "its_column", F.abs(share("now") - share("before")).alias("gap")).groupBy("of", "its_column").agg(F.max("gap").alias("shift"))
    return (
        loads.where(F.col("null_share_before").isNotNull())
        .join(shifts, (F.col(stamp) == F.col("of")) & (F.col("column_name") == F.col("its_column")), "left")
        .select(stamp, "column_name", "null_share_before", "null_share", "shift")
    )
