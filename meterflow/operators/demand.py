"""Demand over time: days out of line, trips that could be shared, a forecast, and the effect of a fee.

All of these count staged trips by place and time first, in one aggregate with
map-side combining. What follows works on the counts, whose number is bounded by
zones and hours, not by trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import day_start, epoch_micros, epoch_seconds, from_epoch_seconds
from meterflow.operators.merge import ts_literal

HOUR, DAY = 3600, 86_400
#: Trips on one route can be shared if they start within this many seconds.
SHARING_WINDOW = 300
#: Trips that a coarser estimate weighs against the trips counted: a gamma prior on a Poisson rate.
PRIOR_TRIPS = 20


def _seconds(at: dt.datetime) -> int:
    return int((at - dt.datetime(1970, 1, 1)).total_seconds())


def _between(col: str, first: dt.datetime, end: dt.datetime) -> Column:
    return (F.col(col) >= ts_literal(first)) & (F.col(col) < ts_literal(end))


def daily_volume_alerts(staged: DataFrame, first: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every day from ``first`` until before ``end``, its trips, and whether that is unusual for the weekday.

    Usual is the median of the same weekday in the four weeks before. Under half of it is
    ``low``, over twice ``high``; without four earlier weeks the status is ``unknown``.
    Days without trips are in the result: a missing file shows as zeros.
    """
    spark = staged.sparkSession
    days = spark.range(_seconds(first), _seconds(end), DAY).select(from_epoch_seconds("id").alias("trip_date"), (F.col("id") / DAY % 7).cast("int").alias("weekday"))
    trips = staged.where(_between("tpep_pickup_datetime", first, end)).groupBy(day_start("tpep_pickup_datetime").alias("trip_date")).agg(F.count("*").alias("n"))
    counted = days.join(trips, "trip_date", "left").select("trip_date", "weekday", F.coalesce("n", F.lit(0)).alias("total_trips"))
    same_weekday = Window.partitionBy("weekday").orderBy("trip_date")
    earlier = F.array_sort(F.array(*(F.lag("total_trips", n).over(same_weekday) for n in (1, 2, 3, 4))))
    # NULLs sort last, so the last place tells whether all four weeks are there.
    usual = F.when(F.get(earlier, F.lit(3)).isNotNull(), (F.get(earlier, F.lit(1)) + F.get(earlier, F.lit(2))) / 2)
    status = (
        F.when(F.col("usual_trips").isNull(), "unknown")
        .when(F.col("total_trips") < F.col("usual_trips") / 2, "low")
        .when(F.col("total_trips") > F.col("usual_trips") * 2, "high")
        .otherwise("normal")
    )
    return counted.withColumn("usual_trips", usual).select("trip_date", "total_trips", "usual_trips", status.alias("status"))


def shareable_trips(staged: DataFrame, window: int = SHARING_WINDOW) -> DataFrame:
    """Trips per pickup zone that had another trip on their route within ``window`` seconds.

    Time is cut into cells as long as the window. Two trips in one cell of a route are close
    enough. A trip alone in its cell is compared with the last of the cell before and the
    first of the cell after, which are the nearest there. So no pairs are made, and a
    busy route is spread over its cells. Rows with the same vendor, pickup and dropoff are one trip.
    """
    at = epoch_micros("tpep_pickup_datetime")
    route = ["pu_location_id", "do_location_id", "cell"]
    trip = F.struct("at", "vendor_id", "tpep_dropoff_datetime")
    cells = (
        staged.select("pu_location_id", "do_location_id", "vendor_id", "tpep_dropoff_datetime", at.alias("at"))
        .withColumn("cell", F.floor(F.col("at") / F.lit(window * 1_000_000)))
        .groupBy(*route)
        .agg(F.count("*").alias("trips"), F.min(trip).alias("first"), F.max(trip).alias("last"))
    )
    message = lambda shift, before, after, own: F.struct(F.lit(shift).alias("shift"), before.alias("before"), after.alias("after"), own.alias("own"))
    none = F.lit(None).cast("long")
    own = F.struct("trips", F.col("first.at").alias("at"), (~F.col("first").eqNullSafe(F.col("last"))).alias("several"))
    no_own = F.lit(None).cast("struct<trips:bigint,at:bigint,several:boolean>")
    told = cells.select(
        "pu_location_id",
        "do_location_id",
        "cell",
        F.explode(F.array(message(0, none, none, own), message(1, F.col("last.at"), none, no_own), message(-1, none, F.col("first.at"), no_own))).alias("m"),
    )
    met = told.groupBy("pu_location_id", "do_location_id", (F.col("cell") + F.col("m.shift")).alias("cell")).agg(
        F.max("m.before").alias("before"), F.min("m.after").alias("after"), F.max("m.own").alias("own")
    )
    near = lambda gap: F.coalesce(gap <= window * 1_000_000, F.lit(False))
    shared = F.col("own.several") | near(F.col("own.at") - F.col("before")) | near(F.col("after") - F.col("own.at"))
    zones = met.where("own IS NOT NULL").groupBy("pu_location_id").agg(
        F.sum("own.trips").alias("trips"), F.sum(F.when(shared, F.col("own.trips")).otherwise(0)).alias("shareable_trips")
    )
    return zones.withColumn("shareable_share", F.col("shareable_trips") / F.col("trips"))


def zone_demand_forecast(staged: DataFrame, first: dt.datetime, end: dt.datetime, until: dt.datetime) -> DataFrame:
    """Hourly pickups of every zone from ``end`` until before ``until``, forecast from those since ``first``.

    The mean of a zone is raised or lowered by the hour of the week, first as all zones
    together show it, then as the zone itself does. Each time the trips counted are weighed
    against those expected so far, so few trips change little. ``actual_trips`` are put
    beside the forecast and never enter it.
    """
    spark = staged.sparkSession
    week_hour = lambda hour: F.pmod(hour, F.lit(168)).cast("int")
    hours = lambda a, b: spark.range(_seconds(a) // HOUR, _seconds(b) // HOUR).select(F.col("id").alias("hour"))
    counts = (
        staged.where(_between("tpep_pickup_datetime", first, until))
        .groupBy("pu_location_id", F.floor(epoch_seconds("tpep_pickup_datetime") / HOUR).alias("hour"))
        .agg(F.count("*").alias("n"))
    )
    past = counts.where(F.col("hour") < _seconds(end) // HOUR)
    seen = hours(first, end).groupBy(week_hour(F.col("hour")).alias("week_hour")).agg(F.count("*").alias("hours"))
    total_hours = (_seconds(end) - _seconds(first)) // HOUR

    by_zone = past.groupBy("pu_location_id").agg((F.sum("n") / total_hours).alias("level"))
    by_hour = past.groupBy(week_hour(F.col("hour")).alias("week_hour")).agg(F.sum("n").alias("n"))
    shift = lambda counted, expected: (PRIOR_TRIPS + F.coalesce(counted, F.lit(0))) / (PRIOR_TRIPS + expected)
    all_zones = F.sum("n").over(Window.partitionBy(F.lit(1))) / total_hours  # of 168 rows
    common = shift(F.col("n"), F.col("hours") * F.coalesce(all_zones, F.lit(0)))
    pattern = seen.join(by_hour, "week_hour", "left").select("week_hour", "hours", common.alias("common"))
    own = past.groupBy("pu_location_id", week_hour(F.col("hour")).alias("week_hour")).agg(F.sum("n").alias("own"))

    ahead = F.sequence(F.lit(_seconds(end) // HOUR), F.lit(_seconds(until) // HOUR - 1))
    rows = by_zone.select("*", F.explode(ahead).alias("hour")).withColumn("week_hour", week_hour(F.col("hour")))
    expected = F.col("level") * F.col("common")
    expected = expected * shift(F.col("own"), expected * F.col("hours"))
    return (
        rows.join(pattern, "week_hour")
        .join(own, ["pu_location_id", "week_hour"], "left")
        .join(counts.where(F.col("hour") >= _seconds(end) // HOUR), ["pu_location_id", "hour"], "left")
        .select("pu_location_id", from_epoch_seconds("hour * 3600").alias("hour_start"), expected.alias("forecast_trips"), F.coalesce("n", F.lit(0)).alias("actual_trips"))
    )


def fee_effect(staged: DataFrame, began: dt.datetime, days: int) -> DataFrame:
    """Trips, charges and speed per pickup zone in the ``days`` before and after the congestion fee began."""
    span = dt.timedelta(days=days)
    trips = staged.where(_between("tpep_pickup_datetime", began - span, began + span))
    after = F.col("tpep_pickup_datetime") >= ts_literal(began)
    speed = F.expr("trip_distance / NULLIF(trip_duration, 0) * 60")
    sides = (("before", ~after), ("after", after))
    charged = F.when(after, F.coalesce(F.col("cbd_congestion_fee") > 0, F.lit(False)).cast("double"))
    found = trips.groupBy("pu_location_id").agg(
        *(F.count_if(side).alias(f"trips_{name}") for name, side in sides),
        *(F.avg(F.when(side, F.col("total_amount"))).alias(f"avg_total_{name}") for name, side in sides),
        *(F.avg(F.when(side, speed)).alias(f"avg_speed_{name}") for name, side in sides),
        F.avg(charged).alias("charged_share"),
    )
    change = F.expr("(trips_after - trips_before) / NULLIF(trips_before, 0) * 100")
    columns = ["avg_total_before", "avg_total_after", "avg_speed_before", "avg_speed_after", "charged_share"]
    return found.select("pu_location_id", "trips_before", "trips_after", change.alias("trips_change_pct"), *columns)


def active_trips_hourly(staged: DataFrame, first: dt.datetime, end: dt.datetime) -> DataFrame:
    """Trips under way at once in every clock hour from ``first`` until before ``end``: the most, and the mean.

    A pickup adds one to the trips under way, a dropoff takes one away. These changes are
    summed up by moment before they are put in order, so an hour has at most as many rows
    as moments with a change, however many trips it has. Rows with the same vendor,
    pickup and dropoff are one trip. Hours without trips are in the result.
    """
    hour_us = HOUR * 1_000_000
    span = [_seconds(t) * 1_000_000 for t in (first, end)]
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).cast("long").alias("change"))
    trips = (
        staged.where((F.col("tpep_pickup_datetime") < ts_literal(end)) & (F.col("tpep_dropoff_datetime") > ts_literal(first)))
        .select("vendor_id", epoch_micros("tpep_pickup_datetime").alias("start"), epoch_micros("tpep_dropoff_datetime").alias("stop"))
        .distinct()
    )
    # The trips already under way at ``first`` count from there.
    begun = change(F.greatest("start", F.lit(span[0])), 1)
    changes = trips.select(F.inline(F.array(begun, change(F.col("stop"), -1)))).where(F.col("at") < span[1])
    every_hour = staged.sparkSession.range(*span, hour_us).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("change"))

    moments = changes.unionByName(every_hour).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("at") / hour_us))
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = (
        moments.withColumn("more", F.sum("change").over(within))
        .groupBy("hour")
        .agg(F.max("more").alias("peak"), F.sum("change").alias("net"), F.sum(F.col("change") * ((F.col("hour") + 1) * hour_us - F.col("at"))).alias("lasting"))
    )
    earlier = Window.partitionBy(F.lit(1)).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # of one row an hour
    carried = F.coalesce(F.sum("net").over(earlier), F.lit(0))
    return hours.select(
        from_epoch_seconds(f"hour * {HOUR}").alias("hour_start"),
        (carried + F.col("peak")).alias("peak_trips"),
        (carried + F.col("lasting") / hour_us).alias("avg_trips"),
    )
