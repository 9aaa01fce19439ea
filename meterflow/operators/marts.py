"""Summaries of staged trips.

Every summary is a grouped aggregate, which Spark plans as a partial
aggregate before the shuffle and a final one after it, so a hot group (one
pickup zone holds about a tenth of all trips) is combined on the map side and
never lands whole in one task. Shares and ranks are computed after the
aggregate, over the few summary rows, never over trips.

The daily and hourly summaries are also published as catalog views. Their one
definition is Spark SQL text over a relation named ``{staged}``, used both for
the view and for the DataFrame function, so the two can never disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.functions import day_start, hour_of_day, iso_weekday, month_start, store_forward_state

DAILY_SUMMARY_SQL = """
SELECT CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP_NTZ) AS trip_date,
       COUNT(*) AS total_trips,
       AVG(trip_distance) AS avg_trip_distance,
       SUM(total_amount) AS total_revenue
FROM {staged}
GROUP BY CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP_NTZ)
"""

HOURLY_PATTERNS_SQL = """
SELECT CAST(HOUR(tpep_pickup_datetime) AS INT) AS trip_hour,
       COUNT(*) AS total_trips,
       AVG(trip_distance / NULLIF(trip_duration, 0) * 60) AS avg_speed_mph,
       SUM(total_amount) AS total_revenue
FROM {staged}
GROUP BY CAST(HOUR(tpep_pickup_datetime) AS INT)
"""


def _sql(staged: DataFrame, text: str) -> DataFrame:
    return staged.sparkSession.sql(text, staged=staged)


def daily_summary(staged: DataFrame) -> DataFrame:
    """Trips, mean distance and revenue per pickup day, ordered by day."""
    return _sql(staged, DAILY_SUMMARY_SQL).orderBy("trip_date")


def hourly_patterns(staged: DataFrame) -> DataFrame:
    """Trips, mean per-trip speed and revenue per pickup hour, ordered by hour.

    Speed is the mean over trips of distance over rounded minutes, leaving out
    trips of zero rounded minutes.
    """
    return _sql(staged, HOURLY_PATTERNS_SQL).orderBy("trip_hour")


def _trips() -> F.Column:
    return F.count(F.lit(1)).alias("total_trips")


def monthly_summary(staged: DataFrame) -> DataFrame:
    """Volume, revenue, tips, mean distance and mean duration per pickup month."""
    return staged.groupBy(month_start("tpep_pickup_datetime").alias("trip_month")).agg(
        _trips(),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration").alias("avg_trip_duration"),
    )


def daily_summary_by_vendor(staged: DataFrame) -> DataFrame:
    """The daily summary split by vendor; trips without a vendor form one group."""
    return staged.groupBy(day_start("tpep_pickup_datetime").alias("trip_date"), "vendor_id").agg(
        _trips(),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.sum("total_amount").alias("total_revenue"),
    )


def weekday_hour_profile(staged: DataFrame) -> DataFrame:
    """Trips, mean duration and revenue per weekday (1 = Monday) and hour."""
    return staged.groupBy(
        iso_weekday("tpep_pickup_datetime").alias("weekday"),
        hour_of_day("tpep_pickup_datetime").alias("trip_hour"),
    ).agg(
        _trips(),
        F.avg("trip_duration").alias("avg_trip_duration"),
        F.sum("total_amount").alias("total_revenue"),
    )


def pickup_zone_daily(staged: DataFrame) -> DataFrame:
    """Trips, revenue and mean distance per pickup day and pickup zone."""
    return staged.groupBy(day_start("tpep_pickup_datetime").alias("trip_date"), "pu_location_id").agg(
        _trips(),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def route_summary(staged: DataFrame) -> DataFrame:
    """Per directed pickup-to-dropoff zone pair: volume, means and revenue."""
    return staged.groupBy("pu_location_id", "do_location_id").agg(
        _trips(),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("trip_duration").alias("avg_trip_duration"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("total_amount").alias("total_revenue"),
    )


def top_routes_by_month(staged: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest zone pairs of each pickup month.

    Ties go to the lower pickup zone, then the lower dropoff zone. The ranking
    window runs over per-pair counts, at most one row per pair and month.
    """
    counts = staged.groupBy(
        month_start("tpep_pickup_datetime").alias("trip_month"), "pu_location_id", "do_location_id"
    ).agg(_trips())
    w = Window.partitionBy("trip_month").orderBy(
        F.col("total_trips").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()
    )
    return (
        counts.withColumn("route_rank", F.row_number().over(w).cast("int"))
        .filter(F.col("route_rank") <= k)
        .select("trip_month", "route_rank", "pu_location_id", "do_location_id", "total_trips")
    )


def payment_type_summary(staged: DataFrame) -> DataFrame:
    """Trips, revenue and tipping per payment type."""
    return staged.groupBy("payment_type").agg(
        _trips(),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("tip_amount").alias("avg_tip_amount"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.avg("tip_ratio_pct").alias("avg_tip_ratio_pct"),
    )


def fee_breakdown_daily(staged: DataFrame) -> DataFrame:
    """Daily sums of each charge and the gap between totals and their parts.

    The gap is the summed total minus the nine summed charges, a charge with
    no value on the day counting as 0.
    """
    sums = [F.sum(c).alias(f"sum_{c}") for c in S.CHARGE_COLUMNS + ["total_amount"]]
    daily = staged.groupBy(day_start("tpep_pickup_datetime").alias("trip_date")).agg(*sums)
    parts = None
    for c in S.CHARGE_COLUMNS:
        term = F.coalesce(F.col(f"sum_{c}"), F.lit(0.0))
        parts = term if parts is None else parts + term
    return daily.withColumn("charge_gap", F.coalesce(F.col("sum_total_amount"), F.lit(0.0)) - parts)


def tip_ratio_by_hour(staged: DataFrame, card_payment_type: int = 1) -> DataFrame:
    """Tipping of card-paid trips per pickup hour."""
    return (
        staged.filter(F.col("payment_type") == card_payment_type)
        .groupBy(hour_of_day("tpep_pickup_datetime").alias("trip_hour"))
        .agg(
            F.count(F.lit(1)).alias("card_trips"),
            F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
            F.avg("tip_ratio_pct").alias("avg_tip_ratio_pct"),
            F.sum("tip_amount").alias("total_tips"),
        )
    )


def _with_share(df: DataFrame, count_col: str, out_col: str, by: list[str]) -> DataFrame:
    """Add ``count / total of count`` within ``by`` (or overall)."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(out_col, F.col(count_col) / F.sum(count_col).over(w))


def trip_duration_histogram(staged: DataFrame, bin_minutes: int = 5, last_bin: int = 120) -> DataFrame:
    """Staged trips per duration bin; the last bin is open-ended."""
    d = F.col("trip_duration")
    bin_start = F.when(d < last_bin, (F.floor(d / bin_minutes) * bin_minutes)).otherwise(F.lit(last_bin))
    counts = staged.groupBy(bin_start.cast("int").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("avg_trip_distance")
    )
    return _with_share(counts, "trips", "share", []).select("bin_start", "trips", "share", "avg_trip_distance")


def trip_distance_histogram(staged: DataFrame) -> DataFrame:
    """Staged trips per whole-mile distance bin with mean fare and duration."""
    return staged.groupBy(F.floor("trip_distance").cast("int").alias("bin_start")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_duration").alias("avg_trip_duration"),
    )


def passenger_count_profile(staged: DataFrame) -> DataFrame:
    """Staged trips per recorded passenger count; no count is its own group."""
    counts = staged.groupBy("passenger_count").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.avg("total_amount").alias("avg_total_amount"),
    )
    return _with_share(counts, "trips", "share", [])


def store_forward_share(staged: DataFrame) -> DataFrame:
    """Trips held in vehicle memory before sending, per pickup month and vendor."""
    state = store_forward_state("store_and_fwd_flag")
    return staged.groupBy(month_start("tpep_pickup_datetime").alias("trip_month"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(state == "held").alias("held_trips"),
        F.count_if(state == "unknown").alias("unknown_flag_trips"),
    )


def vendor_monthly_share(staged: DataFrame) -> DataFrame:
    """Each vendor's trips, revenue and share of the month's trips."""
    counts = staged.groupBy(month_start("tpep_pickup_datetime").alias("trip_month"), "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return _with_share(counts, "trips", "trip_share", ["trip_month"])


def airport_pickup_daily(staged: DataFrame) -> DataFrame:
    """Daily volume and revenue of trips charged the airport fee."""
    return (
        staged.filter(F.col("airport_fee") > 0)
        .groupBy(day_start("tpep_pickup_datetime").alias("trip_date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("airport_fee").alias("airport_fees"),
            F.sum("total_amount").alias("revenue"),
            F.avg("trip_distance").alias("avg_trip_distance"),
        )
    )


def ratecode_summary(staged: DataFrame) -> DataFrame:
    """Volume, mean fare, mean distance and revenue per rate code."""
    return staged.groupBy("ratecode_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.sum("total_amount").alias("revenue"),
    )


def pickup_zone_rank_monthly(staged: DataFrame) -> DataFrame:
    """Rank of every pickup zone by trips within its pickup month (ties share)."""
    counts = staged.groupBy(month_start("tpep_pickup_datetime").alias("trip_month"), "pu_location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = Window.partitionBy("trip_month").orderBy(F.col("trips").desc())
    return (
        _with_share(counts, "trips", "month_share", ["trip_month"])
        .withColumn("zone_rank", F.rank().over(w).cast("int"))
        .select("trip_month", "pu_location_id", "trips", "zone_rank", "month_share")
    )


def daily_revenue_running_total(staged: DataFrame) -> DataFrame:
    """Daily revenue with its month-to-date running total."""
    daily = staged.groupBy(day_start("tpep_pickup_datetime").alias("trip_date")).agg(
        F.sum("total_amount").alias("revenue")
    )
    w = (
        Window.partitionBy(month_start("trip_date"))
        .orderBy("trip_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("month_to_date", F.sum("revenue").over(w))


def hourly_speed_median(staged: DataFrame) -> DataFrame:
    """Exact median and maximum of whole-mph speed per pickup hour.

    ``percentile`` keeps one counter per distinct value, not per trip, and
    merges partial counters across tasks, so a busy hour costs memory in
    proportion to its distinct speeds only.
    """
    return (
        staged.filter(F.col("trip_speed").isNotNull())
        .groupBy(hour_of_day("tpep_pickup_datetime").alias("trip_hour"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.percentile(F.col("trip_speed"), 0.5).cast("double").alias("median_speed"),
            F.max("trip_speed").alias("max_speed"),
        )
    )


def zone_flow_balance_daily(staged: DataFrame) -> DataFrame:
    """Pickups, dropoffs and net vehicle flow per day and zone.

    Each trip is emitted twice, once at its pickup zone and date and once at
    its dropoff zone and date, so one scan and one aggregate cover both sides.
    """
    ends = F.explode(
        F.array(
            F.struct(
                day_start("tpep_pickup_datetime").alias("trip_date"),
                F.col("pu_location_id").alias("location_id"),
                F.lit(1).alias("pickup"),
                F.lit(0).alias("dropoff"),
            ),
            F.struct(
                day_start("tpep_dropoff_datetime").alias("trip_date"),
                F.col("do_location_id").alias("location_id"),
                F.lit(0).alias("pickup"),
                F.lit(1).alias("dropoff"),
            ),
        )
    ).alias("end")
    flows = (
        staged.select(ends)
        .select("end.*")
        .groupBy("trip_date", "location_id")
        .agg(F.sum("pickup").cast("bigint").alias("pickups"), F.sum("dropoff").cast("bigint").alias("dropoffs"))
    )
    return flows.withColumn("net_flow", F.col("pickups") - F.col("dropoffs"))


def hourly_zone_demand(staged: DataFrame) -> DataFrame:
    """Staged pickups per pickup zone and hour of day across all dates.

    A demand map for dispatch: trips, mean duration and mean fare for every
    (zone, hour) that holds a staged trip.
    """
    return staged.groupBy("pu_location_id", hour_of_day("tpep_pickup_datetime").alias("trip_hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration").alias("avg_trip_duration"),
        F.avg("fare_amount").alias("avg_fare"),
    )
