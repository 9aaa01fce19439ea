"""Ready-to-run jobs over a folder of trip inputs.

Each job takes a Spark session and the folder holding ``raw_trips``,
``landed_trips``, ``legacy_trips`` and ``landed_files`` (see
:mod:`meterflow.sources.tables`) and returns a DataFrame. Jobs that maintain
tables build them in a new warehouse under the cluster's shared folder and
return the table read back, so they can be run side by side.

The dates and stamps below describe the monthly load this deployment runs:
the landing manifest, the stamp of the current load, and the re-delivered
monthly file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.operators import audits, demand, durations, marts, profiles, quality, regression, sampling, sketches
from meterflow.operators.merge import ts_literal
from meterflow.operators.staging import reject_counts, stage_trips
from meterflow.plans import history, raw_load, reload, summary_history
from meterflow.plans import staging_build as sb
from meterflow.plans.warehouse import Warehouse
from meterflow.session import new_run_dir
from meterflow.sources import conform, landing
from meterflow.sources import tables as src

# Stamp of the monthly load this deployment runs (whole seconds, no zone).
LOAD_STAMP = dt.datetime(2025, 7, 1, 2, 7, 13)
# Batches stamped at or before this were in staging before the current load.
STAGED_THROUGH = dt.datetime(2025, 5, 1, 2, 7, 13)
# The landing area's re-delivered monthly file.
REDELIVERED_FILE = "yellow_tripdata_2025-05.parquet"
# Stamp of the batch that file was first loaded with.
REDELIVERED_BATCH = dt.datetime(2025, 6, 1, 2, 7, 13)
# Months expected in the landing area, and the months the loader fetches.
MANIFEST_FIRST, MANIFEST_LAST = dt.date(2023, 11, 1), dt.date(2025, 7, 1)
LANDING_FIRST, LANDING_LAST = dt.date(2024, 5, 1), dt.date(2025, 6, 1)
# The months in the raw table, the month to forecast from those before it, and the first day of the congestion fee.
LOADED_FROM, LOADED_UNTIL = dt.datetime(2024, 7, 1), dt.datetime(2025, 6, 1)
FORECAST_FROM = dt.datetime(2025, 5, 1)
FEE_BEGAN, FEE_DAYS = dt.datetime(2025, 1, 5), 84


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows of the whole raw table (not stored)."""
    return stage_trips(src.raw_trips(spark, data_dir))


def _redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return src.landed_trips(spark, data_dir).filter(F.col("source_file").endswith("/" + REDELIVERED_FILE))


# Landing area ------------------------------------------------------------


def pending_month_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected monthly files not yet in the landing area, by exact name."""
    manifest = landing.month_manifest(spark, MANIFEST_FIRST, MANIFEST_LAST)
    return landing.pending_files(manifest, src.landed_files(spark, data_dir))


def land_monthly_files(spark: SparkSession, data_dir: str, overwrite: bool = False) -> DataFrame:
    """Land each expected month unless already landed; one status row per month."""
    wh = Warehouse.fresh(spark, "landing")
    manifest = landing.month_manifest(spark, LANDING_FIRST, LANDING_LAST)
    return landing.land_months(
        src.landed_tables(spark, data_dir),
        manifest,
        src.landed_files(spark, data_dir),
        f"{wh.root}/landing",
        overwrite=overwrite,
    )


def landing_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trip files present in the landing area with size, time and month."""
    return landing.list_month_files(src.landed_files(spark, data_dir))


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined column set and types of all landed files (schema drift)."""
    return landing.landed_schema_profile(src.landed_tables(spark, data_dir))


def legacy_time_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text pickup and dropoff times of legacy files, parsed to timestamps."""
    return conform.legacy_time_columns(src.legacy_trips(spark, data_dir))


def legacy_conform_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy-layout rows loaded by name into the 20 raw source columns."""
    return conform.conform_by_name(src.legacy_trips(spark, data_dir))


def out_of_month_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, pickups inside, before and after its month."""
    return landing.out_of_month_pickups(src.landed_tables(spark, data_dir))


# Raw loads ---------------------------------------------------------------


def _seeded_raw(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A warehouse whose raw table adopts the folder's raw trips in place."""
    wh = Warehouse.fresh(spark, label)
    landed = src.landed_tables(spark, data_dir)
    wh.raw.create_if_absent(raw_load.raw_template(landed))
    wh.raw.attach(src.table_path(data_dir, "raw_trips"))
    return wh


def raw_ingest(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    """Load all landed files into the raw table, inserting only new trip keys."""
    wh = _seeded_raw(spark, data_dir, "raw-ingest")
    batch = raw_load.prepare_batch(src.landed_tables(spark, data_dir), LOAD_STAMP, wh.raw.schema())
    raw_load.ingest(wh.raw, batch, LOAD_STAMP, null_safe=null_safe)
    return wh.raw.read()


def raw_ingest_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw load in which NULL key parts match each other."""
    return raw_ingest(spark, data_dir, null_safe=True)


def raw_catch_up_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed monthly file as its own batch, in month order."""
    wh = _seeded_raw(spark, data_dir, "raw-catch-up")
    batches = raw_load.month_batches(src.landed_tables(spark, data_dir), LOAD_STAMP, dt.timedelta(hours=1))
    raw_load.catch_up(wh.raw, batches)
    return wh.raw.read()


def raw_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A raw load stopped part-way, then rerun with the same stamp."""
    wh = _seeded_raw(spark, data_dir, "raw-restart")
    batch = raw_load.prepare_batch(src.landed_tables(spark, data_dir), LOAD_STAMP, wh.raw.schema())
    try:
        raw_load.ingest(wh.raw, batch, LOAD_STAMP, before_write=raw_load.interrupt_after_first_partition)
    except Exception as stopped:
        if "recovery drill" not in str(stopped):
            raise
    raw_load.ingest(wh.raw, batch, LOAD_STAMP)
    return wh.raw.read()


def raw_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all delivered months, create the raw table from what was landed, and load it."""
    wh = Warehouse.fresh(spark, "first-load")
    landing.land_delivered(src.landed_tables(spark, data_dir), f"{wh.root}/landing")
    folders = [folder for folder, _, _ in landing.landed_month_folders(spark, f"{wh.root}/landing")]
    raw_load.first_load(wh.raw, folders, LOAD_STAMP)
    return wh.raw.read()


# Staging -----------------------------------------------------------------


def _built_staging(spark: SparkSession, data_dir: str, label: str, raw: DataFrame | None = None) -> Warehouse:
    wh = Warehouse.fresh(spark, label)
    sb.full_build(wh.staging, src.raw_trips(spark, data_dir) if raw is None else raw)
    return wh


def staging_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed, filtered staging table built from the whole raw table."""
    return _built_staging(spark, data_dir, "staging-full").staging.read()


def _earlier_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    stamp = F.col(S.LOAD_STAMP)
    limit = F.lit(STAGED_THROUGH.isoformat(sep=" ")).cast("timestamp_ntz")
    return src.raw_trips(spark, data_dir).filter(stamp.isNull() | (stamp <= limit))


def staging_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw rows loaded since the last build and upsert them on the trip key."""
    wh = _built_staging(spark, data_dir, "staging-incremental", _earlier_raw(spark, data_dir))
    sb.incremental_update(wh, src.raw_trips(spark, data_dir))
    return wh.staging.read()


def staging_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the re-delivered file's corrected trips to staging by upsert; contradictory ones go to quarantine."""
    wh = _built_staging(spark, data_dir, "staging-correction")
    rows = conform.stamp_load(conform.conform_by_name(_redelivered(spark, data_dir)), LOAD_STAMP)
    sb.upsert_into_staging(wh, stage_trips(rows), quarantine=True)
    return wh.staging.read()


def legacy_backfill_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy backfill months staged directly, written with the staging layout."""
    wh = Warehouse.fresh(spark, "legacy-backfill")
    rows = conform.stamp_load(conform.conform_by_name(src.legacy_trips(spark, data_dir)), None)
    sb.full_build(wh.staging, rows)
    return wh.staging.read()


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the sixteen required staging columns."""
    return quality.not_null_report(staged(spark, data_dir))


def staging_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows failing a required check; views held back while any exist."""
    wh = _built_staging(spark, data_dir, "staging-gate")
    sb.check_and_publish(spark, wh)
    return sb.failing_staged_rows(wh)


def quality_report_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen NULL checks per vendor, with each vendor's staged rows."""
    return quality.not_null_report_by_vendor(staged(spark, data_dir))


def quality_report_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen NULL checks per pickup month."""
    return quality.not_null_report_by_month(staged(spark, data_dir))


def staging_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows each staging filter rejects."""
    return reject_counts(src.raw_trips(spark, data_dir))


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw load batch against what staging keeps from it."""
    return profiles.batch_reconciliation(src.raw_trips(spark, data_dir))


def restated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup days the latest raw batch changes in the daily summary."""
    raw = src.raw_trips(spark, data_dir)
    return profiles.restated_days(stage_trips(raw), raw)


# Published views and the whole monthly run --------------------------------


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance and revenue per pickup day, from the published view."""
    wh = _built_staging(spark, data_dir, "daily-view")
    sb.publish_views(spark, wh)
    return spark.table(f"{sb.FINAL_DATABASE}.{sb.DAILY_VIEW}").orderBy("trip_date")


def hourly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean speed and revenue per pickup hour, from the published view."""
    wh = _built_staging(spark, data_dir, "hourly-view")
    sb.publish_views(spark, wh)
    return spark.table(f"{sb.FINAL_DATABASE}.{sb.HOURLY_VIEW}").orderBy("trip_hour")


def monthly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One monthly load: raw merge, incremental staging, checks, then the views."""
    wh = _seeded_raw(spark, data_dir, "monthly-run")
    sb.full_build(wh.staging, src.raw_trips(spark, data_dir))
    batch = raw_load.prepare_batch(src.landed_tables(spark, data_dir), LOAD_STAMP, wh.raw.schema())
    raw_load.ingest(wh.raw, batch, LOAD_STAMP)
    sb.incremental_update(wh, wh.raw)
    return sb.check_and_publish(spark, wh).report


def monthly_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monthly load once per landed file, and how each run ended."""
    wh = _seeded_raw(spark, data_dir, "run-history")
    sb.full_build(wh.staging, src.raw_trips(spark, data_dir))
    history.run_files(wh, src.landed_tables(spark, data_dir), LOAD_STAMP, dt.timedelta(hours=1))
    return history.run_history(wh)


def month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily summary after a loaded month was replaced by its re-delivered file."""
    wh = _seeded_raw(spark, data_dir, "month-reload")
    sb.full_build(wh.staging, src.raw_trips(spark, data_dir))
    store = wh.store("final", "daily_summary_table")
    store.write(marts.daily_summary(wh.staging.read()))
    reload.reload_month(wh, _redelivered(spark, data_dir), REDELIVERED_BATCH, LOAD_STAMP, store)
    return store.read()


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a stored daily summary current by recomputing only touched days."""
    wh = _built_staging(spark, data_dir, "daily-refresh", _earlier_raw(spark, data_dir))
    store = wh.store("final", "daily_summary_table")
    store.write(marts.daily_summary(wh.staging.read()))
    source = sb.incremental_update(wh, src.raw_trips(spark, data_dir))
    sb.refresh_daily_summary(wh, store, source)
    return store.read()


def daily_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily summary: first those up to the last load but one, then the newest added."""
    wh = _built_staging(spark, data_dir, "summary-history")
    store, trips = wh.store("final", "daily_summary_history"), wh.staging.read()
    stamp = F.col(summary_history.STAMP)
    summary_history.record_loads(store, trips.where(stamp.isNull() | (stamp <= ts_literal(STAGED_THROUGH))))
    summary_history.record_loads(store, trips)
    return summary_history.summary_versions(store)


# Summaries over staged trips ---------------------------------------------


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: trips, revenue, tips, mean distance and mean duration."""
    return marts.monthly_summary(staged(spark, data_dir))


def daily_summary_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary split by vendor; trips without a vendor form their own group."""
    return marts.daily_summary_by_vendor(staged(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand by weekday (1 = Monday) and pickup hour: trips, mean duration, revenue."""
    return marts.weekday_hour_profile(staged(spark, data_dir))


def pickup_zone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue and mean distance for every pickup zone."""
    return marts.pickup_zone_daily(staged(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, means and revenue of every directed pickup-to-dropoff zone pair."""
    return marts.route_summary(staged(spark, data_dir))


def top_routes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest zone pairs of each pickup month, ties broken by zone numbers."""
    return marts.top_routes_by_month(staged(spark, data_dir))


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tipping per payment type."""
    return marts.payment_type_summary(staged(spark, data_dir))


def fee_breakdown_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums of every charge and how far totals differ from their parts."""
    return marts.fee_breakdown_daily(staged(spark, data_dir))


def tip_ratio_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping of card-paid trips per pickup hour."""
    return marts.tip_ratio_by_hour(staged(spark, data_dir))


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips per five-minute duration bin (last bin open) with shares."""
    return marts.trip_duration_histogram(staged(spark, data_dir))


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips per one-mile distance bin with mean fare and duration."""
    return marts.trip_distance_histogram(staged(spark, data_dir))


def passenger_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips per recorded passenger count, no count as its own group."""
    return marts.passenger_count_profile(staged(spark, data_dir))


def store_forward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips held in vehicle memory before sending, per pickup month and vendor."""
    return marts.store_forward_share(staged(spark, data_dir))


def vendor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vendor's trips, revenue and share of the month's trips."""
    return marts.vendor_monthly_share(staged(spark, data_dir))


def airport_pickup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume and revenue of trips charged the airport fee."""
    return marts.airport_pickup_daily(staged(spark, data_dir))


def ratecode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, mean fare, mean distance and revenue per rate code."""
    return marts.ratecode_summary(staged(spark, data_dir))


def pickup_zone_rank_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pickup zone ranked by trips within its month (ties share a rank)."""
    return marts.pickup_zone_rank_monthly(staged(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with its month-to-date running total."""
    return marts.daily_revenue_running_total(staged(spark, data_dir))


def hourly_speed_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and maximum of whole-mph speed per pickup hour."""
    return marts.hourly_speed_median(staged(spark, data_dir))


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged pickups, mean duration and mean fare per pickup zone and hour of day."""
    return marts.hourly_zone_demand(staged(spark, data_dir))


def zone_flow_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups, dropoffs and net vehicle flow for every zone."""
    return marts.zone_flow_balance_daily(staged(spark, data_dir))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with far fewer or more trips than usual for the weekday, as after an incomplete or a double load."""
    return demand.daily_volume_alerts(staged(spark, data_dir), LOADED_FROM, LOADED_UNTIL)


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone that another trip on the same route started within five minutes of."""
    return demand.shareable_trips(staged(spark, data_dir))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pickups per zone in the last loaded month, forecast from the months before, beside what happened."""
    return demand.zone_demand_forecast(staged(spark, data_dir), LOADED_FROM, FORECAST_FROM, LOADED_UNTIL)


def congestion_fee_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, charges and speed per pickup zone in equal spans before and after the congestion fee began."""
    return demand.fee_effect(staged(spark, data_dir), FEE_BEGAN, FEE_DAYS)


def active_trips_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis carry passengers at the same time, hour by hour, to size the fleet."""
    return demand.active_trips_hourly(staged(spark, data_dir), LOADED_FROM, LOADED_UNTIL)


def overcharge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips charged more than twice the usual fare of comparable trips."""
    return audits.overcharged_trips(staged(spark, data_dir))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's trips beside the durations that a model of the months before estimates.

    The estimates are NULL if there are no earlier trips to learn from.
    """
    trips = _built_staging(spark, data_dir, "duration-model").staging.read()
    pickup = F.col("tpep_pickup_datetime")
    past = trips.where((pickup >= ts_literal(LOADED_FROM)) & (pickup < ts_literal(FORECAST_FROM)))
    ahead = trips.where((pickup >= ts_literal(FORECAST_FROM)) & (pickup < ts_literal(LOADED_UNTIL)))
    ahead = ahead.select(*durations.KNOWN_AT_PICKUP, "trip_duration")
    if past.isEmpty():
        return ahead.withColumn("predicted_duration", F.lit(None).cast("double"))
    path = f"{new_run_dir(spark, 'duration-model')}/model"
    durations.fit_duration_model(past, path)
    return durations.estimated_durations(ahead, path)


def approx_daily_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile fare per day (rank error under 1%)."""
    return sketches.daily_fare_quantiles(staged(spark, data_dir))


def approx_distinct_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct zone pairs served per day (HyperLogLog, about 1% error)."""
    return sketches.daily_distinct_routes(staged(spark, data_dir))


def approx_zone_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones holding at least five percent of their month's trips."""
    return sketches.zone_heavy_hitters(staged(spark, data_dir))


def fare_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fare per mile and per minute for each rate code."""
    return regression.fare_rate_fit(staged(spark, data_dir))


def sampled_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable one-percent Bernoulli sample of staged trips for manual audit."""
    return sampling.audit_sample(staged(spark, data_dir))


# Raw-side diagnostics ----------------------------------------------------


def duplicate_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys held by several raw rows: copies, distinct versions and stamps."""
    return profiles.duplicate_keys(src.raw_trips(spark, data_dir))


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count and share of every raw column."""
    return profiles.null_profile(src.raw_trips(spark, data_dir))


def dropped_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-delivered trips whose corrected values an insert-only load would drop."""
    return profiles.dropped_corrections(_redelivered(spark, data_dir), src.raw_trips(spark, data_dir))


def batch_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each numeric column's values shift from one load to the next."""
    return audits.batch_value_drift(src.raw_trips(spark, data_dir))


def load_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stamped raw batch: trips on time, late, dated after the load, and other."""
    return profiles.load_lag_profile(src.raw_trips(spark, data_dir))

