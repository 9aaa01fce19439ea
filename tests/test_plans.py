"""Physical plans: everything stays in the JVM, aggregates combine partially, lookups are pruned."""

from __future__ import annotations

import pytest

from meterflow import schema as S
from meterflow.operators.merge import insert_only, prune_to_batch_months
from meterflow.plans import jobs, raw_load
from meterflow.sources import tables as src

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

# Reports computed straight from the input tables (no stored state).
REPORTS = [
    "monthly_summary", "daily_summary_by_vendor", "weekday_hour_profile", "pickup_zone_daily", "route_summary",
    "top_routes_by_month", "payment_type_summary", "fee_breakdown_daily", "tip_ratio_by_hour",
    "trip_duration_histogram", "trip_distance_histogram", "passenger_count_profile", "store_forward_share",
    "vendor_monthly_share", "airport_pickup_daily", "ratecode_summary", "pickup_zone_rank_monthly",
    "daily_revenue_running_total", "hourly_speed_median", "zone_flow_balance_daily", "approx_daily_fare_quantiles",
    "approx_distinct_routes_daily", "approx_zone_heavy_hitters", "fare_rate_fit", "staging_quality_report",
    "quality_report_by_month", "quality_report_by_vendor", "staging_reject_counts", "batch_reconciliation",
    "restated_days", "duplicate_trip_keys", "raw_null_profile", "dropped_corrections", "load_lag_profile",
    "out_of_month_pickups", "landing_schema_inference", "legacy_conform_by_name", "hourly_zone_demand",
]


def _plan(spark, df) -> str:
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_in_the_jvm_with_partial_aggregation(spark, data_root, name):
    plan = _plan(spark, getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), name
    if "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan:
        assert "partial_" in plan, name


def test_raw_lookup_is_pruned_to_the_batch_months(spark, data_root):
    folder = f"{data_root}/sf0.001"
    batch = raw_load.prepare_batch(src.landed_tables(spark, folder), jobs.LOAD_STAMP)
    stored = src.raw_trips(spark, folder).select(*S.RAW_KEY)
    plan = _plan(spark, insert_only(batch, prune_to_batch_months(stored, batch, "tpep_pickup_datetime"), S.RAW_KEY))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan and "LessThan(tpep_pickup_datetime" in plan
    assert "ReadSchema: struct<VendorID:int,tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz>" in plan
