"""Staging filters, types and metrics on hand-built boundary rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from edge_rows import CASES, raw_edge_rows

from meterflow import schema as S
from meterflow.operators import marts, quality
from meterflow.operators.staging import reject_counts, stage_trips, with_pickup_month


def _staged_by_case(spark):
    rows = stage_trips(raw_edge_rows(spark)).collect()
    return {r["vendor_id"]: r for r in rows}, rows


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_edge_rows_keep_and_metrics(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        by_case, rows = _staged_by_case(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    kept_cases = {c for c, (_, exp) in CASES.items() if exp[0]}
    null_vendor = [r for r in rows if r["vendor_id"] is None]
    assert {c for c in by_case if c is not None} | ({19} if null_vendor else set()) == kept_cases
    for case, (_, expected) in CASES.items():
        if not expected[0]:
            continue
        row = null_vendor[0] if case == 19 else by_case[case]
        assert (row["trip_duration"], row["trip_speed"], row["tip_ratio_pct"]) == expected[1:], case


def test_staging_columns_and_types(spark):
    staged = stage_trips(raw_edge_rows(spark))
    assert staged.columns == S.STAGING_COLUMNS
    assert staged.schema == S.STAGING_SCHEMA


def test_load_stamp_cut_to_whole_seconds(spark):
    raw = raw_edge_rows(spark).limit(1)
    raw = raw.withColumn(S.LOAD_STAMP, raw[S.LOAD_STAMP] + dt.timedelta(microseconds=750000))
    stamp = stage_trips(raw).first()["_etl_extract_dt"]
    assert stamp == dt.datetime(2024, 2, 1, 2, 7, 13)


def test_daily_and_hourly_on_edge_rows(spark, new_york):
    staged = stage_trips(raw_edge_rows(spark))
    daily = {r["trip_date"]: r for r in marts.daily_summary(staged).collect()}
    jan15 = daily[dt.datetime(2024, 1, 15)]
    assert jan15["total_trips"] == 12
    assert jan15["avg_trip_distance"] == pytest.approx(9.966667, abs=1e-6)
    assert jan15["total_revenue"] == pytest.approx(180.0)
    assert daily[dt.datetime(2024, 3, 10)]["total_trips"] == 1
    hourly = {r["trip_hour"]: r for r in marts.hourly_patterns(staged).collect()}
    assert (hourly[2]["total_trips"], hourly[2]["avg_speed_mph"]) == (1, pytest.approx(12.0))
    assert hourly[8]["total_trips"] == 11
    assert hourly[8]["avg_speed_mph"] == pytest.approx(966.31, abs=1e-6)
    assert hourly[8]["total_revenue"] == pytest.approx(165.0)
    assert hourly[23]["total_trips"] == 1


def test_quality_report_on_edge_rows(spark):
    staged = stage_trips(raw_edge_rows(spark))
    report = {r["column_name"]: (r["failures"], r["passed"]) for r in quality.not_null_report(staged).collect()}
    assert len(report) == 16
    assert report["trip_speed"] == (1, False)
    assert report["vendor_id"] == (1, False)
    assert all(v == (0, True) for k, v in report.items() if k not in ("trip_speed", "vendor_id"))
    failing = quality.failing_rows(staged).collect()
    assert sorted(tuple(r["failed_columns"]) for r in failing) == [("trip_speed",), ("vendor_id",)]


def test_quality_report_on_empty_table(spark):
    staged = stage_trips(raw_edge_rows(spark).limit(0))
    report = quality.not_null_report(staged).collect()
    assert len(report) == 16 and all(r["failures"] == 0 and r["passed"] for r in report)


def test_reject_counts_on_edge_rows(spark):
    counts = {r["rule"]: r["rejected_rows"] for r in reject_counts(raw_edge_rows(spark)).collect()}
    assert counts == {
        "fare_negative": 2,
        "total_negative": 1,
        "not_chronological": 2,
        "distance_out_of_range": 2,
        "pickup_location_missing": 1,
        "dropoff_location_missing": 1,
        "any_rule": 9,
    }


def test_filters_reach_the_scan_and_no_python_runs(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/raw_trips.parquet")
    df = marts.daily_summary(stage_trips(raw))
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "PushedFilters" in plan
    for pushed in ("GreaterThanOrEqual(fare_amount,0.0)", "IsNotNull(PULocationID)", "LessThanOrEqual(trip_distance,100.0)"):
        assert pushed in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_count(1)" in plan
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,tpep_dropoff_datetime:timestamp_ntz,trip_distance:double," in plan


def test_staging_code_is_small_enough_to_be_compiled(spark, tmp_path):
    """The JVM interprets methods of over 8000 bytes, which makes staging about ten times slower."""
    raw_edge_rows(spark).write.parquet(f"{tmp_path}/raw")
    staged = with_pickup_month(stage_trips(spark.read.parquet(f"{tmp_path}/raw")))
    code = spark.sparkContext._jvm.PythonSQLUtils.explainString(staged._jdf.queryExecution(), "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000
