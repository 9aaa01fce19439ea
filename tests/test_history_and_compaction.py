"""Stored versions of the daily summary, and the merging of small staging files."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, spark_rows
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from meterflow.operators.marts import daily_summary
from meterflow.operators.staging import with_pickup_month
from meterflow.plans import compaction, jobs
from meterflow.plans.staging_build import publish_views
from meterflow.plans.summary_history import STAMP, record_loads, summary_versions
from meterflow.plans.warehouse import LOAD_COLUMN, CompactedLoads, Warehouse


def _rows(df):
    return spark_rows(df, df.columns)


def test_loads_recorded_one_by_one_equal_all_at_once(spark, data_root):
    staged = jobs.staged(spark, f"{data_root}/sf0.001").select("tpep_pickup_datetime", "trip_distance", "total_amount", STAMP).cache()
    wh = Warehouse.fresh(spark, "test-versions")
    steps, whole = wh.store("final", "steps"), wh.store("final", "whole")
    stamps = sorted((r[0] for r in staged.select(STAMP).distinct().collect()), key=lambda s: (s is not None, s))
    for stamp in stamps:
        load = staged.where(F.col(STAMP).eqNullSafe(F.lit(stamp).cast("timestamp_ntz")))
        assert record_loads(steps, load)
        path = steps.current_path()
        assert not record_loads(steps, load) and steps.current_path() == path
    assert record_loads(whole, staged)
    assert_same_rows(_rows(summary_versions(steps)), _rows(summary_versions(whole)))
    current = summary_versions(steps).where("valid_to IS NULL").drop("valid_from", "valid_to")
    assert_same_rows(_rows(current), _rows(daily_summary(staged).select(*current.columns)))


def test_the_history_of_no_trips_is_empty(spark, data_root):
    store = Warehouse.fresh(spark, "test-no-versions").store("final", "versions")
    staged = jobs.staged(spark, f"{data_root}/sf0.001")
    record_loads(store, staged.limit(0))
    assert summary_versions(store).count() == 0
    assert record_loads(store, staged)


@pytest.fixture()
def scattered(spark, data_root) -> Warehouse:
    """Staged trips of two months in three loads, several files each."""
    wh = Warehouse.fresh(spark, "test-compaction")
    staged = jobs.staged(spark, f"{data_root}/sf0.001").where("tpep_pickup_datetime >= '2024-09-01' AND tpep_pickup_datetime < '2024-11-01'")
    load = F.format_string("load-%d", F.dayofmonth("tpep_pickup_datetime") % 3)
    wh.staging.put(with_pickup_month(staged.union(staged.limit(5))).repartition(4).withColumn(LOAD_COLUMN, load))
    return wh


def test_compaction_keeps_rows_and_runs_once(spark, scattered):
    table = scattered.staging
    before, files = _rows(table.read()), sum(n for n, _ in table.parts().values())
    publish_views(spark, scattered)
    view = spark.table("final.daily_summary")
    days = _rows(view)
    compaction.compact(table)
    parts = table.parts()
    assert files > 6 and [n for n, _ in parts.values()] == [1, 1]
    assert_same_rows(_rows(table.read()), before)
    # A view published earlier still reads each trip once, and so does one published now.
    assert_same_rows(_rows(spark.table("final.daily_summary")), days)
    publish_views(spark, scattered)
    assert_same_rows(_rows(spark.table("final.daily_summary")), days)
    compaction.compact(table)
    assert table.parts() == parts


def test_a_failed_compaction_changes_nothing(scattered, monkeypatch):
    table = scattered.staging
    before, parts = _rows(table.read()), table.parts()

    def stop(*_):
        raise OSError("stopped for the test")

    with monkeypatch.context() as m:
        m.setattr(CompactedLoads, "replace", stop)
        with pytest.raises(OSError):
            compaction.compact(table)
    assert table.parts() == parts
    assert_same_rows(_rows(table.read()), before)
    compaction.compact(table)
    assert len(table.parts()) == 2
    assert_same_rows(_rows(table.read()), before)


def test_merged_files_are_not_written_by_partition(scattered, monkeypatch):
    """Such a write sorts all rows of a large file by month, in one task's memory."""
    table = scattered.staging
    before = _rows(table.read())
    with monkeypatch.context() as m:
        m.delattr(DataFrameWriter, "partitionBy")
        compaction.compact(table)
    assert len(table.parts()) == 2
    assert_same_rows(_rows(table.read()), before)


def test_only_small_files_are_merged(scattered):
    parts = {("a", "x"): (3, 300), ("a", "y"): (5, 20), ("b", "x"): (1, 5), ("c", "x"): (2, 60), ("c", "y"): (40, 1000)}
    # Files of 64 bytes are large enough here, and 128 bytes of small ones make one.
    assert compaction.mergeable(parts, 64, 128) == {"a": (1, [("a", "y")]), "c": (8, [("c", "x"), ("c", "y")])}
    assert dt.date.fromisoformat(min(scattered.staging.parts())[0]) == dt.date(2024, 9, 1)
