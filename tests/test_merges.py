"""Insert-only and upsert merges, watermarks, manifests and landing on small built tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from edge_rows import raw_edge_rows
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.operators.merge import AmbiguousMergeError, newer_than, upsert
from meterflow.operators.staging import stage_trips
from meterflow.plans import raw_load
from meterflow.plans import staging_build as sb
from meterflow.plans.warehouse import StagingTable, Warehouse

STAMP_1 = dt.datetime(2024, 2, 1, 0, 0, 0)
STAMP_2 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _batch(spark, stamp, cases=None):
    rows = raw_edge_rows(spark)
    if cases is not None:
        rows = rows.filter(F.col("VendorID").isin(cases) | (F.lit(19 in cases) & F.col("VendorID").isNull()))
    return rows.withColumn(S.LOAD_STAMP, F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replaying_a_batch_inserts_nothing(spark):
    wh = Warehouse.fresh(spark, "test-replay")
    raw_load.ingest(wh.raw, _batch(spark, STAMP_1, [1, 2, 3]), STAMP_1)
    raw_load.ingest(wh.raw, _batch(spark, STAMP_2, [1, 2, 3]), STAMP_2)
    assert wh.raw.read().count() == 3


def test_copies_in_one_batch_all_go_in(spark):
    wh = Warehouse.fresh(spark, "test-copies")
    batch = _batch(spark, STAMP_1, [1, 2])
    raw_load.ingest(wh.raw, batch.unionByName(batch.filter(F.col("VendorID") == 1)), STAMP_1)
    assert wh.raw.read().filter(F.col("VendorID") == 1).count() == 2


def test_a_later_correction_is_dropped(spark):
    wh = Warehouse.fresh(spark, "test-correction")
    raw_load.ingest(wh.raw, _batch(spark, STAMP_1, [1]), STAMP_1)
    corrected = _batch(spark, STAMP_2, [1]).withColumn("fare_amount", F.lit(99.0))
    raw_load.ingest(wh.raw, corrected, STAMP_2)
    assert [r["fare_amount"] for r in wh.raw.read().collect()] == [10.0]


def test_null_vendor_rows_repeat_unless_null_safe(spark):
    for null_safe, expected in ((False, 2), (True, 1)):
        wh = Warehouse.fresh(spark, "test-null-key")
        raw_load.ingest(wh.raw, _batch(spark, STAMP_1, [19]), STAMP_1, null_safe=null_safe)
        raw_load.ingest(wh.raw, _batch(spark, STAMP_2, [19]), STAMP_2, null_safe=null_safe)
        assert wh.raw.read().filter(F.col("VendorID").isNull()).count() == expected


def test_stale_stamp_is_rejected_and_same_stamp_rerun_is_safe(spark):
    wh = Warehouse.fresh(spark, "test-stamp")
    raw_load.ingest(wh.raw, _batch(spark, STAMP_2, [1, 19]), STAMP_2)
    with pytest.raises(raw_load.StaleStampError):
        raw_load.ingest(wh.raw, _batch(spark, STAMP_1, [2]), STAMP_1)
    raw_load.ingest(wh.raw, _batch(spark, STAMP_2, [1, 19]), STAMP_2)
    assert wh.raw.read().count() == 2


def test_stopped_load_leaves_no_rows_and_rerun_completes(spark):
    wh = Warehouse.fresh(spark, "test-stop")
    raw_load.ingest(wh.raw, _batch(spark, STAMP_1, [1]), STAMP_1)
    batch = _batch(spark, STAMP_2).repartition(4)
    with pytest.raises(Exception, match="recovery drill"):
        raw_load.ingest(wh.raw, batch, STAMP_2, before_write=raw_load.interrupt_after_first_partition)
    assert wh.raw.read().count() == 1
    raw_load.ingest(wh.raw, batch, STAMP_2)
    clean = Warehouse.fresh(spark, "test-stop-clean")
    raw_load.ingest(clean.raw, _batch(spark, STAMP_1, [1]), STAMP_1)
    raw_load.ingest(clean.raw, batch, STAMP_2)
    assert _rows(wh.raw.read()) == _rows(clean.raw.read())


def test_new_column_reads_null_in_older_batches(spark):
    wh = Warehouse.fresh(spark, "test-add-column")
    without_stamp = S.RAW_SOURCE_SCHEMA
    wh.raw.create_if_absent(without_stamp)
    assert S.LOAD_STAMP not in wh.raw.schema().fieldNames()
    raw_load.ingest(wh.raw, _batch(spark, STAMP_1, [1]), STAMP_1)
    assert wh.raw.schema().fieldNames() == S.RAW_COLUMNS


def test_watermark_selects_strictly_newer_rows(spark):
    rows = _batch(spark, STAMP_1, [1]).unionByName(_batch(spark, STAMP_2, [2]))
    assert newer_than(rows, S.LOAD_STAMP, STAMP_1).count() == 1
    assert newer_than(rows, S.LOAD_STAMP, None).count() == 2


def test_upsert_updates_inserts_and_keeps(spark):
    target = stage_trips(_batch(spark, STAMP_1, [1, 2, 3]))
    changed = stage_trips(_batch(spark, STAMP_2, [1]).withColumn("fare_amount", F.lit(12.0)))
    new = stage_trips(_batch(spark, STAMP_2, [8]))
    out = upsert(target, changed.unionByName(new), S.STAGING_KEY)
    fares = sorted((r["vendor_id"], r["fare_amount"]) for r in out.collect())
    assert fares == [(1, 12.0), (2, 10.0), (3, 0.0), (8, 10.0)]


def test_upsert_replaces_each_repeated_target_row(spark):
    one = stage_trips(_batch(spark, STAMP_1, [1]))
    target = one.unionByName(one)
    source = stage_trips(_batch(spark, STAMP_2, [1]).withColumn("tip_amount", F.lit(3.0)))
    out = upsert(target, source, S.STAGING_KEY).collect()
    assert [r["tip_amount"] for r in out] == [3.0, 3.0]


def test_ambiguous_upsert_fails_and_leaves_target_unchanged(spark):
    wh = Warehouse.fresh(spark, "test-ambiguous")
    sb.full_build(wh.staging, _batch(spark, STAMP_1, [1, 2]))
    before = _rows(wh.staging.read())
    source = stage_trips(_batch(spark, STAMP_2, [1]))
    with pytest.raises(AmbiguousMergeError):
        sb.upsert_into_staging(wh, source.unionByName(source))
    assert _rows(wh.staging.read()) == before


def test_contradictory_corrections_go_to_quarantine(spark):
    wh = Warehouse.fresh(spark, "test-quarantine")
    sb.full_build(wh.staging, _batch(spark, STAMP_1, [1, 2, 3]))
    fare = lambda case, value: stage_trips(_batch(spark, STAMP_2, [case]).withColumn("fare_amount", F.lit(value)))
    # Trip 1 comes in two versions, trip 2 twice alike, and trip 8 is new and comes in two versions.
    rows = [fare(1, 11.0), fare(1, 12.0), fare(2, 13.0), fare(2, 13.0), fare(8, 14.0), fare(8, 15.0)]
    source = reduce(DataFrame.unionByName, rows)
    for _ in range(2):
        sb.upsert_into_staging(wh, source, quarantine=True)
        fares = sorted((r["vendor_id"], r["fare_amount"]) for r in wh.staging.read().collect())
        assert fares == [(1, 10.0), (2, 13.0), (3, 0.0), (8, 14.0), (8, 15.0)]
        assert sorted((r["vendor_id"], r["fare_amount"]) for r in wh.staging.quarantined().collect()) == [(1, 11.0), (1, 12.0)]


def test_upsert_rewrites_only_touched_months(spark):
    wh = Warehouse.fresh(spark, "test-months")
    sb.full_build(wh.staging, _batch(spark, STAMP_1))
    march_before = _rows(wh.staging.read().filter(F.month("tpep_pickup_datetime") == 3))
    source = stage_trips(_batch(spark, STAMP_2, [1]).withColumn("tip_amount", F.lit(4.0)))
    sb.upsert_into_staging(wh, source)
    after = wh.staging.read()
    assert _rows(after.filter(F.month("tpep_pickup_datetime") == 3)) == march_before
    assert after.filter(F.col("vendor_id") == 1).first()["tip_amount"] == 4.0


def test_empty_staging_loads_everything(spark):
    wh = Warehouse.fresh(spark, "test-empty-staging")
    sb.full_build(wh.staging, _batch(spark, STAMP_1).limit(0))
    sb.incremental_update(wh, _batch(spark, STAMP_1))
    assert wh.staging.read().count() == stage_trips(_batch(spark, STAMP_1)).count()


def test_insert_only_upsert_appends_without_rewriting(spark):
    import glob

    wh = Warehouse.fresh(spark, "test-append")
    sb.full_build(wh.staging, _batch(spark, STAMP_1, [1, 2, 3]))
    before = set(glob.glob(f"{wh.staging.path().replace('file:', '')}/pickup_month=*/*/*.parquet"))
    new = stage_trips(_batch(spark, STAMP_2, [8, 10]))
    sb.upsert_into_staging(wh, new)
    after = set(glob.glob(f"{wh.staging.path().replace('file:', '')}/pickup_month=*/*/*.parquet"))
    assert before < after
    assert sorted(r["vendor_id"] for r in wh.staging.read().collect()) == [1, 2, 3, 8, 10]


@pytest.mark.parametrize("stop", ["before", "during", "after"])
@pytest.mark.parametrize("incremental", [True, False])
def test_rerun_of_a_stopped_merge_equals_a_clean_run(spark, monkeypatch, stop, incremental):
    early, late = _batch(spark, STAMP_1, [1, 2, 21]), _batch(spark, STAMP_2, [1, 3, 8])
    no_vendor = _batch(spark, STAMP_2, [2]).withColumn("VendorID", F.lit(None).cast("int"))
    repeated = _batch(spark, STAMP_2, [3])
    late = late.unionByName(no_vendor).unionByName(repeated)
    raw = early.unionByName(late)

    def merge(wh):
        sb.incremental_update(wh, raw) if incremental else sb.upsert_into_staging(wh, stage_trips(late))

    clean, wh = Warehouse.fresh(spark, "test-clean"), Warehouse.fresh(spark, "test-stopped")
    for each in (clean, wh):
        sb.full_build(each.staging, early)
    merge(clean)
    put = StagingTable.put

    def stopped(table, rows):
        if stop != "before":
            put(table, rows.filter("vendor_id = 1") if stop == "during" else rows)
        raise RuntimeError("stopped")

    monkeypatch.setattr(StagingTable, "put", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        merge(wh)
    monkeypatch.setattr(StagingTable, "put", put)
    merge(wh)
    assert _rows(wh.staging.read()) == _rows(clean.staging.read())
    assert wh.staging.read().filter("vendor_id IS NULL").count() == 1
    assert wh.staging.runs.read()["done"] is True


def test_a_failed_full_build_leaves_the_old_table(spark):
    wh = Warehouse.fresh(spark, "test-failed-build")
    sb.full_build(wh.staging, _batch(spark, STAMP_1, [1, 2]))
    before = _rows(wh.staging.read())
    with pytest.raises(Exception, match="recovery drill"):
        sb.full_build(wh.staging, raw_load.interrupt_after_first_partition(_batch(spark, STAMP_2).repartition(4)))
    assert _rows(wh.staging.read()) == before


def _rows_scanned(spark, df):
    """Rows that the file scans of ``df`` put out."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_other_months_and_older_batches_are_not_read(spark):
    wh = Warehouse.fresh(spark, "test-pruning")
    rows = _batch(spark, STAMP_1, [1, 2, 21])
    raw_load.ingest(wh.raw, rows, STAMP_1)
    raw_load.ingest(wh.raw, _batch(spark, STAMP_2, [8]), STAMP_2)
    march = wh.raw.read(months=[dt.date(2024, 3, 1)])
    expected = wh.raw.read().filter("month(tpep_pickup_datetime) = 3").count()
    assert 0 < _rows_scanned(spark, march) == expected < wh.raw.read().count()
    assert _rows_scanned(spark, wh.raw.read(after=STAMP_1)) == 1
    assert _rows_scanned(spark, wh.raw.read(after=STAMP_2)) == 0


def test_views_follow_merges_and_start_empty(spark):
    wh = Warehouse.fresh(spark, "test-views")
    sb.full_build(wh.staging, _batch(spark, STAMP_1).limit(0))
    assert sb.check_and_publish(spark, wh).views_published
    trips = lambda: spark.sql("SELECT sum(total_trips) FROM final.daily_summary").first()[0]
    assert trips() is None
    sb.incremental_update(wh, _batch(spark, STAMP_1, [1]))
    assert trips() == 1
    no_fare = stage_trips(_batch(spark, STAMP_2, [2])).withColumn("extra", F.lit(None).cast("double"))
    other = Warehouse.fresh(spark, "test-views-held")
    sb.upsert_into_staging(other, no_fare)
    assert not sb.check_and_publish(spark, other).views_published
    assert other.checks.read() == {"status": "failed", "failures": {"extra": 1}}
    assert trips() == 1


def test_watermark_is_carried_by_the_run_log(spark):
    wh = Warehouse.fresh(spark, "test-watermark-log")
    sb.full_build(wh.staging, _batch(spark, STAMP_1, [1, 2]))
    assert wh.staging.runs.read() == {"done": True, "watermark_known": False}
    sb.incremental_update(wh, _batch(spark, STAMP_1, [1, 2]).unionByName(_batch(spark, STAMP_2, [3])))
    record = wh.staging.runs.read()
    assert record["watermark_known"] and record["watermark"] == STAMP_2.isoformat()
    assert sb.staging_watermark(wh.staging) == STAMP_2


def test_batch_labels_ignore_the_session_zone(spark, new_york):
    from meterflow.plans.warehouse import batch_label, batch_label_of

    df = spark.createDataFrame([("2024-03-10 02:30:07",), (None,)], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t")
    )
    labels = [r[0] for r in df.select(batch_label(F.col("t"))).collect()]
    assert labels == ["20240310T023007", "unstamped"]
    assert batch_label_of(dt.datetime(2024, 3, 10, 2, 30, 7)) == labels[0]


def test_late_trip_restates_its_day_in_the_stored_summary(spark):
    from meterflow.operators import marts

    wh = Warehouse.fresh(spark, "test-late-trip")
    early = _batch(spark, STAMP_1, [1, 2, 21])
    sb.full_build(wh.staging, early)
    store = wh.store("final", "daily")
    store.write(marts.daily_summary(wh.staging.read()))
    late = _batch(spark, STAMP_2, [3])
    source = sb.incremental_update(wh, early.unionByName(late))
    sb.refresh_daily_summary(wh, store, source)
    days = {r["trip_date"].date(): r["total_trips"] for r in store.read().collect()}
    assert days == {dt.date(2024, 1, 15): 3, dt.date(2024, 3, 10): 1}
