"""Building and maintaining the staging table, its checks and the published views.

* A full build stages the whole raw table and replaces the staging table.
* An incremental run stages only raw rows stamped after the staging table's
  newest stamp and upserts them on the trip key.
* A merge rewrites only the partitions where a source row matches a stored row;
  new rows get partitions of their own. The whole result is written to a
  scratch folder and recorded before the table changes. A merge stopped while
  its result was put in place is finished by putting it in place again, never
  by merging again, so a rerun ends exactly as one clean run. Ambiguous matches are
  detected before anything is recorded, so a failed merge leaves the target as
  it was.
* The sixteen required-column checks run after the write; the daily and
  hourly views are published only when all of them pass.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.functions import day_start
from meterflow.operators.marts import DAILY_SUMMARY_SQL, HOURLY_PATTERNS_SQL, daily_summary
from meterflow.operators.merge import high_water_value, newer_than, set_conflicts_aside, upsert
from meterflow.operators.quality import failing_rows, gate_failures, not_null_report
from meterflow.operators.staging import stage_trips, with_pickup_month
from meterflow.plans.warehouse import FINAL_DATABASE, LOAD_COLUMN, RawTable, StagingTable, VersionedStore, Warehouse, delete_dir

DAILY_VIEW = "daily_summary"
HOURLY_VIEW = "hourly_patterns"


def full_build(table: StagingTable, raw: DataFrame) -> None:
    """Replace the staging table with the staged rows of ``raw``."""
    table.replace(with_pickup_month(stage_trips(raw)))
    table.runs.write({"done": True, "watermark_known": False})


def _iso(v):
    return None if v is None else v.isoformat()


def _parse(v):
    return None if v is None else dt.datetime.fromisoformat(v)


def staging_watermark(table: StagingTable):
    """Newest load stamp in the staging table; None when empty or unstamped.

    Taken from the run log when the last run recorded it; otherwise (after a
    full build or a direct upsert) the stamp column is scanned once.
    """
    last = table.runs.read()
    if last and last.get("done") and last.get("watermark_known"):
        return _parse(last.get("watermark"))
    return high_water_value(table.read(), "_etl_extract_dt")


def put_result(table: StagingTable, run: dict) -> None:
    """Put a recorded merge result in place and mark the run done; safe to repeat."""
    table.put(table.spark.read.schema(table.STORED).parquet(run["result"]))
    if run.get("conflicts"):
        table.quarantine(table.spark.read.schema(table.STORED).parquet(run["conflicts"]))
    table.runs.write({**run, "done": True})


def finish_merge(table: StagingTable) -> dict | None:
    """Finish a merge that stopped while its result was put in place; its record, or None.

    A full build since then has replaced what the merge was about.
    """
    run = table.runs.read()
    if run is None or run["done"] or run["build"] != table.path():
        return None
    put_result(table, run)
    return run


def upsert_into_staging(
    wh: Warehouse, source_staged: DataFrame, after: dt.datetime | None = None, known: bool = False, quarantine: bool = False
) -> None:
    """Merge staged rows into the staging table on the trip key.

    The source is computed once, into a scratch folder. Only partitions in which
    some source row matches a stored row are read whole and rewritten; a monthly load
    of new trips adds partitions and rewrites none, whatever the size of the
    table. The rows last merged are known by a hash: merging them again at once does nothing.

    ``after`` is the table's watermark before this merge, if it is ``known``.

    Source rows that match one stored row but differ among themselves fail the merge. With
    ``quarantine`` they go to the table's quarantine, the stored row stays as it was,
    and the other rows are merged; matching rows alike in every column count as one.
    """
    table, spark = wh.staging, wh.spark
    finish_merge(table)
    run_id = uuid.uuid4().hex[:12]
    scratch = wh.scratch(f"merge-{run_id}")
    try:
        label = F.lit(f"merge-{run_id}").alias(LOAD_COLUMN)
        month = S.STAGING_PARTITION
        with_pickup_month(source_staged).select("*", label).write.partitionBy(month, LOAD_COLUMN).parquet(f"{scratch}/source")
        source = spark.read.schema(table.STORED).parquet(f"{scratch}/source")
        rows, mark, newest, months = source.agg(
            F.count("*"), F.sum(F.xxhash64(*S.STAGING_COLUMNS).cast("decimal(38,0)")).cast("string"), F.max("_etl_extract_dt"), F.collect_set(month)
        ).first()
        if not rows or f"{rows}:{mark}" == (table.runs.read() or {}).get("rows"):
            delete_dir(spark, scratch)
            return

        stored = table.read(with_partition=True).filter(F.col(month).isin(months))
        complete = F.col("vendor_id").isNotNull()
        keys = [*S.STAGING_KEY, month]
        part = F.concat_ws("/", F.col(month).cast("string"), LOAD_COLUMN)
        matched = stored.filter(complete).join(source.filter(complete).select(*keys), keys, "left_semi")
        touched = [r[0] for r in matched.select(part).distinct().collect()]
        result, conflicts = f"{scratch}/source", None
        if touched:
            result, target = f"{scratch}/result", stored.filter(part.isin(touched))
            if quarantine:
                conflicts = f"{scratch}/conflicts"
                source, unclear = set_conflicts_aside(target, source, S.STAGING_KEY)
                unclear.write.partitionBy(month, LOAD_COLUMN).parquet(conflicts)
            merged = upsert(target, source, S.STAGING_KEY, stays=(LOAD_COLUMN,))
            merged.write.partitionBy(month, LOAD_COLUMN).parquet(result)
    except BaseException:
        delete_dir(spark, scratch)
        raise

    newest = max((v for v in (after, newest) if v is not None), default=None)
    run = {"rows": f"{rows}:{mark}", "result": result, "conflicts": conflicts, "build": table.path(), "after": _iso(after), "done": False}
    run |= {"watermark_known": known, "watermark": _iso(newest) if known else None}
    table.runs.write(run)
    put_result(table, run)
    delete_dir(spark, scratch)


def incremental_update(wh: Warehouse, raw: DataFrame | RawTable) -> DataFrame:
    """Stage raw rows newer than the staging watermark and merge them.

    Given the raw table itself, only its newer batches are read. With no usable
    stamp in staging (an empty table, or only NULL stamps) every raw row is taken. The
    new watermark is recorded with the merge, so the next run needs no scan of the
    staging table.

    Returns the staged source rows (lazily), e.g. to find the days they touch;
    those of an earlier run that had to be finished first are among them.
    """

    def newer(mark: dt.datetime | None) -> DataFrame:
        return stage_trips(raw.read(after=mark) if isinstance(raw, RawTable) else newer_than(raw, S.LOAD_STAMP, mark))

    finished = finish_merge(wh.staging)
    mark = staging_watermark(wh.staging)
    upsert_into_staging(wh, newer(mark), mark, known=True)
    return newer(_parse(finished["after"]) if finished and finished["watermark_known"] else mark)


def append_load(table: StagingTable, staged: DataFrame, load: str) -> None:
    """Add staged rows as the load ``load``, replacing an earlier try at the same load."""
    finish_merge(table)
    table.put(with_pickup_month(staged).withColumn(LOAD_COLUMN, F.lit(load)))
    last = table.runs.read()
    if last is None or last["watermark_known"]:
        table.runs.write({"done": True, "watermark_known": False})


def publish_views(spark: SparkSession, wh: Warehouse) -> None:
    """Publish the daily and hourly summaries as always-current catalog views.

    The views are SQL over the staging table's current build, so every query on
    them sees later merges. A new full build, a reloaded month, and merges that follow
    a compaction show once the views are published again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {FINAL_DATABASE} LOCATION '{wh.final_location()}'")
    source = f"(SELECT * FROM parquet.`{wh.staging.keep_schema()}` WHERE {wh.staging.condition()})"
    spark.sql(f"CREATE OR REPLACE VIEW {FINAL_DATABASE}.{DAILY_VIEW} AS {DAILY_SUMMARY_SQL.format(staged=source)}")
    spark.sql(f"CREATE OR REPLACE VIEW {FINAL_DATABASE}.{HOURLY_VIEW} AS {HOURLY_PATTERNS_SQL.format(staged=source)}")


@dataclass
class GateResult:
    """Outcome of the required-column checks on the staging table."""

    report: DataFrame
    failures: dict[str, int]
    views_published: bool

    @property
    def passed(self) -> bool:
        return not self.failures


def check_and_publish(spark: SparkSession, wh: Warehouse) -> GateResult:
    """Run the checks on the written staging table; publish the views only if all pass.

    The outcome is stored in ``wh.checks``: ``failed`` with the NULL count of each
    failing column, or ``passed``. What runs after the checks reads it there.
    """
    report = not_null_report(wh.staging.read())
    failures = gate_failures(report)
    wh.checks.write({"status": "failed" if failures else "passed", "failures": failures})
    if not failures:
        publish_views(spark, wh)
    return GateResult(report=report, failures=failures, views_published=not failures)


def failing_staged_rows(wh: Warehouse) -> DataFrame:
    """Staged rows that fail a required-column check."""
    return failing_rows(wh.staging.read())


def refresh_daily_summary(wh: Warehouse, store: VersionedStore, touched_source: DataFrame) -> None:
    """Recompute the stored daily summary for the days ``touched_source`` covers.

    Only the staging months holding those days are read; the untouched days
    are carried over from the current version, and the result is written as a
    new version so readers switch from old to new at once.
    """
    days = touched_source.select(day_start("tpep_pickup_datetime").alias("trip_date")).distinct()
    months = [r[0] for r in days.select(F.trunc(F.col("trip_date").cast("date"), "MM")).distinct().collect()]
    staged = wh.staging.read(with_partition=True).filter(F.col(S.STAGING_PARTITION).isin(months))
    touched = staged.join(days, day_start("tpep_pickup_datetime") == days["trip_date"], "left_semi").select(
        *S.STAGING_COLUMNS
    )
    recomputed = daily_summary(touched)
    current = store.read()
    kept = current.join(days, "trip_date", "left_anti")
    store.write(kept.unionByName(recomputed.select(*current.columns)))
