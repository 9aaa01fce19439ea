"""Merging the many small files that frequent loads and streams leave in the staging table.

Only parts of the table (a month of a load) with small files are read and written again,
month by month into few large ones. Readers see either the old files or the merged
ones; a run that fails leaves the table as it was, and one with nothing to merge writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.plans.staging_build import finish_merge
from meterflow.plans.warehouse import COMPACTED, LOAD_COLUMN, PICKUP_MONTH, CompactedLoads, StagingTable

#: Files below this size on average are small, and small files of this size together make one large one.
SMALL, LARGE = 64 << 20, 128 << 20
#: Months merged at the same time, so that those of a single large file don't leave the cluster idle.
MONTHS_AT_ONCE = 16


def _months(parts: dict[tuple[str, str], tuple[int, int]]) -> dict[str, dict]:
    """``parts`` by month."""
    return {month: {p: parts[p] for p in own} for month, own in groupby(sorted(parts), key=lambda p: p[0])}


def mergeable(parts: dict[tuple[str, str], tuple[int, int]], small: int = SMALL, large: int = LARGE) -> dict[str, tuple[int, list]]:
    """For each month that has too many small files: how many to make of them, and the parts they are in."""
    found = {}
    for month, own in _months(parts).items():
        few = {p: (files, size) for p, (files, size) in own.items() if files * small > size}
        merged = max(1, sum(size for _, size in few.values()) // large)
        if sum(files for files, _ in few.values()) > merged:
            found[month] = (merged, list(few))
    return found


def compact(table: StagingTable) -> None:
    """Merge small files until none are left to merge; rows, repeats included, stay as they are.

    Merged files may come out smaller than the files they were made of, so a
    month may be merged twice. Run it between loads, not beside one.
    """
    finish_merge(table)
    while found := mergeable(table.parts()):
        load = f"{COMPACTED}{uuid.uuid4().hex[:12]}"
        stored, root = table.read(with_partition=True, with_hidden=True), table.path()

        def merge(month: str) -> None:
            files, own = found[month]
            rows = stored.where((F.col(PICKUP_MONTH) == F.lit(month).cast("date")) & F.col(LOAD_COLUMN).isin([name for _, name in own]))
            # Each large file is written by one task. Written to the month's own folder, its rows need no sorting by month.
            target = F.pmod(F.xxhash64(*S.STAGING_COLUMNS), F.lit(files)).cast("int")
            merged = rows.select(*S.STAGING_COLUMNS).repartitionById(files, target)
            # A marker file would count as one of the month's files.
            writer = merged.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            writer.parquet(f"{root}/{PICKUP_MONTH}={month}/{LOAD_COLUMN}={load}")

        with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
            list(pool.map(merge, found))
        CompactedLoads(table.spark, root).replace([part for _, own in found.values() for part in own], load)


def compaction_report(table: StagingTable) -> DataFrame:
    """Compact the table; per pickup month its rows and revenue read back, and its files before and after."""

    def totals() -> dict[str, tuple[int, int]]:
        return {month: tuple(map(sum, zip(*own.values()))) for month, own in _months(table.parts()).items()}

    before = totals()
    compact(table)
    after = totals()
    files = [(dt.date.fromisoformat(m), before[m][0], *after[m]) for m in after]
    listed = table.spark.createDataFrame(files, "trip_month date, files_before long, files_after long, bytes_after long")
    rows = table.read(with_partition=True).groupBy(F.col(PICKUP_MONTH).alias("trip_month"))
    return (
        rows.agg(F.count("*").alias("total_trips"), F.sum("total_amount").alias("total_revenue"))
        .join(listed, "trip_month")
        .select("trip_month", "total_trips", "total_revenue", "files_before", "files_after", "bytes_after")
    )
