"""Loading landed trips into the append-only raw table.

One load is: conform every landed row by name, stamp the batch once, keep the
rows whose trip key the raw table does not hold yet, and write them as one new
batch. Existing rows are never rewritten. The key lookup reads only the
pickup months of the batch from the table's earlier batches.

A load is safe to rerun with the same stamp. Stamps of finished loads are
recorded, those that added no row included, and a load with such a stamp does
nothing. For one stopped part-way, the lookup leaves out the batch's own
partitions and the write replaces them, so the rerun ends exactly as one clean
load.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import schema as S
from meterflow.operators.merge import insert_only, months_in, prune_to_months
from meterflow.plans.warehouse import RawTable, batch_label_of
from meterflow.sources.conform import conform_by_name, stamp_load


class StaleStampError(ValueError):
    """Raised when a load stamp is not later than the raw table's newest stamp."""


def raw_template(landed: list[DataFrame]) -> T.StructType:
    """Raw table schema inferred from the landed files' columns.

    Delivered columns are matched to the twenty source columns by name ignoring
    case and take the raw spelling. Where layouts differ in type, the first
    table that has the column decides; text delivered for a time or a number
    counts as not yet typed. Such columns, and those no file has, get the type
    the later steps expect, so a first load never fails for a missing one.
    Unknown columns are left out; the load stamp comes last. Only schemas are
    read, never rows.
    """
    delivered: dict[str, T.DataType] = {}
    for table in landed:
        for f in table.schema.fields:
            if not isinstance(f.dataType, T.StringType):
                delivered.setdefault(f.name.lower(), f.dataType)
    fields = [T.StructField(n, delivered.get(n.lower(), t), True) for n, t in S.RAW_SOURCE_FIELDS]
    return T.StructType(fields + [T.StructField(S.LOAD_STAMP, T.TimestampNTZType(), True)])


def prepare_batch(landed: list[DataFrame], load_ts: dt.datetime | None, target: T.StructType = S.RAW_SCHEMA) -> DataFrame:
    """Landed rows of every layout in the raw columns and types of ``target``, with one stamp for the batch."""
    source = T.StructType([f for f in target.fields if f.name != S.LOAD_STAMP])
    parts = [stamp_load(conform_by_name(t, source), load_ts) for t in landed]
    batch = parts[0]
    for p in parts[1:]:
        batch = batch.unionByName(p)
    return batch


def ingest(
    table: RawTable,
    batch: DataFrame,
    load_ts: dt.datetime,
    null_safe: bool = False,
    before_write=None,
    template: T.StructType | None = None,
) -> DataFrame:
    """Append the rows of ``batch`` whose key the table does not hold yet.

    ``batch`` carries raw columns and the stamp ``load_ts``. The table is
    created if absent and the stamp column added if missing. A stamp not later
    than every other batch's stamp is rejected; the check reads table metadata,
    not rows. ``before_write`` may wrap the
    rows just before they are written (used by recovery drills). Returns the
    rows the load decided to append (lazily).
    """
    table.create_if_absent(template if template is not None else S.RAW_SCHEMA)
    table.add_column_if_absent(S.LOAD_STAMP, S.RAW_SCHEMA[S.LOAD_STAMP].dataType)
    label = batch_label_of(load_ts)
    if label in (table.loads.read() or []):
        return batch.limit(0)
    newest = table.newest_stamp(exclude_batch=label)
    if newest is not None and load_ts <= newest:
        raise StaleStampError(f"load stamp {load_ts} is not later than the raw table's newest stamp {newest}")
    months = months_in(batch, "tpep_pickup_datetime")
    stored = table.read(exclude_batch=label, months=months).select(*S.RAW_KEY)
    lookup = prune_to_months(stored, months, "tpep_pickup_datetime", keep_null=null_safe)
    new_rows = insert_only(batch, lookup, S.RAW_KEY, null_safe=null_safe)
    out = new_rows if before_write is None else before_write(new_rows)
    table.write_batches(out, label)
    table.loads.write([*(table.loads.read() or []), label])
    return new_rows


def catch_up(table: RawTable, batches: list[tuple[DataFrame, dt.datetime]]) -> None:
    """Load several batches one after another; each sees the earlier ones."""
    for batch, stamp in batches:
        ingest(table, batch, stamp)


def interrupt_after_first_partition(rows: DataFrame) -> DataFrame:
    """Make a write fail part-way: every task but the first raises.

    Used to drill recovery: the first task's files are staged and the job then
    aborts, as when a load is stopped after some rows were written.
    """
    stop = F.when(F.spark_partition_id() > 0, F.raise_error(F.lit("load stopped part-way (recovery drill)")))
    return rows.filter(F.coalesce(stop.cast("boolean"), F.lit(True)))


def file_month(path: str) -> str:
    """The month, as ``YYYY-MM``, that the last element of a path names; the path itself if it names none."""
    found = re.search(r"(\d{4}-\d{2})[^/]*$", path)
    return found.group(1) if found else path


def files_by_month(landed: list[DataFrame]) -> list[tuple[str, DataFrame]]:
    """The path and rows of each landed monthly file, in month order. The files are read from the data."""
    files = [(row["source_file"], t) for t in landed for row in t.select("source_file").distinct().collect()]
    return [(path, t.filter(F.col("source_file") == path)) for path, t in sorted(files, key=lambda f: (file_month(f[0]), f[0]))]


def month_batches(landed: list[DataFrame], first_stamp: dt.datetime, step: dt.timedelta) -> list[tuple[DataFrame, dt.datetime]]:
    """One batch per landed monthly file, in month order, stamped ``first_stamp + k * step``."""
    out = []
    for k, (_, rows) in enumerate(files_by_month(landed)):
        stamp = first_stamp + k * step
        out.append((stamp_load(conform_by_name(rows), stamp), stamp))
    return out


# From the narrowest to the widest: where months differ, the later type here holds the values of all.
WIDTHS = [T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()]


def widest_template(delivered: list[T.StructType]) -> T.StructType:
    """Raw table schema that holds the values of every delivered month.

    As :func:`raw_template`, but a column takes the widest of the types it comes in. A column
    that no month has keeps its usual type.
    """
    found: dict[str, list[T.DataType]] = {}
    for field in (f for schema in delivered for f in schema.fields):
        found.setdefault(field.name.lower(), []).append(field.dataType)
    widest = lambda name, usual: max(found.get(name.lower(), [usual]), key=WIDTHS.index)
    fields = [T.StructField(name, widest(name, usual), True) for name, usual in S.RAW_SOURCE_FIELDS]
    return T.StructType([*fields, T.StructField(S.LOAD_STAMP, T.TimestampNTZType(), True)])


def first_load(table: RawTable, folders: list[str], load_ts: dt.datetime) -> None:
    """Create the raw table from the columns found in landed month folders, and load them all.

    Folders with the same columns are read together. Rerun after a failure, it ends as one clean load.
    """
    layouts: dict[str, list[str]] = {}
    for folder in folders:
        layouts.setdefault(table.spark.read.parquet(folder).schema.json(), []).append(folder)
    template = widest_template([T.StructType.fromJson(json.loads(s)) for s in layouts])
    table.create_if_absent(template)
    batch = prepare_batch([table.spark.read.parquet(*paths) for paths in layouts.values()], load_ts, table.schema())
    ingest(table, batch, load_ts)
