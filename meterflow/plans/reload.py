"""Replacing a loaded month by a new delivery of its file.

A merge adds and corrects trips but never withdraws one. Here the new batch is written in
full beside the old one, unseen by readers. Then it takes the old one's place, in the raw
table, in staging and in the stored daily summary, each at once. A reload that stops
part-way leaves each table with either the old month or the new, never with both or
none; rerun it before the next load, and it finishes. Run again after that, it does nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.merge import ts_literal
from meterflow.operators.staging import stage_trips
from meterflow.plans.raw_load import StaleStampError, prepare_batch
from meterflow.plans.staging_build import append_load, refresh_daily_summary
from meterflow.plans.warehouse import VersionedStore, Warehouse, batch_label_of


def reload_month(wh: Warehouse, landed: DataFrame, old: dt.datetime, new: dt.datetime, summary: VersionedStore) -> None:
    """Replace the batch stamped ``old`` by the ``landed`` rows, stamped ``new``; other batches stay.

    All landed rows go in, whatever keys other batches hold. Only the new batch is
    staged, and only the days that either batch has trips on are summed up again.
    """
    label = batch_label_of(new)
    if label in (wh.reloads.read() or []):
        return
    newest = wh.raw.newest_stamp(exclude_batch=label)
    if newest is not None and new <= newest:
        raise StaleStampError(f"load stamp {new} is not later than the raw table's newest stamp {newest}")

    if old not in wh.raw.hidden.stamps():
        wh.raw.hidden.change(hide=new)
        wh.raw.write_batches(prepare_batch([landed], new, wh.raw.schema()), label)
        wh.raw.loads.write([*(wh.raw.loads.read() or []), label])
        wh.raw.hidden.change(show=new, hide=old)
    if old not in wh.staging.hidden.stamps():
        wh.staging.hidden.change(hide=new)
        append_load(wh.staging, stage_trips(wh.raw.batch(new)), f"reload-{label}")
        wh.staging.hidden.change(show=new, hide=old)

    both = wh.staging.read(with_hidden=True).filter(F.col("_etl_extract_dt").isin(ts_literal(old), ts_literal(new)))
    refresh_daily_summary(wh, summary, both)
    wh.reloads.write([*(wh.reloads.read() or []), label])
