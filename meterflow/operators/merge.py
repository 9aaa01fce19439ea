"""Key-based merges between a batch of trips and a stored table.

Both merges are equi-joins on the trip key, which is close to unique, so the
join shuffles evenly; adaptive execution turns it into a broadcast join at run
time when one side proves small. Because the pickup time is part of the key,
only stored rows whose pickup falls in a month present in the batch can
match. The batch's months (a short list) bound the stored side with range
predicates, which keep other rows out of the shuffle. Parquet statistics are not
used for zone-less timestamps, so a stored table saves their reading only
where it is partitioned by month.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import month_start


class AmbiguousMergeError(RuntimeError):
    """Raised when several batch rows match one stored row."""


def high_water_value(df: DataFrame, col: str):
    """The greatest value of ``col`` as a Python value (None when empty)."""
    return df.agg(F.max(col).alias("m")).first()["m"]


def newer_than(src: DataFrame, col: str, mark) -> DataFrame:
    """Rows of ``src`` with ``col`` strictly after ``mark``; all rows when ``mark`` is None."""
    if mark is None:
        return src
    value = ts_literal(mark) if isinstance(mark, dt.datetime) else F.lit(mark)
    return src.filter(F.col(col) > value)


def _add_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)


def months_in(df: DataFrame, time_col: str) -> list[dt.date]:
    """The first days of the months that ``time_col`` falls in, sorted."""
    months = df.select(month_start(time_col).alias("m")).filter(F.col("m").isNotNull()).distinct().collect()
    return sorted(r["m"] for r in months)


def month_ranges(months: list[dt.date]) -> list[tuple[dt.datetime, dt.datetime]]:
    """Half-open time ranges covering sorted months; consecutive ones are merged."""
    ranges: list[list[dt.date]] = []
    for m in months:
        if ranges and ranges[-1][1] == m:
            ranges[-1][1] = _add_month(m)
        else:
            ranges.append([m, _add_month(m)])
    return [(dt.datetime.combine(a, dt.time()), dt.datetime.combine(b, dt.time())) for a, b in ranges]


def ts_literal(v: dt.datetime) -> Column:
    """A zone-less timestamp literal; ``lit(datetime)`` would shift with the zone."""
    return F.lit(v.isoformat(sep=" ")).cast("timestamp_ntz")


def prune_to_months(target: DataFrame, months: list[dt.date], time_col: str, keep_null: bool = False) -> DataFrame:
    """Stored rows whose ``time_col`` falls in one of the months.

    With ``keep_null``, for merges in which NULL equals NULL, stored rows without a
    time stay too.
    """
    ranges = month_ranges(months)
    if not ranges and not keep_null:
        return target.limit(0)
    conds = [F.col(time_col).isNull()] if keep_null else []
    conds += [(F.col(time_col) >= ts_literal(a)) & (F.col(time_col) < ts_literal(b)) for a, b in ranges]
    return target.filter(reduce(lambda x, y: x | y, conds))


def prune_to_batch_months(target: DataFrame, batch: DataFrame, time_col: str, keep_null: bool = False) -> DataFrame:
    """Stored rows whose ``time_col`` month occurs in the batch."""
    return prune_to_months(target, months_in(batch, time_col), time_col, keep_null)


def insert_only(batch: DataFrame, target: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Batch rows whose key matches no stored row: the rows an insert-only merge adds.

    Every batch copy of a new key is kept. With ``null_safe`` False a NULL key
    part never matches, so such rows are always new; with it True NULL equals
    NULL.
    """
    stored = target.select(*keys)
    if null_safe:
        right = stored.select(*[F.col(k).alias(f"__k_{k}") for k in keys])
        cond = reduce(lambda a, b: a & b, [batch[k].eqNullSafe(right[f"__k_{k}"]) for k in keys])
        return batch.join(right, cond, "left_anti")
    # Rows with a NULL key part can never match. Keeping them out of the join
    # stops them from all hashing to one shuffle partition.
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    matched_side = batch.filter(complete).join(stored.filter(complete), keys, "left_anti")
    return matched_side.unionByName(batch.filter(~complete))


def set_conflicts_aside(target: DataFrame, source: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``source`` made fit for :func:`upsert` into ``target``, and the rows that had to be left out.

    Source rows that match a stored row and are alike in every column (NULL equals
    NULL) become one. Those that differ under one key are left out, all of them:
    nothing tells which is right. Source rows matching no stored row stay, repeats included.
    """
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    src_c, stored = source.filter(complete), target.filter(complete).select(*keys)
    matching = src_c.join(stored, keys, "left_semi").select(*source.columns)
    versions = matching.distinct()
    conflicts = versions.groupBy(*keys).count().filter("count > 1").select(*keys)
    one_version = versions.join(conflicts, keys, "left_anti")
    new = src_c.join(stored, keys, "left_anti")
    fit = reduce(DataFrame.unionByName, [one_version, new, source.filter(~complete)])
    return fit.select(*source.columns), matching.join(conflicts, keys, "left_semi").select(*source.columns)


def upsert(target: DataFrame, source: DataFrame, keys: list[str], stays: tuple[str, ...] = ()) -> DataFrame:
    """The stored rows after merging ``source`` into ``target`` on ``keys``.

    A stored row with a matching source row takes that row's values; source
    rows matching no stored row are inserted, repeats included; other stored
    rows stay. NULL key parts never match. Several source rows matching one
    stored row raise :class:`AmbiguousMergeError` before anything is written.
    In the columns ``stays`` a replaced row keeps its stored value.

    The result is the union of disjoint parts: unmatched stored rows, matched
    stored rows replaced by their source row, and unmatched source rows.
    """
    # Rows with a NULL key part never match: source ones are inserted and
    # stored ones kept, without being shuffled by key (where they would all
    # hash to one partition).
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    src_c, src_n = source.filter(complete), source.filter(~complete)
    tgt_c, tgt_n = target.filter(complete), target.filter(~complete)

    src_counts = src_c.groupBy(*keys).agg(F.count(F.lit(1)).alias("__src_n"))
    ambiguous = tgt_c.select(*keys).join(src_counts.filter(F.col("__src_n") > 1), keys, "left_semi")
    if ambiguous.limit(1).count() > 0:
        raise AmbiguousMergeError("several source rows match one target row on " + ", ".join(keys))

    cols = source.columns
    stored_keys = tgt_c.select(*keys)
    kept = tgt_c.join(src_c.select(*keys), keys, "left_anti").select(*cols).unionByName(tgt_n.select(*cols))
    # Each stored row with a match becomes a copy of its source row: a join of
    # the stored keys with the source, so a key held by many stored rows is
    # split across tasks by adaptive skew handling, never built in one task.
    replaced = tgt_c.select(*keys, *stays).join(src_c.drop(*stays), keys, "inner").select(*cols)
    inserted = src_c.join(stored_keys, keys, "left_anti").select(*cols)
    return kept.unionByName(replaced).unionByName(inserted).unionByName(src_n.select(*cols))
