"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

REL_TOL = 1e-9
ABS_TOL = 1e-6


def _norm(v, float_digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, float_digits)
    if isinstance(v, Decimal):
        return round(float(v), float_digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), float_digits)
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def diff_multisets(left, right, float_digits: int = 6, limit: int = 5):
    """Rows of ``left`` and ``right`` that do not pair up, allowing float tolerance.

    Exact matches are paired first on rounded values; the rest are paired by
    tolerance within equal non-float parts.
    """
    lfull = [tuple(_norm(v, 17) for v in r) for r in left]
    rfull = [tuple(_norm(v, 17) for v in r) for r in right]
    lkey = [tuple(_norm(v, float_digits) for v in r) for r in lfull]
    rkey = [tuple(_norm(v, float_digits) for v in r) for r in rfull]
    by_key: dict = {}
    for k, row in zip(rkey, rfull):
        by_key.setdefault(k, []).append(row)
    lrest = []
    for k, row in zip(lkey, lfull):
        bucket = by_key.get(k)
        if bucket:
            bucket.pop()
        else:
            lrest.append(row)
    rrest = [row for bucket in by_key.values() for row in bucket]
    unmatched_left = []
    for row in lrest:
        hit = None
        for j, other in enumerate(rrest):
            if len(row) == len(other) and all(_close(a, b) for a, b in zip(row, other)):
                hit = j
                break
        if hit is None:
            unmatched_left.append(row)
        else:
            rrest.pop(hit)
    return unmatched_left[:limit], rrest[:limit], len(unmatched_left), len(rrest)


def assert_same_rows(left, right, what: str = "result"):
    ul, ur, nl, nr = diff_multisets(left, right)
    assert nl == 0 and nr == 0, f"{what}: {nl} rows only in Spark, e.g. {ul}; {nr} rows only in DuckDB, e.g. {ur}"
