"""The upsert merge against a brute-force merge of small random tables."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.operators.merge import AmbiguousMergeError, upsert

key_part = st.one_of(st.none(), st.integers(0, 3))
rows = st.lists(st.tuples(key_part, key_part, st.integers(0, 99)), max_size=12)


def complete(row) -> bool:
    return row[0] is not None and row[1] is not None


def brute_force(target, source):
    by_key = {}
    for s in source:
        if complete(s):
            by_key.setdefault((s[0], s[1]), []).append(s)
    out = []
    for t in target:
        matches = by_key.get((t[0], t[1]), []) if complete(t) else []
        if len(matches) > 1:
            raise AmbiguousMergeError("ambiguous")
        out.append(matches[0] if matches else t)
    target_keys = {(t[0], t[1]) for t in target if complete(t)}
    out += [s for s in source if not complete(s) or (s[0], s[1]) not in target_keys]
    return Counter(out)


@settings(max_examples=30, deadline=None)
@given(rows, rows)
def test_upsert_matches_brute_force(spark, target, source):
    schema = "k1 int, k2 int, v int"
    t_df, s_df = spark.createDataFrame(target, schema), spark.createDataFrame(source, schema)
    try:
        expected = brute_force(target, source)
    except AmbiguousMergeError:
        with pytest.raises(AmbiguousMergeError):
            upsert(t_df, s_df, ["k1", "k2"])
        return
    got = Counter(tuple(r) for r in upsert(t_df, s_df, ["k1", "k2"]).collect())
    assert got == expected


def brute_force_insert_only(batch, stored, null_safe):
    if null_safe:
        stored_keys = {(s[0], s[1]) for s in stored}
        return Counter(b for b in batch if (b[0], b[1]) not in stored_keys)
    stored_keys = {(s[0], s[1]) for s in stored if complete(s)}
    return Counter(b for b in batch if not complete(b) or (b[0], b[1]) not in stored_keys)


@settings(max_examples=30, deadline=None)
@given(rows, rows, st.booleans())
def test_insert_only_matches_brute_force(spark, batch, stored, null_safe):
    from meterflow.operators.merge import insert_only

    schema = "k1 int, k2 int, v int"
    got = insert_only(spark.createDataFrame(batch, schema), spark.createDataFrame(stored, schema), ["k1", "k2"], null_safe)
    assert Counter(tuple(r) for r in got.collect()) == brute_force_insert_only(batch, stored, null_safe)
