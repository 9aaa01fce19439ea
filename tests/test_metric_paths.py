"""The integer fast path of the metrics agrees with the exact decimal path."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.functions import numeric

cents = st.integers(min_value=-2_000_000, max_value=2_000_000)
distance_cents = st.integers(min_value=0, max_value=20_000)
seconds = st.integers(min_value=0, max_value=400_000)
rows = st.lists(st.tuples(cents, cents, distance_cents, seconds), min_size=1, max_size=60)


def _metrics(spark, values):
    df = spark.createDataFrame(
        [(t / 100, f / 100, d / 100, s) for t, f, d, s in values], "tip double, fare double, dist double, s bigint"
    )
    return df.selectExpr(
        numeric.trip_duration_sql("s") + " AS duration",
        numeric.trip_speed_sql("dist", "s") + " AS speed",
        numeric.tip_ratio_sql("tip", "fare") + " AS tip_pct",
    ).collect()


@settings(max_examples=25, deadline=None)
@given(rows)
def test_fast_and_decimal_paths_agree(spark, values):
    fast = _metrics(spark, values)
    saved = (numeric.FAST_DISTANCE, numeric.FAST_TIP, numeric.FAST_FARE, numeric.FAST_SECONDS)
    numeric.FAST_DISTANCE = numeric.FAST_TIP = numeric.FAST_FARE = numeric.FAST_SECONDS = "0"
    try:
        slow = _metrics(spark, values)
    finally:
        numeric.FAST_DISTANCE, numeric.FAST_TIP, numeric.FAST_FARE, numeric.FAST_SECONDS = saved
    assert [tuple(r) for r in fast] == [tuple(r) for r in slow]


def test_known_roundings(spark):
    got = _metrics(spark, [(37, 4000, 15, 360), (15, 10, 250, 3600), (-100, 1000, 100, 1)])
    assert [tuple(r) for r in got] == [(6.0, 2, 0.93), (60.0, 3, 150.0), (0.02, 3597, -10.0)]
