"""Text-time parsing against a brute-force Python reading of the same text."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.functions import parse_text_time

EPOCH = dt.datetime(1970, 1, 1)
times = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31, 23, 59, 59, 999999))


@st.composite
def text_times(draw):
    t = draw(times)
    sep = draw(st.sampled_from([" ", "T"]))
    digits = draw(st.integers(min_value=0, max_value=9))
    frac_text = f"{t.microsecond:06d}{draw(st.integers(0, 999)):03d}"[:digits]
    text = t.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + (f".{frac_text}" if digits else "")
    pad = draw(st.sampled_from(["", " ", "  "]))
    micro = int(frac_text[:6].ljust(6, "0")) if digits else 0
    return pad + text + pad, t.replace(microsecond=micro)


@st.composite
def epoch_digits(draw):
    t = draw(times)
    delta = t - EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    unit = draw(st.sampled_from(["s", "ms", "us", "ns"]))
    if unit == "s":
        n, expected = micros // 1_000_000, EPOCH + dt.timedelta(seconds=micros // 1_000_000)
    elif unit == "ms":
        n, expected = micros // 1_000, EPOCH + dt.timedelta(milliseconds=micros // 1_000)
    elif unit == "us":
        n, expected = micros, EPOCH + dt.timedelta(microseconds=micros)
    else:
        extra = draw(st.integers(0, 999))
        n, expected = micros * 1_000 + extra, EPOCH + dt.timedelta(microseconds=micros)
    return str(n), expected


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(text_times(), epoch_digits()), min_size=1, max_size=40))
def test_parsing_matches_a_direct_reading(spark, cases):
    df = spark.createDataFrame([(text,) for text, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_text_time("t")).collect()]
    assert got == [expected for _, expected in cases]
