"""Time parsing and zone-free time arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.functions import day_start, epoch_seconds, hour_of_day, iso_weekday, month_start, parse_text_time, whole_seconds

TEN_AM = dt.datetime(2024, 1, 1, 10, 0, 0)

PARSE_CASES = [
    ("2024-01-01 10:00:00", TEN_AM),
    ("2024-01-01T10:00:00", TEN_AM),
    ("  2024-01-01 10:00:00 ", TEN_AM),
    ("2024-01-01 10:00:00.250000", dt.datetime(2024, 1, 1, 10, 0, 0, 250000)),
    ("2024-01-01 10:00:00.1234567", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
    ("1704103200", TEN_AM),
    ("1704103200000", TEN_AM),
    ("1704103200000000", TEN_AM),
    ("1704103200000000000", TEN_AM),
    ("1704103200123456789", dt.datetime(2024, 1, 1, 10, 0, 0, 123456)),
    # Unreadable values, made up for the test.
    ("junk", None),
    ("", None),
    ("N/A", None),
    ("unknown", None),
    ("0000-00-00 00:00:00", None),
    ("2024-02-30 10:00:00", None),
    ("2024-01-01 24:00:00", None),
    ("2024-01-01 10:00:60", None),
    ("2024-01-01", None),
    (None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parse_text_time(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(t,) for t, _ in PARSE_CASES], "t string")
        got = [r["p"] for r in df.select(parse_text_time("t").alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [expected for _, expected in PARSE_CASES]


def _ntz(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return df.select(F.col("t").cast("timestamp_ntz").alias("t"))


def test_epoch_seconds_is_a_floor(spark, new_york):
    df = _ntz(spark, ["1970-01-01 00:00:01.5", "1969-12-31 23:59:59.5", "2024-03-10 02:30:00.9"])
    got = [r["s"] for r in df.select(epoch_seconds("t").alias("s")).collect()]
    assert got == [1, -1, 1710037800]


def test_whole_seconds_and_calendar_parts_ignore_the_zone(spark, new_york):
    df = _ntz(spark, ["2024-03-10 02:30:00.9", "2024-11-03 01:30:00", "2024-02-29 23:59:59.999"])
    rows = df.select(
        whole_seconds("t").alias("w"),
        day_start("t").alias("d"),
        hour_of_day("t").alias("h"),
        month_start("t").alias("m"),
        iso_weekday("t").alias("wd"),
    ).collect()
    assert [r["w"] for r in rows] == [
        dt.datetime(2024, 3, 10, 2, 30, 0),
        dt.datetime(2024, 11, 3, 1, 30, 0),
        dt.datetime(2024, 2, 29, 23, 59, 59),
    ]
    assert [r["d"] for r in rows] == [dt.datetime(2024, 3, 10), dt.datetime(2024, 11, 3), dt.datetime(2024, 2, 29)]
    assert [r["h"] for r in rows] == [2, 1, 23]
    assert [r["m"] for r in rows] == [dt.date(2024, 3, 1), dt.date(2024, 11, 1), dt.date(2024, 2, 1)]
    assert [r["wd"] for r in rows] == [7, 7, 4]
