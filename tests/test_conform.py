"""Loading drifted monthly files by name gives back the rows that were delivered."""

from __future__ import annotations

from collections import Counter

from edge_rows import raw_edge_rows
from pyspark.sql import functions as F

from meterflow import schema as S
from meterflow.plans import raw_load
from meterflow.plans.warehouse import Warehouse
from meterflow.sources.conform import conform_by_name


def _bag(df):
    return Counter(repr(tuple(r)) for r in df.select(*S.RAW_SOURCE_COLUMNS).collect())


def test_drifted_files_round_trip(spark):
    wh = Warehouse.fresh(spark, "test-drift")
    trips = raw_edge_rows(spark).drop(S.LOAD_STAMP)
    expected = trips.withColumn("cbd_congestion_fee", F.lit(None).cast("double"))

    # January: no congestion-zone fee, airport fee in lower case, counts as doubles.
    jan = (
        trips.drop("cbd_congestion_fee")
        .withColumnRenamed("Airport_fee", "airport_fee")
        .withColumn("passenger_count", F.col("passenger_count").cast("double"))
        .withColumn("RatecodeID", F.col("RatecodeID").cast("double"))
    )
    # February: no congestion-zone fee, columns reversed, vendor as bigint.
    feb = trips.drop("cbd_congestion_fee").withColumn("VendorID", F.col("VendorID").cast("bigint"))
    feb = feb.select(*reversed(feb.columns))
    # March: one unknown column, made up for the test.
    mar = trips.drop("cbd_congestion_fee").withColumn("meter_note", F.lit("made-up note"))

    for name, df in (("jan", jan), ("feb", feb), ("mar", mar)):
        df.write.parquet(f"{wh.root}/landing/{name}")
        delivered = spark.read.parquet(f"{wh.root}/landing/{name}")
        back = conform_by_name(delivered)
        assert back.columns == S.RAW_SOURCE_COLUMNS
        assert back.schema == S.RAW_SOURCE_SCHEMA
        assert _bag(back) == _bag(expected), name


def test_raw_template_covers_every_source_column(spark):
    partial = spark.createDataFrame([(1, 2.0)], "vendorid bigint, trip_distance double")
    template = raw_load.raw_template([partial])
    assert template.fieldNames() == S.RAW_COLUMNS
    assert template["PULocationID"].dataType == S.RAW_SCHEMA["PULocationID"].dataType


def test_raw_template_takes_the_first_delivered_type(spark):
    first = spark.createDataFrame([(1, "2024-05-01")], "vendorid bigint, tpep_pickup_datetime string")
    second = spark.createDataFrame([(1, 2)], "VendorID int, trip_distance int")
    types = {f.name: f.dataType.simpleString() for f in raw_load.raw_template([first, second])}
    assert (types["VendorID"], types["trip_distance"], types["tpep_pickup_datetime"]) == ("bigint", "int", "timestamp_ntz")


def test_counts_delivered_as_doubles_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.4999,), (None,)], "passenger_count double")
    got = [r[0] for r in conform_by_name(df).select("passenger_count").collect()]
    assert got == [3, -3, 1, None]
