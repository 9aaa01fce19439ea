"""Hand-built raw trips that sit on every staging boundary.

Each case changes one thing about a base trip (pickup 2024-01-15 08:00:00,
600 seconds, 2.0 miles, fare 10, tip 2, total 15, zones 100 and 200); the
vendor column carries the case number. Expected values are (kept, minutes,
mph, tip percent).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterflow import schema as S

BASE_PICKUP = dt.datetime(2024, 1, 15, 8, 0, 0)

CASES = {
    1: ({}, (True, 10.0, 12, 20.0)),
    2: ({"tip_amount": 0.0}, (True, 10.0, 12, None)),
    3: ({"fare_amount": 0.0}, (True, 10.0, 12, None)),
    4: ({"fare_amount": -0.01}, (False,)),
    5: ({"total_amount": -0.01}, (False,)),
    6: ({"seconds": 0}, (False,)),
    7: ({"seconds": -60}, (False,)),
    8: ({"trip_distance": 0.1}, (True, 10.0, 1, 20.0)),
    9: ({"trip_distance": 0.09}, (False,)),
    10: ({"trip_distance": 100.0}, (True, 10.0, 600, 20.0)),
    11: ({"trip_distance": 100.01}, (False,)),
    12: ({"PULocationID": None}, (False,)),
    13: ({"DOLocationID": None}, (False,)),
    14: ({"fare_amount": None}, (False,)),
    15: ({"trip_distance": 2.5, "seconds": 3600}, (True, 60.0, 3, 20.0)),
    16: ({"trip_distance": 1.0, "seconds": 1}, (True, 0.02, 3597, 20.0)),
    17: (
        {"pickup": dt.datetime(2024, 1, 15, 8, 0, 0, 900000), "dropoff": dt.datetime(2024, 1, 15, 8, 0, 1, 100000)},
        (True, 0.02, 7194, 20.0),
    ),
    18: (
        {"pickup": dt.datetime(2024, 1, 15, 8, 0, 0, 100000), "dropoff": dt.datetime(2024, 1, 15, 8, 0, 0, 600000)},
        (True, 0.0, None, 20.0),
    ),
    19: ({"VendorID": None}, (True, 10.0, 12, 20.0)),
    20: ({"tip_amount": -1.0}, (True, 10.0, 12, -10.0)),
    21: ({"pickup": dt.datetime(2024, 3, 10, 2, 30, 0)}, (True, 10.0, 12, 20.0)),
    22: ({"pickup": dt.datetime(2024, 1, 15, 23, 55, 0)}, (True, 10.0, 12, 20.0)),
}


def _row(case: int, change: dict) -> tuple:
    pickup = change.get("pickup", BASE_PICKUP)
    dropoff = change.get("dropoff", pickup + dt.timedelta(seconds=change.get("seconds", 600)))
    values = {
        "VendorID": case,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": dropoff,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "RatecodeID": 1,
        "store_and_fwd_flag": "N",
        "PULocationID": 100,
        "DOLocationID": 200,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 15.0,
        "congestion_surcharge": 2.5,
        "Airport_fee": 0.0,
        "cbd_congestion_fee": 0.0,
        S.LOAD_STAMP: dt.datetime(2024, 2, 1, 2, 7, 13),
    }
    values.update({k: v for k, v in change.items() if k in values})
    return tuple(values[c] for c in S.RAW_COLUMNS)


def raw_edge_rows(spark: SparkSession) -> DataFrame:
    """One raw row per case; times are built from text so no zone shift applies."""
    rows = [_row(case, change) for case, (change, _) in CASES.items()]
    ddl = ", ".join(
        f"`{n}` {'string' if n in ('tpep_pickup_datetime', 'tpep_dropoff_datetime', S.LOAD_STAMP) else t.simpleString()}"
        for n, t in [(f.name, f.dataType) for f in S.RAW_SCHEMA.fields]
    )
    as_text = [
        tuple(v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v for v in r) for r in rows
    ]
    df = spark.createDataFrame(as_text, ddl)
    for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime", S.LOAD_STAMP):
        df = df.withColumn(c, df[c].cast("timestamp_ntz"))
    return df.select(*S.RAW_COLUMNS)
