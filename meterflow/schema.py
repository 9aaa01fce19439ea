"""Column layouts of the trip tables.

The raw table keeps the source spelling of the monthly trip files; the staging
table renames to snake case, types every column and adds three trip metrics.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAD_STAMP = "_ETL_EXTRACT_DT"

# The 20 columns of a monthly yellow-taxi file, in raw-table order, with the
# Spark types the raw table stores them as.
RAW_SOURCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

RAW_SOURCE_COLUMNS: list[str] = [name for name, _ in RAW_SOURCE_FIELDS]
RAW_COLUMNS: list[str] = RAW_SOURCE_COLUMNS + [LOAD_STAMP]

RAW_SOURCE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_SOURCE_FIELDS])
RAW_SCHEMA = T.StructType(
    list(RAW_SOURCE_SCHEMA.fields) + [T.StructField(LOAD_STAMP, T.TimestampNTZType(), True)]
)

# Trip key of the raw table: vendor, pickup and dropoff. It is not unique.
RAW_KEY = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]

# Staging columns in output order: (staging name, raw name, Spark type).
# Raw names that are not snake case are renamed; integers widen to bigint.
STAGING_FIELDS: list[tuple[str, str, T.DataType]] = [
    ("airport_fee", "Airport_fee", T.DoubleType()),
    ("do_location_id", "DOLocationID", T.LongType()),
    ("pu_location_id", "PULocationID", T.LongType()),
    ("ratecode_id", "RatecodeID", T.LongType()),
    ("vendor_id", "VendorID", T.LongType()),
    ("_etl_extract_dt", LOAD_STAMP, T.TimestampNTZType()),
    ("cbd_congestion_fee", "cbd_congestion_fee", T.DoubleType()),
    ("congestion_surcharge", "congestion_surcharge", T.DoubleType()),
    ("extra", "extra", T.DoubleType()),
    ("fare_amount", "fare_amount", T.DoubleType()),
    ("improvement_surcharge", "improvement_surcharge", T.DoubleType()),
    ("mta_tax", "mta_tax", T.DoubleType()),
    ("passenger_count", "passenger_count", T.LongType()),
    ("payment_type", "payment_type", T.LongType()),
    ("store_and_fwd_flag", "store_and_fwd_flag", T.StringType()),
    ("tip_amount", "tip_amount", T.DoubleType()),
    ("tolls_amount", "tolls_amount", T.DoubleType()),
    ("total_amount", "total_amount", T.DoubleType()),
    ("tpep_pickup_datetime", "tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", "tpep_dropoff_datetime", T.TimestampNTZType()),
    ("trip_distance", "trip_distance", T.DoubleType()),
]

METRIC_FIELDS: list[tuple[str, T.DataType]] = [
    ("trip_duration", T.DoubleType()),
    ("trip_speed", T.LongType()),
    ("tip_ratio_pct", T.DoubleType()),
]

STAGING_COLUMNS: list[str] = [s for s, _, _ in STAGING_FIELDS] + [m for m, _ in METRIC_FIELDS]
STAGING_SCHEMA = T.StructType(
    [T.StructField(s, t, True) for s, _, t in STAGING_FIELDS]
    + [T.StructField(m, t, True) for m, t in METRIC_FIELDS]
)

# Trip key of the staging table, used by the upsert merge.
STAGING_KEY = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime"]

# The sixteen staging columns that must never be NULL, in report order.
REQUIRED_COLUMNS: list[str] = [
    "do_location_id",
    "pu_location_id",
    "extra",
    "fare_amount",
    "improvement_surcharge",
    "mta_tax",
    "payment_type",
    "tip_amount",
    "tolls_amount",
    "total_amount",
    "tpep_dropoff_datetime",
    "tpep_pickup_datetime",
    "trip_distance",
    "vendor_id",
    "trip_duration",
    "trip_speed",
]

# Partition column of the stored staging table: first day of the pickup month.
STAGING_PARTITION = "pickup_month"

# Charge columns of a trip, in the order the fee breakdown reports them.
CHARGE_COLUMNS: list[str] = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]
