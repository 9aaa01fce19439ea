"""Loading delivered trip files into the raw table's columns by name.

Monthly files drift: columns change case, appear, disappear and change type
(text times, doubles for counts). Conforming matches columns by name ignoring
case, converts each to the raw type with built-in expressions, fills missing
columns with typed NULLs and drops unknown ones. It is one projection per
delivered layout, so the rows never leave the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow import schema as S
from meterflow.functions.timefns import parse_text_time_sql, ref, to_trip_time_sql

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _match(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name`` ignoring case; exact case preferred."""
    if name in df.columns:
        return name
    hits = [c for c in df.columns if c.lower() == name.lower()]
    return hits[0] if hits else None


def convert_sql(col: str, source: T.DataType, target: T.DataType) -> str:
    """SQL converting a delivered column to a raw-table type.

    Doubles become integers by rounding half away from zero; text and epoch
    digits become wall-clock timestamps; values that need no conversion stay
    as they are.
    """
    c = ref(col)
    tname = target.simpleString()
    if source == target:
        return c
    if isinstance(target, T.TimestampNTZType):
        return to_trip_time_sql(col, source.simpleString())
    if isinstance(target, INTEGRAL):
        if isinstance(source, FRACTIONAL):
            return f"TRY_CAST(ROUND({c}) AS {tname})"
        if isinstance(source, T.StringType):
            return f"TRY_CAST(ROUND(TRY_CAST({c} AS DOUBLE)) AS {tname})"
        return f"TRY_CAST({c} AS {tname})"
    if isinstance(target, T.StringType):
        return f"CAST({c} AS STRING)"
    return f"TRY_CAST({c} AS {tname})"


def conform_sql(df: DataFrame, target: T.StructType = S.RAW_SOURCE_SCHEMA) -> list[str]:
    """One SQL select item per ``target`` column, matching ``df`` columns by name."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    items = []
    for f in target.fields:
        src = _match(df, f.name)
        value = f"CAST(NULL AS {f.dataType.simpleString()})" if src is None else convert_sql(f"`{src}`", fields[src], f.dataType)
        items.append(f"{value} AS `{f.name}`")
    return items


def conform_by_name(df: DataFrame, target: T.StructType = S.RAW_SOURCE_SCHEMA) -> DataFrame:
    """Rows of ``df`` in the columns and types of ``target``, matched by name."""
    return df.selectExpr(*conform_sql(df, target))


def stamp_load(df: DataFrame, load_ts: dt.datetime | None) -> DataFrame:
    """The 20 source columns plus one load stamp for the whole batch.

    The stamp is passed as text so that it does not shift with the session
    time zone; ``None`` stamps the batch NULL.
    """
    stamp = (
        F.lit(None).cast("timestamp_ntz")
        if load_ts is None
        else F.lit(load_ts.replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")
    )
    return df.select(*S.RAW_SOURCE_COLUMNS).withColumn(S.LOAD_STAMP, stamp)


def legacy_time_columns(legacy: DataFrame) -> DataFrame:
    """Original and parsed pickup and dropoff times of legacy-layout rows."""
    pick = _match(legacy, "tpep_pickup_datetime")
    drop = _match(legacy, "tpep_dropoff_datetime")
    return legacy.selectExpr(
        "source_file",
        f"`{pick}` AS pickup_text",
        f"`{drop}` AS dropoff_text",
        f"{parse_text_time_sql(f'`{pick}`')} AS pickup_at",
        f"{parse_text_time_sql(f'`{drop}`')} AS dropoff_at",
    )


def pickup_time(df: DataFrame) -> Column:
    """The pickup time of delivered rows as a timestamp, whatever its type."""
    pick = _match(df, "tpep_pickup_datetime")
    dtype = dict((f.name, f.dataType) for f in df.schema.fields)[pick]
    return F.expr(convert_sql(f"`{pick}`", dtype, T.TimestampNTZType()))
