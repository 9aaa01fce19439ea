"""Exact arithmetic for the trip metrics.

Money and distance arrive as doubles holding values printed with a few
decimals. The metrics round half away from zero on the exact decimal quotient
of those printed values. For values in everyday ranges the quotient is
computed exactly in long integers (operands scaled to 1e-8 units), which stays
in generated code; larger values take a decimal path (Spark casts a double
through its shortest printed form) with enough scale that the final rounding
is never fooled by an intermediate one. Both paths give the same results.

As in :mod:`meterflow.functions.timefns`, each helper has an SQL-text form;
arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.timefns import ref

# Exact form of a printed money or distance value: 12 integer and 8 fraction
# digits. Division of two such values keeps 18 fraction digits in Spark.
EXACT_TYPE = "DECIMAL(20,8)"

# Bounds of the exact integer path. rint(x * 1e8) is exact for a value printed
# with at most 8 decimals and below 9e7; the products below stay inside a
# signed 64-bit integer.
FAST_DISTANCE = "1.0E7"
FAST_TIP = "1.0E6"
FAST_FARE = "1.0E7"
FAST_SECONDS = "1000000000000"


def exact_sql(col: str) -> str:
    return f"TRY_CAST({ref(col)} AS {EXACT_TYPE})"


def scaled_sql(col: str) -> str:
    """A printed value in whole 1e-8 units, as a long."""
    return f"CAST(RINT({ref(col)} * 1.0E8) AS BIGINT)"


def round_ratio_sql(num: str, den: str, negative: str) -> str:
    """``num / den`` of two integers rounded half away from zero; NULL where ``den`` is 0.

    ``negative`` tells from the plain columns whether the quotient is below zero, so that
    each operand stands in the generated code as few times as possible.
    """
    return f"(IF({negative}, -1, 1) * ((ABS({num}) * 2 DIV NULLIF(ABS({den}), 0) + 1) DIV 2))"


def trip_duration_sql(seconds: str) -> str:
    s = ref(seconds)
    # Hundredths of a minute are s * 5 / 3.
    fast = f"CAST(({s} * 10 + IF({s} < 0, -3, 3)) DIV 6 AS DOUBLE) / 100.0D"
    slow = f"CAST(ROUND(CAST({s} AS DECIMAL(20,0)) / CAST(60 AS DECIMAL(2,0)), 2) AS DOUBLE)"
    return f"(CASE WHEN ABS({s}) < {FAST_SECONDS} THEN {fast} ELSE {slow} END)"


def trip_speed_sql(distance: str, seconds: str) -> str:
    d, s = ref(distance), ref(seconds)
    # Millionths of an hour are s * 2500 / 9.
    micro_hours = f"((ABS({s}) * 5000 + 9) DIV 18)"
    fast = round_ratio_sql(scaled_sql(distance), f"{micro_hours} * 100", f"({d} < 0) <> ({s} < 0)")
    hours = f"ROUND(CAST({s} AS DECIMAL(20,0)) / CAST(3600 AS DECIMAL(4,0)), 6)"
    slow = f"TRY_CAST(ROUND({exact_sql(distance)} / NULLIF({hours}, 0), 0) AS BIGINT)"
    return f"(CASE WHEN ABS({d}) < {FAST_DISTANCE} AND ABS({s}) < {FAST_SECONDS} THEN {fast} ELSE {slow} END)"


def tip_ratio_sql(tip: str, fare: str) -> str:
    t, f = ref(tip), ref(fare)
    st, sf = scaled_sql(tip), scaled_sql(fare)
    hundredths = round_ratio_sql(f"{st} * 10000", sf, f"({t} < 0) <> ({f} < 0)")
    fast = f"CASE WHEN {st} <> 0 THEN CAST({hundredths} AS DOUBLE) / 100.0D END"
    slow = (
        f"CASE WHEN {t} <> 0 THEN CAST(ROUND({exact_sql(tip)} * CAST(100 AS DECIMAL(3,0)) / "
        f"NULLIF({exact_sql(fare)}, 0), 2) AS DOUBLE) END"
    )
    return f"(CASE WHEN ABS({t}) < {FAST_TIP} AND ABS({f}) < {FAST_FARE} THEN {fast} ELSE {slow} END)"


def exact(col: str) -> Column:
    """The printed value of a double as a decimal; NULL when it does not fit."""
    return F.expr(exact_sql(col))


def round_to_long(col: str) -> Column:
    """Round half away from zero to a whole number and cast to bigint."""
    return F.expr(f"TRY_CAST(ROUND({ref(col)}) AS BIGINT)")


def safe_ratio(numerator: str, denominator: str) -> Column:
    """``numerator / denominator``, NULL when the denominator is 0 or NULL."""
    return F.expr(f"{ref(numerator)} / NULLIF({ref(denominator)}, 0)")


def trip_duration_minutes(seconds: str) -> Column:
    """Minutes in ``seconds`` rounded half away from zero to two decimals."""
    return F.expr(trip_duration_sql(seconds))


def trip_speed_mph(distance: str, seconds: str) -> Column:
    """Whole miles per hour; NULL when no whole second elapsed.

    Hours are rounded to six decimals first, then the exact quotient of the
    distance by those hours is rounded half away from zero.
    """
    return F.expr(trip_speed_sql(distance, seconds))


def tip_ratio_percent(tip: str, fare: str) -> Column:
    """Tip as a percentage of fare, two decimals; NULL when fare or tip is 0."""
    return F.expr(tip_ratio_sql(tip, fare))
