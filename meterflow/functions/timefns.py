"""Wall-clock time helpers for zone-less trip timestamps.

Trip times are ``TIMESTAMP_NTZ`` values. Several built-in functions
(``date_trunc``, ``timestampdiff``) route such values through the session time
zone and give wrong answers inside a daylight-saving gap, so every helper here
works on calendar fields or on interval arithmetic from the epoch, which never
consults the session zone.

Each helper has a ``*_sql`` form that takes and returns Spark SQL text and a
Column form built from it. Composing SQL text lets a whole projection reach
the JVM as one parsed expression instead of hundreds of small calls.
Arguments are column names or SQL expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Upper bounds (exclusive) that tell the unit of an all-digit epoch value:
# below the first it is seconds, below the second milliseconds, below the third
# microseconds, otherwise nanoseconds. 31,536,000,000 seconds is 1000 years.
EPOCH_SECONDS_LIMIT = 31_536_000_000
EPOCH_MILLIS_LIMIT = 31_536_000_000_000
EPOCH_MICROS_LIMIT = 31_536_000_000_000_000

# A text time: date, a space or 'T', time of day and an optional fraction.
TEXT_TIME_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?$"


def ref(col: str) -> str:
    """SQL text for a column name (quoted) or an SQL expression (as given)."""
    if col.startswith("`") and col.endswith("`"):
        return col
    return f"`{col}`" if re.fullmatch(r"[A-Za-z_]\w*", col) else f"({col})"


def _since_epoch_sql(ts: str) -> str:
    return f"CAST({ref(ts)} - {EPOCH_NTZ} AS DECIMAL(18,6))"


def epoch_seconds_sql(ts: str) -> str:
    return f"CAST(FLOOR({_since_epoch_sql(ts)}) AS BIGINT)"


def epoch_micros_sql(ts: str) -> str:
    return f"CAST({_since_epoch_sql(ts)} * 1000000 AS BIGINT)"


def from_epoch_seconds_sql(seconds: str) -> str:
    return f"TIMESTAMPADD(SECOND, {ref(seconds)}, {EPOCH_NTZ})"


def from_epoch_micros_sql(micros: str) -> str:
    return f"TIMESTAMPADD(MICROSECOND, {ref(micros)}, {EPOCH_NTZ})"


def whole_seconds_sql(ts: str) -> str:
    return from_epoch_seconds_sql(epoch_seconds_sql(ts))


def day_start_sql(ts: str) -> str:
    return f"CAST(CAST({ref(ts)} AS DATE) AS TIMESTAMP_NTZ)"


def month_start_sql(ts: str) -> str:
    return f"TRUNC(CAST({ref(ts)} AS DATE), 'MM')"


def hour_of_day_sql(ts: str) -> str:
    return f"CAST(HOUR({ref(ts)}) AS INT)"


def iso_weekday_sql(ts: str) -> str:
    return f"CAST(WEEKDAY(CAST({ref(ts)} AS DATE)) + 1 AS INT)"


def parse_text_time_sql(text: str) -> str:
    t = f"TRIM(BOTH ' \t\n\r\x0b\x0c' FROM {ref(text)})"
    n = f"(CASE WHEN {t} RLIKE '^[0-9]+$' THEN TRY_CAST({t} AS BIGINT) END)"
    micros = (
        f"CASE WHEN {n} < {EPOCH_SECONDS_LIMIT} THEN TRY_MULTIPLY({n}, 1000000) "
        f"WHEN {n} < {EPOCH_MILLIS_LIMIT} THEN TRY_MULTIPLY({n}, 1000) "
        f"WHEN {n} < {EPOCH_MICROS_LIMIT} THEN {n} "
        # Nanoseconds may have more digits than a BIGINT holds; microseconds are all but the last three.
        f"WHEN LENGTH({t}) <= 20 THEN TRY_CAST(LEFT({t}, LENGTH({t}) - 3) AS BIGINT) END"
    )
    return (
        f"COALESCE(CASE WHEN {t} RLIKE '{TEXT_TIME_PATTERN}' THEN TRY_CAST({t} AS TIMESTAMP_NTZ) END, "
        f"CASE WHEN {t} RLIKE '^[0-9]+$' THEN TIMESTAMPADD(MICROSECOND, {micros}, {EPOCH_NTZ}) END)"
    )


def epoch_seconds(ts: str) -> Column:
    """Whole seconds from 1970-01-01 to ``ts``, rounded down (a floor).

    Differences of this value count the second boundaries crossed between two
    times, so 08:00:00.9 to 08:00:01.1 is one second. The interval from the
    epoch is read as an exact decimal of seconds, so the floor is right
    before 1970 too.
    """
    return F.expr(epoch_seconds_sql(ts))


def epoch_micros(ts: str) -> Column:
    """Microseconds from 1970-01-01 to the wall-clock time ``ts``."""
    return F.expr(epoch_micros_sql(ts))


def from_epoch_micros(micros: str) -> Column:
    """The zone-less timestamp ``micros`` microseconds after 1970-01-01."""
    return F.expr(from_epoch_micros_sql(micros))


def from_epoch_seconds(seconds: str) -> Column:
    """The zone-less timestamp ``seconds`` whole seconds after 1970-01-01."""
    return F.expr(from_epoch_seconds_sql(seconds))


def whole_seconds(ts: str) -> Column:
    """``ts`` with its fraction of a second dropped (a floor)."""
    return F.expr(whole_seconds_sql(ts))


def day_start(ts: str) -> Column:
    """Midnight of the calendar date of ``ts``, still a timestamp."""
    return F.expr(day_start_sql(ts))


def month_start(ts: str) -> Column:
    """First day of the calendar month of ``ts``, as a date."""
    return F.expr(month_start_sql(ts))


def hour_of_day(ts: str) -> Column:
    """Hour 0 to 23 of the wall-clock time ``ts``."""
    return F.expr(hour_of_day_sql(ts))


def iso_weekday(ts: str) -> Column:
    """Day of week of the calendar date of ``ts``: 1 is Monday, 7 is Sunday."""
    return F.expr(iso_weekday_sql(ts))


def parse_text_time(text: str) -> Column:
    """Read a text trip time as a zone-less timestamp; NULL when unreadable.

    The trimmed text is either ``YYYY-MM-DD HH:MM:SS`` (space or ``T``, optional
    fraction, kept to the microsecond) naming a valid date and time, or digits
    only, read as an epoch value whose unit follows from its size. Anything
    else, the empty string included, gives NULL.

    One strict pattern test guards Spark's native timestamp cast, which
    rejects impossible dates and times (Feb 30, 24:00, second 60) by itself
    and keeps six fraction digits.
    """
    return F.expr(parse_text_time_sql(text))


def as_instant(ts: str) -> Column:
    """A wall-clock time as the instant it names in UTC (a zoned ``TIMESTAMP``).

    Event-time watermarks need zoned timestamps; converting through epoch
    microseconds keeps the value independent of the session time zone.
    """
    return F.expr(f"TIMESTAMP_MICROS({epoch_micros_sql(ts)})")


def instant_to_wall(ts: str) -> Column:
    """Inverse of :func:`as_instant`: the UTC wall-clock time of an instant."""
    return F.expr(from_epoch_micros_sql(f"UNIX_MICROS({ref(ts)})"))


def to_trip_time_sql(col: str, data_type: str) -> str:
    """SQL for a trip time of any delivered type as a zone-less timestamp.

    Timestamps pass through, text is parsed as by :func:`parse_text_time`,
    and integers are epoch values whose unit follows from their size.
    """
    if data_type == "timestamp_ntz":
        return ref(col)
    if data_type == "string":
        return parse_text_time_sql(col)
    if data_type == "timestamp":
        return from_epoch_micros_sql(f"UNIX_MICROS({ref(col)})")
    return parse_text_time_sql(f"CAST({ref(col)} AS STRING)")


def to_trip_time(col: str, data_type: str) -> Column:
    """A trip time of any delivered type as a zone-less timestamp."""
    return F.expr(to_trip_time_sql(col, data_type))
