"""Column functions: time, exact arithmetic and text helpers."""

from meterflow.functions.numeric import (
    exact,
    round_to_long,
    safe_ratio,
    tip_ratio_percent,
    trip_duration_minutes,
    trip_speed_mph,
)
from meterflow.functions.timefns import (
    as_instant,
    day_start,
    epoch_micros,
    instant_to_wall,
    epoch_seconds,
    from_epoch_micros,
    from_epoch_seconds,
    hour_of_day,
    iso_weekday,
    month_start,
    parse_text_time,
    to_trip_time,
    whole_seconds,
)

__all__ = [
    "as_instant",
    "day_start",
    "epoch_micros",
    "instant_to_wall",
    "epoch_seconds",
    "exact",
    "from_epoch_micros",
    "from_epoch_seconds",
    "hour_of_day",
    "iso_weekday",
    "month_start",
    "parse_text_time",
    "round_to_long",
    "safe_ratio",
    "tip_ratio_percent",
    "to_trip_time",
    "trip_duration_minutes",
    "trip_speed_mph",
    "whole_seconds",
]
