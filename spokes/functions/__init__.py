"""Column expressions shared by the jobs; all are native Spark expressions."""

from spokes.functions.geo import haversine_km
from spokes.functions.timefns import (
    date_key,
    epoch_seconds,
    flag_is_one,
    from_epoch_seconds,
    hour_start,
    local_to_utc,
    micros_between,
    minutes_between,
    seconds_diff,
    truncate_seconds,
    utc_offset_hours,
)

__all__ = [
    "date_key",
    "epoch_seconds",
    "flag_is_one",
    "from_epoch_seconds",
    "hour_start",
    "haversine_km",
    "local_to_utc",
    "micros_between",
    "minutes_between",
    "seconds_diff",
    "truncate_seconds",
    "utc_offset_hours",
]
