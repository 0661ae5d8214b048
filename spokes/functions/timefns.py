"""Time expressions over naive (TIMESTAMP_NTZ) columns.

None of these depend on the session time zone: wall-clock components of a naive
timestamp are the same in every zone, and zone conversions name their zones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "America/New_York"
EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_to_utc(c: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` to naive UTC.

    A wall time that occurs twice (the hour repeated when daylight saving ends)
    is read as standard time, the later of the two instants; Spark's own
    conversion picks the earlier one, so one hour is added whenever the later
    instant still shows the same wall clock.  A wall time skipped when daylight
    saving starts is read with the standard offset, as Spark already does.
    """
    c = _col(c)
    first = F.convert_timezone(F.lit(zone), F.lit("UTC"), c)
    later = first + F.expr("INTERVAL 1 HOUR")
    same_wall = F.convert_timezone(F.lit("UTC"), F.lit(zone), later) == c
    return F.when(same_wall, later).otherwise(first)


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a naive timestamp, fraction dropped.

    Built from the wall-clock fields, so a value is floored to the second
    boundary at or before it and the result is independent of any zone.
    """
    c = _col(c)
    days = F.unix_date(F.to_date(c)).cast("bigint")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def seconds_diff(start: Column | str, end: Column | str) -> Column:
    """Signed second boundaries crossed from ``start`` to ``end``.

    17:40:16.500 to 17:47:22.479 is 426: both ends are floored to the second
    before subtracting.  NULL if either end is NULL.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``seconds_diff`` in minutes, as a double."""
    return seconds_diff(start, end).cast("double") / F.lit(60.0)


def from_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds to a naive UTC timestamp (0 is 1970-01-01 00:00:00)."""
    return F.timestamp_add("SECOND", _col(c), F.lit(EPOCH).cast("timestamp_ntz"))


def flag_is_one(c: Column | str) -> Column:
    """0/1 integer flag to boolean: only 1 is true; NULL stays NULL."""
    return _col(c) == F.lit(1)


def date_key(c: Column | str) -> Column:
    """Integer calendar key yyyyMMdd of a date or timestamp."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def utc_offset_hours(local: Column | str, utc: Column | str) -> Column:
    """Whole hours from a UTC instant to its wall-clock reading (-4 or -5 in New York)."""
    return (seconds_diff(utc, local) / F.lit(3600)).cast("int")


def truncate_seconds(c: Column | str, unit_seconds: int) -> Column:
    """Naive timestamp floored to a multiple of ``unit_seconds`` since the epoch (60 = minute, 3600 = hour)."""
    secs = epoch_seconds(c)
    return from_epoch_seconds(secs - F.pmod(secs, F.lit(unit_seconds)))


def hour_start(c: Column | str) -> Column:
    """Naive timestamp truncated to its hour, staying naive."""
    return truncate_seconds(c, 3600)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from ``start`` to ``end`` of naive timestamps."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))
