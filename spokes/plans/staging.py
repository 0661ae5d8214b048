"""Silver layer: one row per ride and per station reading, typed and in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions import flag_is_one, from_epoch_seconds, local_to_utc, minutes_between
from spokes.operators.latest import IS_EARLIER, IS_LATEST, latest_per_id, latest_per_key
from spokes.operators.sequence import with_neighbour_time
from spokes.schemas import BRONZE_TRIP_COLUMNS, STATUS_FIELDS, STATUS_FLAG_FIELDS

STAGED_TRIP_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "started_at_utc",
    "ended_at",
    "ended_at_utc",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
    "_source_file",
    "_ingested_at",
    "_batch_id",
]

STAGED_STATUS_COLUMNS = [
    "station_id",
    "observed_at_utc",
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
    "is_installed",
    "is_renting",
    "is_returning",
    "num_ebikes_available",
    "_ingested_at",
    "_batch_id",
]


def trip_winners(bronze: DataFrame, earlier: Column | None = None) -> DataFrame:
    """The most recently ingested bronze copy of each ride, unchanged.

    Ties on ``_ingested_at`` go to the greatest ``_batch_id`` and then to the
    greatest remaining columns in column order, so the winner is the same on
    every run.  ``earlier`` asks for a second state, see ``latest_per_key``.
    """
    bronze = bronze.select(*BRONZE_TRIP_COLUMNS)
    order = ["_ingested_at", "_batch_id"] + [
        c for c in BRONZE_TRIP_COLUMNS if c not in ("ride_id", "_ingested_at", "_batch_id")
    ]
    return latest_per_id(bronze, "ride_id", order, earlier=earlier)


def with_utc_times(trips: DataFrame) -> DataFrame:
    """Add ``started_at_utc`` and ``ended_at_utc`` from New York wall clock."""
    return trips.withColumns(
        {"started_at_utc": local_to_utc("started_at"), "ended_at_utc": local_to_utc("ended_at")}
    )


def stage_trips(bronze: DataFrame) -> DataFrame:
    """Silver trips: one row per ``ride_id``, its latest copy, plus UTC start and end.

    Nothing else is cleaned: unknown enums, reversed times and empty station
    codes stay as loaded, for the data checks to report.
    """
    return with_utc_times(trip_winners(bronze)).select(*STAGED_TRIP_COLUMNS)


def stage_trips_twice(bronze: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Silver trips as of ``cutoff`` and as of now, in one pass over the bronze copies.

    Rows with ``IS_EARLIER`` are those of ``stage_trips`` over the copies ingested
    before ``cutoff``, rows with ``IS_LATEST`` those over all copies.
    """
    before = F.col("_ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    return with_utc_times(trip_winners(bronze, before)).select(*STAGED_TRIP_COLUMNS, IS_EARLIER, IS_LATEST)


def type_status(rows: DataFrame) -> DataFrame:
    """Epoch ``last_reported`` to naive UTC ``observed_at_utc``; 0/1 flags to booleans."""
    return rows.withColumns(
        {"observed_at_utc": from_epoch_seconds("last_reported"), **{c: flag_is_one(c) for c in STATUS_FLAG_FIELDS}}
    )


def status_winners(bronze: DataFrame) -> DataFrame:
    """The most recently ingested copy of each (station_id, last_reported) reading."""
    cols = STATUS_FIELDS + ["_ingested_at", "_batch_id"]
    bronze = bronze.select(*cols)
    order = ["_ingested_at", "_batch_id"] + [c for c in STATUS_FIELDS if c not in ("station_id", "last_reported")]
    return latest_per_key(bronze, ["station_id", "last_reported"], order)


def stage_station_status(bronze: DataFrame) -> DataFrame:
    """Silver station status: one typed row per station and reported time.

    A redelivery ingested later replaces the earlier copy, also when its counts
    differ.  NULL ``last_reported`` rows of one station form one reading.
    """
    return type_status(status_winners(bronze)).select(*STAGED_STATUS_COLUMNS)


def with_gap_minutes(observations: DataFrame, station: str = "station_id", at: str = "observed_at_utc") -> DataFrame:
    """Add ``gap_minutes``: minutes since the station's previous observation.

    The first observation of a station and rows with a NULL time get NULL
    (NULL times sort last, so they never precede a timed row).  Times are
    unique per station after staging.  A late row gets its own gap and
    changes its successor's, since the result depends only on the set of rows.
    """
    prev = with_neighbour_time(observations, station, at, "_prev_at", "previous")
    return prev.select(*observations.columns, minutes_between("_prev_at", at).alias("gap_minutes"))


def observation_gaps(staged_status: DataFrame) -> DataFrame:
    """Per staged observation: station, time and minutes since the previous one."""
    return with_gap_minutes(staged_status).select("station_id", "observed_at_utc", "gap_minutes")


# Reference SQL (DuckDB, raw tables as views) for the staged trips.
STAGED_TRIPS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ride_id
    ORDER BY _ingested_at DESC, _batch_id DESC NULLS LAST, rideable_type DESC NULLS LAST,
      started_at DESC NULLS LAST, ended_at DESC NULLS LAST, start_station_name DESC NULLS LAST,
      start_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST, end_station_id DESC NULLS LAST,
      start_lat DESC NULLS LAST, start_lng DESC NULLS LAST, end_lat DESC NULLS LAST, end_lng DESC NULLS LAST,
      member_casual DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
  FROM trip_rows
)
SELECT ride_id, rideable_type, started_at,
  CAST(timezone('UTC', timezone('America/New_York', started_at)) AS TIMESTAMP) AS started_at_utc,
  ended_at,
  CAST(timezone('UTC', timezone('America/New_York', ended_at)) AS TIMESTAMP) AS ended_at_utc,
  start_station_name, start_station_id, end_station_name, end_station_id,
  start_lat, start_lng, end_lat, end_lng, member_casual, _source_file, _ingested_at, _batch_id
FROM ranked WHERE rn = 1
"""
