"""Trip and station-status facts.

Both facts point at the station's current version, not the version valid at
event time.  Trips join on ``short_name`` (trip station columns hold codes);
status joins on ``station_id``.  Calendar and hour keys are computed from the
UTC timestamps directly: every such date lies inside the calendar dimension by
construction, so the key equals the one a join would find, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import date_key, haversine_km, minutes_between, seconds_diff
from spokes.operators.joins import is_small, small_side
from spokes.operators.publish import PART, dealt_by
from spokes.plans.staging import with_gap_minutes

#: Columns of staged trips from which the trip fact is made.
TRIP_FACT_SOURCE = [
    "ride_id",
    "started_at_utc",
    "ended_at_utc",
    "start_station_id",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
    "rideable_type",
]

FCT_TRIP_COLUMNS = [
    "ride_id",
    "trip_date",
    "started_at_utc",
    "ended_at_utc",
    "start_station_key",
    "end_station_key",
    "start_date_key",
    "end_date_key",
    "start_time_key",
    "end_time_key",
    "member_type",
    "rideable_type",
    "trip_duration_sec",
    "distance_km",
]

FCT_STATUS_COLUMNS = [
    "station_key",
    "station_id",
    "observed_at_utc",
    "date_key",
    "time_key",
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
    "is_installed",
    "is_renting",
    "is_returning",
    "num_ebikes_available",
    "gap_minutes",
    "_ingested_at",
    "_batch_id",
    "ingestion_lag_minutes",
]


def current_by_code(dim_station: DataFrame) -> DataFrame:
    """Current station versions keyed by short name; '' and NULL codes match nothing."""
    return dim_station.filter(
        F.col("is_current") & F.col("short_name").isNotNull() & (F.col("short_name") != "")
    ).select(F.col("short_name").alias("_code"), "station_key")


def trip_measures(staged_trips: DataFrame) -> DataFrame:
    """Staged trips with duration (second boundaries) and distance (own coordinates)."""
    return staged_trips.withColumns(
        {
            "duration_sec": seconds_diff("started_at_utc", "ended_at_utc"),
            "distance_km": haversine_km("start_lat", "start_lng", "end_lat", "end_lng"),
        }
    )


def fct_trip(
    staged_trips: DataFrame, dim_station: DataFrame, station_rows: int | None = None, by_date: bool = False
) -> DataFrame:
    """Trip fact: current start/end station keys, UTC date and hour keys, duration, distance.

    A code matching two current stations duplicates the trip; an unmatched code
    gives a NULL key.  The station side is broadcast when its size is known to
    be small.  With ``by_date``, rows are for a table partitioned by
    ``trip_date``: trips are then dealt by date before they get the keys, which
    are half of a row, unless the station side is too large to broadcast.
    """
    trips = staged_trips.select(
        "ride_id",
        "started_at_utc",
        "ended_at_utc",
        "start_station_id",
        "end_station_id",
        "member_casual",
        "rideable_type",
        haversine_km("start_lat", "start_lng", "end_lat", "end_lng").alias("distance_km"),
    )
    if by_date and is_small(station_rows):
        trips = dealt_by(trips, F.to_date("started_at_utc"))
    codes = small_side(current_by_code(dim_station), station_rows)
    start = codes.select(F.col("_code").alias("_s_code"), F.col("station_key").alias("start_station_key"))
    end = codes.select(F.col("_code").alias("_e_code"), F.col("station_key").alias("end_station_key"))
    trips = trips.join(start, F.col("start_station_id") == F.col("_s_code"), "left").join(
        end, F.col("end_station_id") == F.col("_e_code"), "left"
    )
    return trips.select(
        "ride_id",
        F.to_date("started_at_utc").alias("trip_date"),
        "started_at_utc",
        "ended_at_utc",
        "start_station_key",
        "end_station_key",
        date_key(F.to_date("started_at_utc")).alias("start_date_key"),
        date_key(F.to_date("ended_at_utc")).alias("end_date_key"),
        F.hour("started_at_utc").cast("int").alias("start_time_key"),
        F.hour("ended_at_utc").cast("int").alias("end_time_key"),
        F.col("member_casual").alias("member_type"),
        "rideable_type",
        seconds_diff("started_at_utc", "ended_at_utc").alias("trip_duration_sec"),
        "distance_km",
        *[c for c in trips.columns if c == PART],
    )


def current_by_station(dim_station: DataFrame) -> DataFrame:
    return dim_station.filter(F.col("is_current")).select(F.col("station_id").alias("_sid"), "station_key")


def status_fact_rows(observations: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Status fact rows for observations that already carry ``gap_minutes``."""
    current = small_side(current_by_station(dim_station), station_rows)
    joined = observations.join(current, F.col("station_id") == F.col("_sid"), "left")
    obs_day = F.to_date("observed_at_utc")
    return joined.select(
        "station_key",
        "station_id",
        "observed_at_utc",
        date_key(obs_day).alias("date_key"),
        F.hour("observed_at_utc").cast("int").alias("time_key"),
        "num_bikes_available",
        "num_bikes_disabled",
        "num_docks_available",
        "num_docks_disabled",
        "is_installed",
        "is_renting",
        "is_returning",
        "num_ebikes_available",
        "gap_minutes",
        "_ingested_at",
        "_batch_id",
        minutes_between("observed_at_utc", "_ingested_at").alias("ingestion_lag_minutes"),
    )


def fct_station_status(staged_status: DataFrame, dim_station: DataFrame, station_rows: int | None = None) -> DataFrame:
    """Station-status fact over the whole staged history (gaps need predecessors)."""
    return status_fact_rows(with_gap_minutes(staged_status), dim_station, station_rows)
