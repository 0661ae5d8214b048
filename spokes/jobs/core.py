"""Silver, station history, dimensions and facts as runnable jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions import haversine_km as haversine_expr
from spokes.functions import local_to_utc as local_to_utc_expr
from spokes.functions import seconds_diff as seconds_diff_expr
from spokes.functions import utc_offset_hours
from spokes.plans import dimensions, staging, stations
from spokes.plans.lakehouse import Lakehouse


def local_to_utc(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze trip row with its start and end converted to naive UTC."""
    rows = Lakehouse.open(spark, folder).raw("trip_rows")
    return rows.select(
        "ride_id",
        "started_at",
        local_to_utc_expr("started_at").alias("started_at_utc"),
        "ended_at",
        local_to_utc_expr("ended_at").alias("ended_at_utc"),
    )


def status_typing(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze status row with its observation time and boolean flags."""
    rows = staging.type_status(Lakehouse.open(spark, folder).raw("status_rows"))
    return rows.select(
        "station_id", "last_reported", "observed_at_utc", "is_installed", "is_renting", "is_returning", "_batch_id"
    )


def seconds_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-second duration of every staged trip."""
    trips = Lakehouse.open(spark, folder).stage_trips()
    return trips.select("ride_id", seconds_diff_expr("started_at_utc", "ended_at_utc").alias("duration_sec"))


def haversine_km(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance of every staged trip from its own coordinates."""
    trips = Lakehouse.open(spark, folder).stage_trips()
    return trips.select(
        "ride_id", haversine_expr("start_lat", "start_lng", "end_lat", "end_lng").alias("distance_km")
    )


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver trips, written once and shared by every downstream job."""
    return Lakehouse.open(spark, folder).stage_trips()


def stage_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Silver station status, written once and shared by every downstream job."""
    return Lakehouse.open(spark, folder).stage_station_status()


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes since each station's previous observation."""
    return staging.observation_gaps(Lakehouse.open(spark, folder).stage_station_status())


def scd2_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 station history rows with lineage and validity."""
    return Lakehouse.open(spark, folder).station_history()


def station_history_build(spark: SparkSession, folder: str) -> DataFrame:
    """All station loads applied in order to a persisted history, published as the station dimension."""
    lake = Lakehouse.open(spark, folder)
    root = lake.path("station_replay")
    history = stations.replay_loads(lake.spark, lake.raw("station_info"), f"{root}/history", f"{root}/current_stations")
    return lake.materialized("station_replay_dim", lambda: stations.dim_station(history))


def dim_station(spark: SparkSession, folder: str) -> DataFrame:
    """Station dimension with per-version keys."""
    return Lakehouse.open(spark, folder).dim_station()


def snapshot_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The current station table after the latest load, published atomically as a new version."""
    lake = Lakehouse.open(spark, folder)
    return lake.materialized("station_snapshot", lambda: stations.latest_snapshot(lake.raw("station_info")))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension over all trip and observation dates."""
    return Lakehouse.open(spark, folder).dim_date()


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hour dimension."""
    return dimensions.dim_time(Lakehouse.open(spark, folder).spark)


def dim_member_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rider types of staged trips."""
    return dimensions.dim_member_type(Lakehouse.open(spark, folder).stage_trips())


def dim_rideable_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct bike types of staged trips."""
    return dimensions.dim_rideable_type(Lakehouse.open(spark, folder).stage_trips())


def fct_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Trip fact, written partitioned by trip date."""
    return Lakehouse.open(spark, folder).fct_trip()


def fct_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Station-status fact, written partitioned by observation date."""
    return Lakehouse.open(spark, folder).fct_station_status()


def trip_local_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Local date, hour and weekday of each staged trip, and its UTC offset."""
    trips = Lakehouse.open(spark, folder).stage_trips()
    dow = (F.dayofweek("started_at") - 1).cast("int")
    return trips.select(
        "ride_id",
        F.to_date("started_at").alias("local_date"),
        F.hour("started_at").cast("int").alias("local_hour"),
        dow.alias("local_day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        utc_offset_hours("started_at", "started_at_utc").alias("utc_offset_hours"),
    )
