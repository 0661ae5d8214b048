"""Usage reports, availability, rebalancing and operational metrics as jobs."""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.publish import VersionedTable
from spokes.plans import availability, reconcile, reports, station_moments
from spokes.plans.lakehouse import HEALTH_NOW, Lakehouse


def _lake(spark: SparkSession, folder: str) -> Lakehouse:
    return Lakehouse.open(spark, folder)


def trips_by_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per local start hour, weekday versus weekend."""
    return reports.trips_by_local_hour(_lake(spark, folder).stage_trips())


def top_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest codes by departures and arrivals."""
    lake = _lake(spark, folder)
    return reports.top_stations(lake.stage_trips(), lake.dim_station())


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent routes."""
    return reports.top_routes(_lake(spark, folder).stage_trips())


def rider_bike_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mix of rider and bike types."""
    return reports.rider_bike_mix(_lake(spark, folder).stage_trips())


def trip_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per local month and growth."""
    return reports.trip_growth(_lake(spark, folder).stage_trips())


def busiest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Local days with most trips."""
    return reports.busiest_days(_lake(spark, folder).stage_trips())


def daily_trip_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily operating figures in local time."""
    return reports.daily_trip_kpis(_lake(spark, folder).stage_trips())


def station_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and net flow per code and local day."""
    return reports.station_daily_usage(_lake(spark, folder).stage_trips())


def duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Duration histogram per rider type."""
    return reports.duration_distribution(_lake(spark, folder).stage_trips())


def approx_daily_distinct_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct rides per local date over raw bronze rows."""
    return reports.approx_daily_distinct_rides(_lake(spark, folder).raw("trip_rows"))


def approx_route_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Routes carrying at least 0.1% of staged trips."""
    return reports.route_heavy_hitters(_lake(spark, folder).stage_trips())


def approx_station_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate duration quantiles per start code."""
    return reports.approx_station_duration_quantiles(_lake(spark, folder).stage_trips())


def current_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Latest classified reading per station."""
    lake = _lake(spark, folder)
    current = availability.current_station_status(lake.stage_station_status(), lake.dim_station(), lake.rows("dim_station"))
    return current.select(*availability.CURRENT_STATUS_COLUMNS)


def system_availability_now(spark: SparkSession, folder: str) -> DataFrame:
    """System-wide snapshot from each station's latest reading."""
    lake = _lake(spark, folder)
    current = availability.current_station_status(lake.stage_station_status(), lake.dim_station(), lake.rows("dim_station"))
    return availability.system_availability(current)


def station_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fill ratio and empty and full shares per station."""
    lake = _lake(spark, folder)
    return availability.station_occupancy(lake.fct_station_status(), lake.dim_station(), lake.rows("dim_station"))


def station_empty_full_time(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes empty and full per station and UTC day."""
    return availability.station_empty_full_time(_lake(spark, folder).stage_station_status())


def station_flow_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trip and observed flows per current station."""
    return _lake(spark, folder).station_flow_hourly()


def rebalancing_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Station-hours with inferred truck moves."""
    return availability.rebalancing_inference(_lake(spark, folder).station_flow_hourly())


def recommendations(lake: Lakehouse, now: dt.datetime) -> DataFrame:
    current = availability.current_station_status(lake.stage_station_status(), lake.dim_station(), lake.rows("dim_station"))
    demand = availability.expected_demand(lake.station_flow_hourly(), lake.stage_trips(), now)
    return availability.rebalancing_recommendation(current, demand)


def rebalancing_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Bring or remove bikes per station; each run is appended to the recommendation history."""
    lake = _lake(spark, folder)
    recs = recommendations(lake, HEALTH_NOW)
    history = lake.path("recommendation_history")
    run_id = uuid.uuid4().hex
    stamped = recs.withColumns({"recommended_at": F.lit(HEALTH_NOW).cast("timestamp_ntz"), "run_id": F.lit(run_id)})
    stamped.write.mode("append").parquet(history)
    return spark.read.schema(stamped.schema).parquet(history).filter(F.col("run_id") == run_id).drop("recommended_at", "run_id")


def station_xref(spark: SparkSession, folder: str) -> DataFrame:
    """Trip codes against current short names."""
    lake = _lake(spark, folder)
    return reconcile.station_xref(lake.stage_trips(), lake.dim_station(), lake.rows("dim_station"))


def fallback_station_match(spark: SparkSession, folder: str) -> DataFrame:
    """Name-and-distance matches for unmatched codes."""
    lake = _lake(spark, folder)
    xref = reconcile.station_xref(lake.stage_trips(), lake.dim_station(), lake.rows("dim_station"))
    return reconcile.fallback_station_match(lake.stage_trips(), xref, lake.dim_station())


def trip_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Staged trips failing silver rules, written to a rejects table."""
    lake = _lake(spark, folder)
    rejects = VersionedTable(spark, lake.path("trip_rejects"))
    rejects.publish(reconcile.trip_quarantine(lake.stage_trips()))
    return rejects.read()


def bronze_silver_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze against silver trip counts per source file."""
    lake = _lake(spark, folder)
    return reconcile.bronze_silver_reconciliation(lake.raw("trip_rows"), lake.stage_trips())


def ingest_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze status rows per ingestion minute."""
    return reconcile.ingest_rate_per_minute(_lake(spark, folder).raw("status_rows"))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered and redundant status rows per ingestion day."""
    lake = _lake(spark, folder)
    return reconcile.duplicate_delivery_report(lake.raw("status_rows"), lake.stage_station_status())


def station_dock_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly departures per dock and day of each station."""
    lake = _lake(spark, folder)
    return station_moments.station_dock_turnover(lake.stage_trips(), lake.dim_station())


def trip_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes at the start and free docks at the end of every trip."""
    lake = _lake(spark, folder)
    return station_moments.trip_availability(lake.stage_trips(), lake.stage_station_status(), lake.dim_station())


def unserved_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Departures that each station lost while it was empty."""
    lake = _lake(spark, folder)
    return station_moments.unserved_departures(lake.stage_trips(), lake.stage_station_status(), lake.dim_station())
