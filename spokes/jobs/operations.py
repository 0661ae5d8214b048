"""Scheduled runs and the rebalancing backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.jobs.ingest import bronze_trips, load_month_files
from spokes.operators.publish import Release, VersionedTable
from spokes.plans import availability, dimensions, facts, forecast, health, quality, staging
from spokes.plans.lakehouse import HEALTH_NOW, Lakehouse, run_root


def monthly_trip_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the month archives, stage silver with its checks, and publish gold only if the gate opens.

    Returns one row per step with its outcome.
    """
    lake = Lakehouse.open(spark, folder)
    root = run_root(lake, "trips")
    appended = load_month_files(lake, root)
    silver = VersionedTable(lake.spark, f"{root}/stage_trips")
    silver.publish(staging.stage_trips(bronze_trips(lake, root).read()))
    trips = silver.read()
    gate = quality.silver_gate({"stage_trips": trips, "stage_station_status": lake.stage_station_status()}).collect()[0]
    steps = [("archive_rows_appended", float(appended.count()), None), ("silver_failed_checks", float(gate["failed"]), gate["gate"])]
    if gate["gate"] == "open":
        release = Release(lake.spark, f"{root}/gold")
        dim = lake.dim_station()
        trip_fact = facts.fct_trip(trips, dim, lake.rows("dim_station"))
        gold = {
            "dim_date": release.table("dim_date").write_version(dimensions.dim_date(trips, lake.stage_station_status())),
            "fct_trip": release.table("fct_trip", "trip_date").write_version(
                facts.fct_trip(trips, dim, lake.rows("dim_station"), by_date=True)
            ),
            "health_mart": release.table("health_mart").write_version(
                health.health_mart(lake.raw("check_results"), trip_fact, lake.fct_station_status(), HEALTH_NOW)
            ),
        }
        steps.append(("gold_release", float(release.publish(gold)), "published"))
    else:
        steps.append(("gold_release", None, "skipped"))
    return lake.spark.createDataFrame(steps, "step string, value double, status string")


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Would the recommendation have matched the truck moves inferred from the status history?

    For every station-hour with a reading before it, the recommendation is
    made from the fill at the start of the hour and the station's mean net
    flow for that weekday and hour; it is compared with the inferred move in
    that hour.  One row per recommended action: hours, hours with bikes
    added, hours with bikes removed, and the share where the inferred move
    agreed with the action.
    """
    lake = Lakehouse.open(spark, folder)
    flow = lake.station_flow_hourly()
    first = forecast.first_trip_date(lake.stage_trips())
    last = lake.stage_trips().agg(F.max(F.to_date("started_at_utc"))).collect()[0][0]
    if last is None:
        return spark.createDataFrame([], "action string, hours bigint, bikes_added bigint, bikes_removed bigint, agreement double")
    demand = forecast.seasonal_means(flow, first, last, "expected_demand")
    caps = availability.current_capacity(lake.dim_station()).withColumnRenamed("_sid", "station_id")
    moves = availability.rebalancing_inference(flow).select("station_id", "hour_start", "direction")
    hours = (
        flow.filter(F.col("bikes_start").isNotNull())
        .withColumns({"dow": F.dayofweek("hour_start"), "hour": F.hour("hour_start")})
        .join(demand, ["station_id", "dow", "hour"], "left")
        .join(caps, "station_id")
        .filter(F.col("capacity") > 0)
        .join(moves, ["station_id", "hour_start"], "left")
        .withColumn("direction", F.coalesce("direction", F.lit("none")))
    )
    projected = (F.col("bikes_start") + F.coalesce("expected_demand", F.lit(0.0))) / F.col("capacity")
    action = (
        F.when(projected < availability.REDISTRIBUTE_BELOW, "REDISTRIBUTE_BIKES")
        .when(projected > availability.REMOVE_ABOVE, "REMOVE_BIKES")
        .otherwise("NONE")
    )
    agreed = (
        ((F.col("action") == "REDISTRIBUTE_BIKES") & (F.col("direction") == "bikes_added"))
        | ((F.col("action") == "REMOVE_BIKES") & (F.col("direction") == "bikes_removed"))
        | ((F.col("action") == "NONE") & (F.col("direction") == "none"))
    )
    return (
        hours.withColumn("action", action)
        .groupBy("action")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if(F.col("direction") == "bikes_added").alias("bikes_added"),
            F.count_if(F.col("direction") == "bikes_removed").alias("bikes_removed"),
            F.avg(agreed.cast("double")).alias("agreement"),
        )
    )


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hour dimension with period labels."""
    return dimensions.dim_time(Lakehouse.open(spark, folder).spark)
