"""Incremental fact jobs: a two-run trip merge and a status refresh that equals a full rebuild."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.operators.latest import IS_EARLIER, IS_LATEST
from spokes.operators.publish import VersionedTable
from spokes.plans import facts, incremental, staging, trip_repair
from spokes.plans.lakehouse import Lakehouse

TRIP_CUTOFF = dt.datetime(2025, 3, 15, 0, 0, 0)
STATUS_CUTOFF = dt.datetime(2025, 3, 31, 2, 0, 0)


def _root(lake: Lakehouse, name: str) -> str:
    return lake.path(f"runs/{name}-{uuid.uuid4().hex[:12]}")


def merged_trip_fact(lake: Lakehouse) -> VersionedTable:
    """The trip fact after two runs, made once: the first loads early trips, the second merges those that start later."""
    target = VersionedTable(lake.spark, lake.path("fct_trip_incremental"), "trip_date")
    if target.has_batch("runs", 1):
        return target
    dims = (lake.dim_station(), lake.rows("dim_station"))
    staged = lake.materialized(
        "stage_trips_twice",
        lambda: staging.stage_trips_twice(lake.raw("trip_rows"), TRIP_CUTOFF).select(*facts.TRIP_FACT_SOURCE, IS_EARLIER, IS_LATEST),
    )
    for run, trips in enumerate((staged.filter(IS_EARLIER), staged.filter(IS_LATEST))):
        if not target.has_batch("runs", run):
            incremental.merge_trip_fact(target, trips, *dims, batch=("runs", run))
    return target


def fct_trip_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Run 1 loads trips ingested before the cutoff; run 2 merges later-starting trips by ride_id."""
    return merged_trip_fact(Lakehouse.open(spark, folder)).read().select(*facts.FCT_TRIP_COLUMNS)


def trip_fact_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Rides that the incremental fact missed or holds outdated; a copy of the fact is repaired to equal a rebuild."""
    lake = Lakehouse.open(spark, folder)
    root = _root(lake, "trip_fact_repair")
    target = VersionedTable(lake.spark, f"{root}/fct_trip", "trip_date")
    target.start_from(merged_trip_fact(lake))
    truth = lake.fact_table("fct_trip")
    trip_repair.differing_trips(target.read(), truth.read()).write.parquet(f"{root}/differing")
    differing = lake.spark.read.parquet(f"{root}/differing")
    trip_repair.repair_trip_fact(target, truth, differing)
    return differing


def incremental_status_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The status fact built before the cutoff, refreshed with every row ingested since."""
    lake = Lakehouse.open(spark, folder)
    target = VersionedTable(lake.spark, f"{_root(lake, 'incremental_status_fact')}/fct_station_status", "date_key")
    bronze = lake.raw("status_rows")
    cutoff = F.lit(STATUS_CUTOFF).cast("timestamp_ntz")
    old = bronze.filter(F.col("_ingested_at") < cutoff)
    new = bronze.filter(F.col("_ingested_at") >= cutoff)
    dims = (lake.dim_station(), lake.rows("dim_station"))
    target.publish(facts.fct_station_status(staging.stage_station_status(old), *dims))
    incremental.refresh_status_fact(target, old, new, *dims)
    return target.read().select(*facts.FCT_STATUS_COLUMNS)
