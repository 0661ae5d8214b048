"""Layer builds: silver with its checks, and gold behind the silver gate.

A single release file makes new versions of all gold tables current together, and it is
written only when no silver check fails.  It points to the files of facts and dimensions
that the lakehouse has already written; only the rest is written for it.  A closed gate (or a failure while writing) leaves the previous release
readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.publish import Release, VersionedTable
from spokes.plans import quality
from spokes.plans.lakehouse import Lakehouse

GOLD_TABLES = {
    "dim_date": None,
    "dim_time": None,
    "dim_member_type": None,
    "dim_rideable_type": None,
    "dim_station": None,
    "fct_trip": "trip_date",
    "fct_station_status": "date_key",
    "health_mart": None,
}


def silver_outcomes(lake: Lakehouse) -> DataFrame:
    """Outcomes of the ten silver checks."""
    return quality.silver_outcomes({"stage_trips": lake.stage_trips(), "stage_station_status": lake.stage_station_status()})


def promote_gold(lake: Lakehouse, release_root: str | None = None, silver: DataFrame | None = None) -> DataFrame:
    """Build gold into new versions and publish them only if the silver gate is open.

    ``silver`` may hold the outcomes of the silver checks if they have been run.
    Returns the gate row: silver_checks, failed, warned, gate.
    """
    gate = quality.gate_over(silver_outcomes(lake) if silver is None else silver).collect()[0]
    release = Release(lake.spark, release_root or lake.path("gold"))
    written = {}
    for name, part in GOLD_TABLES.items():
        rows = getattr(lake, name)()
        stored = VersionedTable(lake.spark, lake.path(name), part)
        # A release elsewhere may outlive the lakehouse, so it gets files of its own.
        if release_root is None and stored.exists():
            written[name] = stored.pointer(rows.schema)
        else:
            written[name] = release.table(name, part).write_version(rows)
    if gate["gate"] == "open":
        release.publish(written, {"failed": gate["failed"], "warned": gate["warned"]})
    return lake.spark.createDataFrame([gate.asDict()], "silver_checks bigint, failed bigint, warned bigint, gate string")


def build_silver(lake: Lakehouse) -> DataFrame:
    """Stage trips and status, replay the station history, then run the silver checks.

    Returns one row per silver check with its status.
    """
    models = {"stage_trips": lake.stage_trips(), "stage_station_status": lake.stage_station_status()}
    lake.station_history()
    return quality.silver_outcomes(models)


def build_gold(lake: Lakehouse, release_root: str | None = None) -> DataFrame:
    """Gold behind the gate, followed by all checks; returns each check's outcome and the gate."""
    checked = silver_outcomes(lake)
    silver = lake.spark.createDataFrame(checked.collect(), checked.schema)  # ten rows, for the gate and the result
    gate = promote_gold(lake, release_root, silver).select(F.lit("silver_gate").alias("test_name"), F.col("gate").alias("status"))
    gold = quality.outcome_rows(quality.check_outcomes(lake.models(), lake.rows("dim_station"), silver=False))
    return gate.unionByName(silver.select("test_name", "status")).unionByName(gold.select("test_name", "status"))
